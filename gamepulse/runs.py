"""Runnable entry points: each takes a SparkSession and a folder of tables.

The folder holds one ``<name>.parquet`` per table: the landed feeds
``chart_feed``, ``stats_feed`` and ``store_feed`` and the state tables
``chart_history``, ``game_stats`` and ``store_listings``. Every function
returns a DataFrame; functions of jobs that write tables do so below the
cluster's shared folder (``spark.checkpoint.dir``) in a fresh run folder, and
return what they read back.

Functions that depend on the run time take it as ``as_of`` (UTC). Without it,
the session setting ``gamepulse.as_of`` (``YYYY-MM-DD HH:MM:SS``) applies, and
else the midnight before now. It is never guessed from the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.jobs import backfill
from gamepulse.jobs.clean import run_clean
from gamepulse.jobs.cycle import run_catch_up, run_daily_cycle
from gamepulse.jobs.ingest import (CHILD_TABLE_COLUMNS, LINEAGE, append_chart, new_load_id,
                                   run_daily_ingest, stats_batch, store_batch, store_children,
                                   with_lineage)
from gamepulse.jobs.marts import append_incremental, run_build_marts, update_incremental
from gamepulse.operators import refresh
from gamepulse.operators.partitions import spread
from gamepulse.operators.quality import warn_failures
from gamepulse.operators.nested import child_rows, platform_tokens as explode_platforms, tag_rows
from gamepulse.operators.upsert import replace_children, upsert
from gamepulse.plans import forecast, history, marts, reports, similar, staging
from gamepulse.plans.cleaning import clean_game_stats as clean_stats_plan
from gamepulse.plans.cleaning import clean_listings as clean_listings_plan
from gamepulse.plans.cleaning import game_tags as game_tags_plan
from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table
from gamepulse.sources import chart_feed, fields, stats_feed, store_feed
from gamepulse.sources.tables import read_table
from gamepulse.streaming import chart as chart_stream
from gamepulse.streaming import dashboard as dashboard_stream
from gamepulse.streaming import metadata as meta_stream
from gamepulse.streaming.common import landing_of

FRESHNESS_DAYS = 7
LOOKBACK_HOURS = 1
FEEDS = ("chart_feed", "stats_feed", "store_feed")
STATE = ("chart_history", "game_stats", "store_listings")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed feed to be parsed as a whole, dealt over the cores when it is one small file."""
    return spread(_t(spark, tables_dir, name))


def charted_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(appid, date_added) of every valid landed chart row, stored once per call.

    The run time, the refresh candidates and the work list all start from it;
    storing it keeps the JSON parse out of their (repeated) plans.
    """
    out = run_dir(spark, "charted_days")
    rows = chart_feed.chart_rows(_t(spark, tables_dir, "chart_feed")).select("appid", "date_added")
    return write_table(rows, f"{out}/rows")


def run_time(spark: SparkSession, as_of: datetime | None) -> datetime:
    """The run time of a job (see the module notes)."""
    configured = spark.conf.get("gamepulse.as_of", None)
    if as_of or configured:
        return as_of or datetime.fromisoformat(configured)
    return datetime.now(timezone.utc).replace(tzinfo=None, hour=0, minute=0, second=0, microsecond=0)


# Landed feeds ------------------------------------------------------------------------------

def chart_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_feed.chart_rows(_feed(spark, tables_dir, "chart_feed"))


def chart_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_feed.chart_rejects(_feed(spark, tables_dir, "chart_feed"))


def late_chart_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_feed.late_pages(_feed(spark, tables_dir, "chart_feed"))


def stats_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_feed.stats_rows(_feed(spark, tables_dir, "stats_feed"))


def stats_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_feed.stats_rejects(_feed(spark, tables_dir, "stats_feed"))


def store_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_feed.listing_rows(_feed(spark, tables_dir, "store_feed"))


def store_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_feed.listing_rejects(_feed(spark, tables_dir, "store_feed"))


def listing_html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_feed.html_field_text(_feed(spark, tables_dir, "store_feed"))


def store_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = store_feed.listing_rows(_feed(spark, tables_dir, "store_feed"))
    return child_rows(rows, "appid", "fetched_at").select(
        "appid", "fetched_at", "list_name", "position", "value", "description")


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_health(*[_feed(spark, tables_dir, n) for n in FEEDS])


def feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.feed_fields(*[_feed(spark, tables_dir, name) for name in FEEDS])


# Cleaning and staging -----------------------------------------------------------------------

def clean_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_stats_plan(_t(spark, tables_dir, "game_stats"))


def game_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_tags_plan(_t(spark, tables_dir, "game_stats"))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_listings_plan(_t(spark, tables_dir, "store_listings"))


def stage_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_chart(_t(spark, tables_dir, "chart_history"))


def stage_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_game_stats(_t(spark, tables_dir, "game_stats"))


def stage_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_store(_t(spark, tables_dir, "store_listings"))


def stage_child_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_child_lists(_t(spark, tables_dir, "store_listings"))


def staging_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staging_preview(*[_t(spark, tables_dir, n) for n in STATE])


# Core tables and marts ----------------------------------------------------------------------

def rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "rankings")
    table = marts.rankings(stage_chart(spark, tables_dir), stage_game_stats(spark, tables_dir))
    return write_table(table, f"{out}/rankings")


def _staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_listing_rows(_t(spark, tables_dir, "store_listings"))


def game_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "game_genres")
    return append_incremental(spark, marts.game_genres(_staged_rows(spark, tables_dir)),
                              f"{out}/game_genres", ["appid", "category"])


def game_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "game_categories")
    return append_incremental(spark, marts.game_categories(_staged_rows(spark, tables_dir)),
                              f"{out}/game_categories", ["appid", "category"])


def game_dlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "game_dlc")
    return append_incremental(spark, marts.game_dlc(_staged_rows(spark, tables_dir)),
                              f"{out}/game_dlc", ["appid", "dlc"])


def _tag_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.tag_history_rows(game_tags(spark, tables_dir))


def tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "tag_history")
    return append_incremental(spark, _tag_history_rows(spark, tables_dir),
                              f"{out}/tag_history", ["appid", "tag", "user_count"])


def tag_chart_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.tag_chart_pairs(_tag_history_rows(spark, tables_dir),
                                 stage_chart(spark, tables_dir))


def tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.tag_stats(_tag_history_rows(spark, tables_dir), stage_chart(spark, tables_dir))


def genre_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    genres = marts.game_genres(_staged_rows(spark, tables_dir))
    return marts.genre_price_bands(genres, _t(spark, tables_dir, "game_stats"))


def tag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.tag_trend(_tag_history_rows(spark, tables_dir), stage_chart(spark, tables_dir))


def genre_chart_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    genres = marts.game_genres(_staged_rows(spark, tables_dir))
    return marts.genre_chart_stats(genres, stage_chart(spark, tables_dir))


def similar_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.similar_games(_t(spark, tables_dir, "game_stats"))


def platform_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_platforms(stage_store(spark, tables_dir))


def platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.platform_counts(stage_store(spark, tables_dir))


def approx_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_platform_counts(stage_store(spark, tables_dir))


def approx_tag_game_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_tag_game_counts(game_tags(spark, tables_dir))


def release_year_chart_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.release_year_chart_stats(stage_store(spark, tables_dir), stage_chart(spark, tables_dir))


def developer_chart_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    developers = staging.stage_child_lists(_t(spark, tables_dir, "store_listings")).filter(
        F.col("list_name") == "developers").select("appid", F.col("value").alias("developer"))
    return marts.developer_chart_stats(developers, stage_chart(spark, tables_dir))


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rank_movers(_t(spark, tables_dir, "chart_history"))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dashboard_summary(tag_stats(spark, tables_dir), platform_counts(spark, tables_dir))


def games_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "games_overview")
    store = _t(spark, tables_dir, "store_listings")
    stats = _t(spark, tables_dir, "game_stats")
    # The staged listings feed the listing side and the genre and category sides:
    # store them once instead of recomputing the dedupe for each.
    staged = write_table(staging.staged_listing_rows(store), f"{out}/staged_listings")
    developers = staging.stage_child_lists(store).filter(F.col("list_name") == "developers")
    table = marts.games_overview(staged, developers, marts.game_genres(staged),
                                 marts.game_categories(staged),
                                 marts.tag_history_rows(game_tags_plan(stats)),
                                 clean_stats_plan(stats))
    return write_table(table, f"{out}/games_overview")


# Refresh work list and upserts ---------------------------------------------------------------

def chart_candidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.newest_day_ids(charted_days(spark, tables_dir))


def _per_table(make) -> DataFrame:
    a, b = make("game_stats"), make("store_listings")
    return a.unionByName(b)


def missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    candidates = chart_candidate_ids(spark, tables_dir)
    return _per_table(lambda name: refresh.missing_ids(candidates, _t(spark, tables_dir, name))
                      .select(F.lit(name).alias("table_name"), "appid"))


def stale_ids(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    as_of = run_time(spark, as_of)
    return _per_table(lambda name: refresh.stale_ids(_t(spark, tables_dir, name), as_of,
                                                     FRESHNESS_DAYS)
                      .select(F.lit(name).alias("table_name"), "appid"))


def ids_to_refresh(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    charted = charted_days(spark, tables_dir)
    as_of = run_time(spark, as_of)
    candidates = refresh.newest_day_ids(charted)
    return _per_table(lambda name: refresh.ids_to_refresh(
        candidates, _t(spark, tables_dir, name), as_of, FRESHNESS_DAYS)
        .select(F.lit(name).alias("table_name"), "appid"))


def refresh_worklist(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    charted = charted_days(spark, tables_dir)
    as_of = run_time(spark, as_of)
    return refresh.refresh_worklist(refresh.newest_day_ids(charted),
                                    _t(spark, tables_dir, "game_stats"),
                                    _t(spark, tables_dir, "store_listings"), as_of, FRESHNESS_DAYS)


def _newest_payloads(spark: SparkSession, tables_dir: str, feed: str, as_of: datetime | None) -> DataFrame:
    return refresh.newest_payloads(_t(spark, tables_dir, feed), refresh_worklist(spark, tables_dir, as_of))


def latest_payload_per_game(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    cols = ["request_id", "fetched_at", "body"]
    out = run_dir(spark, "latest_payload_per_game")
    worklist = write_table(refresh_worklist(spark, tables_dir, as_of), f"{out}/worklist")
    parts = [refresh.newest_payloads(_t(spark, tables_dir, f"{feed}_feed"), worklist)
             .select(F.lit(feed).alias("feed"), *cols) for feed in ("stats", "store")]
    return parts[0].unionByName(parts[1])


def _stats_refresh_batch(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    return stats_batch(_newest_payloads(spark, tables_dir, "stats_feed", as_of))


def stats_upsert(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "stats_upsert")
    target = _t(spark, tables_dir, "game_stats").select(*schemas.GAME_STATS_COLUMNS, *LINEAGE)
    batch = write_table(_stats_refresh_batch(spark, tables_dir, as_of), f"{out}/refreshed_stats")
    stored = write_table(upsert(target, with_lineage(batch, "game_stats", new_load_id()), ["appid"]),
                         f"{out}/game_stats")
    return stored.select(*schemas.GAME_STATS_COLUMNS)


def store_upsert(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "store_upsert")
    state = _t(spark, tables_dir, "store_listings")
    batch = write_table(store_batch(_newest_payloads(spark, tables_dir, "store_feed", as_of)),
                        f"{out}/refreshed_listings")
    stored = write_table(upsert(state.select(*schemas.STORE_LISTINGS_COLUMNS, *LINEAGE),
                                with_lineage(batch, "store_listings", new_load_id()), ["appid"]),
                         f"{out}/store_listings")
    children = replace_children(store_children(state), batch.select("appid"),
                                store_children(batch), ["appid"])
    write_table(children.select(*CHILD_TABLE_COLUMNS), f"{out}/store_children")
    return stored.select(*schemas.STORE_LISTINGS_COLUMNS)


def _tag_upsert_table(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "tag_upsert")
    target = game_tags(spark, tables_dir)
    batch = tag_rows(write_table(_stats_refresh_batch(spark, tables_dir, as_of), f"{out}/refreshed_stats"))
    return write_table(upsert(target, batch, ["appid", "tag"]), f"{out}/game_tags")


def tag_upsert(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    return _tag_upsert_table(spark, tables_dir, as_of)


def tag_stats_current(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    tags = _tag_upsert_table(spark, tables_dir, as_of)
    return marts.tag_stats(tags, stage_chart(spark, tables_dir))


def recent_rows(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    as_of = run_time(spark, as_of)
    return _per_table(lambda name: refresh.recent(_t(spark, tables_dir, name), as_of, LOOKBACK_HOURS)
                      .select(F.lit(name).alias("table_name"), "appid"))


# Reports --------------------------------------------------------------------------------------

def chart_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chart_reruns(_t(spark, tables_dir, "chart_history"))


def games_without_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.games_without_metadata(*[_t(spark, tables_dir, n) for n in STATE])


def discount_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = stats_feed.parse_stats(_t(spark, tables_dir, "stats_feed")).filter(F.col("reason") == "")
    return reports.discount_watch(_t(spark, tables_dir, "game_stats"), accepted)


def owners_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.owners_band_counts(clean_game_stats(spark, tables_dir))


def stats_tags_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stats_tags_json(_t(spark, tables_dir, "game_stats"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.table_row_counts({n: _t(spark, tables_dir, n) for n in FEEDS + STATE})


def flatten_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flatten_listing(_t(spark, tables_dir, "store_listings"))


def row_lineage_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.row_lineage_ids(_t(spark, tables_dir, "game_stats"),
                                   _t(spark, tables_dir, "store_listings"))


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warn_failures(reports.quality_checks(_t(spark, tables_dir, "chart_history"),
                                                _t(spark, tables_dir, "store_listings")))


# Jobs -----------------------------------------------------------------------------------------

def chart_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "chart_append")
    return append_chart(_t(spark, tables_dir, "chart_history"), _t(spark, tables_dir, "chart_feed"),
                        f"{out}/chart_history")


def daily_ingest(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "daily_ingest")
    result = run_daily_ingest({n: _t(spark, tables_dir, n) for n in FEEDS},
                              {n: _t(spark, tables_dir, n) for n in STATE},
                              out, run_time(spark, as_of), FRESHNESS_DAYS)
    return result.row_counts()


def clean_run(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "clean_run")
    return run_clean(spark, _t(spark, tables_dir, "game_stats"),
                     _t(spark, tables_dir, "store_listings"), out, run_time(spark, as_of),
                     LOOKBACK_HOURS)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "build_marts")
    return run_build_marts(spark, *[_t(spark, tables_dir, n) for n in STATE], out)


def daily_cycle(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "daily_cycle")
    models = run_daily_cycle({n: _t(spark, tables_dir, n) for n in FEEDS}, {n: _t(spark, tables_dir, n) for n in STATE},
                             out, run_time(spark, as_of), FRESHNESS_DAYS)
    return models["dashboard_summary"][1]


def ingest_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_catch_up")
    return run_catch_up({n: _t(spark, tables_dir, n) for n in FEEDS}, {n: _t(spark, tables_dir, n) for n in STATE},
                        out, FRESHNESS_DAYS).report


def marts_next_run(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    out = run_dir(spark, "marts_next_run")
    update_incremental(spark, _staged_rows(spark, tables_dir), game_tags(spark, tables_dir), out)
    listings = with_lineage(store_upsert(spark, tables_dir, as_of), "store_listings", None)
    tables = update_incremental(spark, staging.staged_listing_rows(listings), tag_upsert(spark, tables_dir, as_of), out)
    values = {"game_genres": "category", "game_categories": "category", "game_dlc": "dlc", "tag_history": "tag"}
    parts = [tables[name].select(
        F.lit(name).alias("table_name"), "appid", F.col(value).alias("value"),
        F.col("user_count") if name == "tag_history" else F.lit(None).cast("bigint").alias("user_count"))
        for name, value in values.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def chart_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "chart_backfill")
    table = backfill.rebuild_chart(_t(spark, tables_dir, "chart_history"),
                                   _t(spark, tables_dir, "chart_feed"))
    return write_table(table, f"{out}/chart", partition_by=())


def stats_state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stats_state_rebuild")
    table = backfill.rebuild_stats(_t(spark, tables_dir, "game_stats"),
                                   _t(spark, tables_dir, "stats_feed"))
    return write_table(table, f"{out}/game_stats")


def store_state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "store_state_rebuild")
    return backfill.write_rebuilt_store(_t(spark, tables_dir, "store_listings"),
                                        _t(spark, tables_dir, "store_feed"), out)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "price_history")
    accepted = backfill.accepted_stats(_feed(spark, tables_dir, "stats_feed"))
    return write_table(history.price_history(accepted), f"{out}/price_history")


def _whole_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.rebuild_chart(_t(spark, tables_dir, "chart_history"), _t(spark, tables_dir, "chart_feed"))


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.discount_effect(_whole_chart(spark, tables_dir), price_history(spark, tables_dir))


def chart_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "chart_stays")
    return history.chart_stays(write_table(_whole_chart(spark, tables_dir), f"{out}/chart"))


def player_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "player_forecast")
    return forecast.player_forecast(write_table(_whole_chart(spark, tables_dir), f"{out}/chart"))


def tag_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "tag_history_backfill")
    table = backfill.rebuild_tag_history(_t(spark, tables_dir, "game_stats"),
                                         _t(spark, tables_dir, "stats_feed"))
    return write_table(table, f"{out}/tag_history")


# Streams over the landed feeds ----------------------------------------------------------------

def stream_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_chart")
    landing, only = landing_of(spark, tables_dir, "chart_feed")
    chart_stream.run_chart_stream(spark, landing, f"{out}/chart", f"{out}/quarantine",
                                  f"{out}/checkpoint", file_glob=only)
    return chart_stream.read_chart_table(spark, f"{out}/chart")


def stream_stats_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_stats_ingest")
    landing, only = landing_of(spark, tables_dir, "stats_feed")
    meta_stream.run_stats_stream(spark, landing, f"{out}/records", f"{out}/quarantine",
                                 f"{out}/checkpoint", file_glob=only)
    return meta_stream.current_stats(spark, f"{out}/records", _t(spark, tables_dir, "game_stats"))


def stream_store_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_store_ingest")
    landing, only = landing_of(spark, tables_dir, "store_feed")
    meta_stream.run_store_stream(spark, landing, f"{out}/records", f"{out}/quarantine",
                                 f"{out}/checkpoint", file_glob=only)
    listings = meta_stream.compact(
        meta_stream.current_listings(spark, f"{out}/records",
                                     _t(spark, tables_dir, "store_listings")),
        f"{out}/store_listings")
    meta_stream.compact(meta_stream.current_children(listings), f"{out}/store_children")
    return listings


def stream_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_tag_history")
    base = write_table(_tag_history_rows(spark, tables_dir), f"{out}/base")
    landing, only = landing_of(spark, tables_dir, "stats_feed")
    meta_stream.run_tag_history_stream(spark, landing, base, f"{out}/appended",
                                       f"{out}/checkpoint", file_glob=only)
    return meta_stream.current_tag_history(spark, base, f"{out}/appended")


def stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_clean")
    meta_stream.run_clean_streams(spark, landing_of(spark, tables_dir, "stats_feed"),
                                  landing_of(spark, tables_dir, "store_feed"), out)
    return meta_stream.clean_stats_table(spark, out)


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "live_dashboard")
    dashboard_stream.start_from(spark, _t(spark, tables_dir, "chart_history"), _tag_history_rows(spark, tables_dir),
                                _t(spark, tables_dir, "store_listings"), out)
    landings = {name: landing_of(spark, tables_dir, f"{name}_feed") for name in ("chart", "stats", "store")}
    dashboard_stream.run_dashboard_stream(spark, landings, out)
    return dashboard_stream.read_dashboard(spark, out)
