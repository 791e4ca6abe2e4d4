"""Jobs that carry stored tables from one run to the next: a whole day, and days missed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.columns import ts_literal
from gamepulse.jobs.concurrent import run_all
from gamepulse.jobs.ingest import (CHILD_TABLE_COLUMNS, chart_load, new_load_id, run_daily_ingest, stats_batch,
                                   store_batch, stored_rows, with_lineage)
from gamepulse.jobs.marts import build_models, update_incremental
from gamepulse.operators import refresh
from gamepulse.operators.nested import child_items, tag_rows
from gamepulse.operators.upsert import replace_children
from gamepulse.plans import staging
from gamepulse.plans.cleaning import CLEAN_STATS_COLUMNS, clean_game_stats
from gamepulse.sinks.buckets import batch_wins, merge_into_buckets, read_buckets
from gamepulse.sinks.tables import append_table, write_table
from gamepulse.sources import chart_feed, stats_feed, store_feed

CLEAN_STORE = schemas.CLEAN_LISTINGS + ", " + schemas.LISTS
TAGS = "appid bigint, tag string, user_count bigint, unique_id string"
CHILDREN = "appid bigint, list_name string, position bigint, value string, description string"


def _clean(spark: SparkSession, stats: DataFrame, listings: DataFrame, out_dir: str, run: str) -> None:
    """Clean stored rows and merge them into the clean tables below ``out_dir``."""
    lineage = with_lineage(listings, "store_listings", None) if "_row_id" not in listings.columns else listings
    batches = {
        "clean_stats": (clean_game_stats(stats).select(*CLEAN_STATS_COLUMNS), schemas.CLEAN_STATS, ["appid"]),
        "game_tags": (tag_rows(stats), TAGS, ["appid", "tag"]),
        "clean_store": (staging.clean_listings_with_lists(lineage), CLEAN_STORE, ["appid"])}
    run_all(*[(lambda n=name, b=batch, d=ddl, k=keys: merge_into_buckets(b, f"{out_dir}/{n}", d, k, batch_wins(k), run))
              for name, (batch, ddl, keys) in batches.items()])


def run_daily_cycle(feeds: dict[str, DataFrame], state: dict[str, DataFrame], out_dir: str, as_of: datetime,
                    days: int = 7) -> dict[str, tuple[str, DataFrame]]:
    """Ingest the landed feeds, clean what was refreshed and update all models from it.

    Each stage reads the tables that the one before stored below ``out_dir``: ``ingest``,
    ``clean`` and ``marts``. The clean tables and the incremental models start from the
    stored ``state``; games that were not refreshed keep their rows. Returns the models,
    name -> (kind, rows).
    """
    spark = feeds["chart_feed"].sparkSession
    ingested = run_daily_ingest(feeds, state, f"{out_dir}/ingest", as_of, days)

    clean = f"{out_dir}/clean"
    _clean(spark, state["game_stats"], state["store_listings"], clean, "stored")
    stored_tags = read_buckets(spark, f"{clean}/game_tags", TAGS)
    stored_listings = staging.stage_clean_listings(read_buckets(spark, f"{clean}/clean_store", CLEAN_STORE))
    update_incremental(spark, stored_listings, stored_tags, f"{out_dir}/marts")

    _clean(spark, ingested.refreshed_stats, ingested.refreshed_listings, clean, "refreshed")
    return build_models(spark, ingested.chart_history, read_buckets(spark, f"{clean}/clean_stats", schemas.CLEAN_STATS),
                        read_buckets(spark, f"{clean}/game_tags", TAGS),
                        read_buckets(spark, f"{clean}/clean_store", CLEAN_STORE), f"{out_dir}/marts")


@dataclass
class CatchUp:
    """One row per run in ``report``, and the tables after the last run."""

    report: DataFrame
    state: dict[str, DataFrame]


def _replace_lists(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Child rows with those of the batch's games replaced; a game without any is a row without a list."""
    return replace_children(stored, batch, batch.filter("list_name is not null"), ["appid"])


def _lists(listings: DataFrame) -> DataFrame:
    return listings.select("appid", F.inline_outer(child_items())).select(*CHILD_TABLE_COLUMNS)


def run_catch_up(feeds: dict[str, DataFrame], state: dict[str, DataFrame], out_dir: str, days: int = 7) -> CatchUp:
    """Run the ingest once for every landed chart day after the newest stored one, in order.

    The run of a day works as of its end. It appends that day's chart rows as a load of
    its own, and refreshes the games on it that lack metadata and all stale ones, from
    responses fetched up to a day later. Every run reads and extends the tables of the
    one before it. Metadata tables lie in hash buckets, of which a run rewrites only
    those with refreshed games. Rejected responses are quarantined once, not per run.

    Without a missed day nothing is written and ``state`` is returned.
    """
    spark = feeds["chart_feed"].sparkSession
    charted = write_table(chart_feed.chart_rows(feeds["chart_feed"]), f"{out_dir}/charted")
    newest = state["chart_history"].agg(F.max("date_added")).first()[0]
    missed = charted if newest is None else charted.filter(F.col("date_added") > ts_literal(newest))
    # One value per calendar day at most.
    chart_days = sorted(row[0] for row in missed.select("date_added").distinct().collect())
    report_schema = "chart_day timestamp_ntz, chart_rows bigint, listed_games bigint, stats_rows bigint, store_rows bigint"
    if not chart_days:
        return CatchUp(spark.createDataFrame([], report_schema), state)

    history = f"{out_dir}/chart_history"
    tables = {"game_stats": schemas.GAME_STATS, "store_listings": schemas.STORE_LISTINGS}

    def merge(name: str, batch: DataFrame, run: str) -> None:
        merge_into_buckets(batch, f"{out_dir}/{name}", tables[name], ["appid"], batch_wins(["appid"]), run)

    def merge_lists(batch: DataFrame, run: str) -> None:
        merge_into_buckets(_lists(batch), f"{out_dir}/store_children", CHILDREN, ["appid"], _replace_lists, run)

    def start(name: str) -> DataFrame:
        return stored_rows(state[name], name).select(*schemas.names(tables[name]))

    run_all(
        lambda: append_table(state["chart_history"].select(*schemas.names(schemas.CHART_HISTORY)), history),
        *[(lambda n=name: merge(n, start(n), "stored")) for name in tables],
        lambda: merge_lists(state["store_listings"], "stored"),
        lambda: write_table(chart_feed.chart_rejects(feeds["chart_feed"]), f"{out_dir}/quarantine/chart"),
        lambda: write_table(stats_feed.stats_rejects(feeds["stats_feed"]), f"{out_dir}/quarantine/stats"),
        lambda: write_table(store_feed.listing_rejects(feeds["store_feed"]), f"{out_dir}/quarantine/store"))

    def stored(name: str) -> DataFrame:
        return read_buckets(spark, f"{out_dir}/{name}", tables[name])

    report = []
    for day in chart_days:
        run, load_id, as_of = f"day-{day:%Y-%m-%d}", new_load_id(), day + timedelta(days=1)
        rows = charted.filter(F.col("date_added") == ts_literal(day))
        append_table(chart_load(rows, load_id), history)
        worklist = write_table(refresh.refresh_worklist(rows, stored("game_stats"), stored("store_listings"), as_of, days),
                               f"{out_dir}/worklist/{run}")
        landed = F.col("fetched_at") < ts_literal(as_of + timedelta(days=1))

        def refreshed(name: str, feed: str, parse) -> DataFrame:
            batch = parse(refresh.newest_payloads(feeds[feed].filter(landed), worklist))
            batch = write_table(with_lineage(batch, name, load_id), f"{out_dir}/refreshed/{run}/{name}")
            merge(name, batch.select(*schemas.names(tables[name])), run)
            return batch
        stats, listings = run_all(lambda: refreshed("game_stats", "stats_feed", stats_batch),
                                  lambda: refreshed("store_listings", "store_feed", store_batch))
        merge_lists(listings, run)
        report.append((day, *run_all(rows.count, worklist.count, stats.count, listings.count)))
    return CatchUp(spark.createDataFrame(report, report_schema),
                   {"chart_history": spark.read.schema(schemas.CHART_HISTORY).parquet(history),
                    **{name: stored(name) for name in tables}})
