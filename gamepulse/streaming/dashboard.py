"""Keep the dashboard current while responses land.

One stream reads all three feeds. Each micro-batch merges its chart rows, tag votes and
platforms into narrow tables, kept in hash buckets, and stores the dashboard that follows from
them. Merges give the same tables whatever the order and number of times a row arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.columns import platform_list
from gamepulse.operators.dedupe import first_per_key
from gamepulse.operators.nested import tag_rows
from gamepulse.plans import marts
from gamepulse.plans.staging import best_chart_rows
from gamepulse.sinks.buckets import merge_into_buckets, read_buckets
from gamepulse.sources import chart_feed, stats_feed, store_feed
from gamepulse.streaming.chart import CHART_COLUMNS, CHART_SCHEMA
from gamepulse.streaming.common import (parsed_store, read_batches, read_landing_stream, run_available,
                                        write_batch)

TAG_SCHEMA = "appid bigint, tag string, user_count bigint"
PLATFORM_SCHEMA = "appid bigint, platforms string, date_added timestamp_ntz, is_base boolean, body string"
DASHBOARD_SCHEMA = ("tag string, game_count bigint, avg_rank double, platform string, platform_game_count bigint, "
                    "version bigint")


def _best_chart(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return best_chart_rows(stored.unionByName(batch)).select(*stored.columns)


def _all_votes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return stored.unionByName(batch).distinct()


def _newest_platforms(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest listing per game; a response replaces the first stored one only if it is later."""
    order = [F.col(c).desc_nulls_last() for c in ("date_added", "is_base", "body")]
    return first_per_key(stored.unionByName(batch), ["appid"], order)


def _platforms(listings: DataFrame, is_base: bool) -> DataFrame:
    body = F.lit(None).cast("string") if is_base else F.col("body")
    return listings.filter("appid is not null").select(
        "appid", platform_list(F.col("platform")).alias("platforms"), "date_added",
        F.lit(is_base).alias("is_base"), body.alias("body"))


def _merge(out_dir: str, run: str, chart: DataFrame, tags: DataFrame, platforms: DataFrame) -> None:
    merge_into_buckets(chart.select(*CHART_COLUMNS), f"{out_dir}/chart", CHART_SCHEMA, ["appid", "date_added"],
                       _best_chart, run)
    merge_into_buckets(tags.select("appid", "tag", "user_count"), f"{out_dir}/tags", TAG_SCHEMA, ["appid"],
                       _all_votes, run)
    merge_into_buckets(platforms, f"{out_dir}/platforms", PLATFORM_SCHEMA, ["appid"], _newest_platforms, run)


def _store_dashboard(spark: SparkSession, out_dir: str, version: int) -> None:
    tags = marts.tag_stats(read_buckets(spark, f"{out_dir}/tags", TAG_SCHEMA),
                           read_buckets(spark, f"{out_dir}/chart", CHART_SCHEMA))
    counts = marts.platform_counts(read_buckets(spark, f"{out_dir}/platforms", PLATFORM_SCHEMA))
    write_batch(marts.dashboard_summary(tags, counts).withColumn("version", F.lit(version).cast("bigint")),
                f"{out_dir}/dashboard", version)


def start_from(spark: SparkSession, chart: DataFrame, tags: DataFrame, listings: DataFrame, out_dir: str) -> None:
    """Fill the tables from the stored ones; repeating it changes nothing."""
    _merge(out_dir, "start", best_chart_rows(chart), tags, _platforms(listings, True))
    _store_dashboard(spark, out_dir, -1)


def dashboard_batch_handler(out_dir: str):
    """Merge one batch of all feeds, store its dashboard, and put rejects into quarantines."""
    stored_stats, stored_store = parsed_store(f"{out_dir}/stats"), parsed_store(f"{out_dir}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages, stats, store = (batch.filter(F.col("feed") == name).drop("feed") for name in ("chart", "stats", "store"))
        checked = ["request_id", "fetched_at", "reason", "appid"]
        parsed = {"stats": stored_stats(stats_feed.parse_stats(stats).select(*checked, "tags")),
                  "store": stored_store(store_feed.parse_listings(store).select(*checked, "date_added", "platform", "body"))}
        accepted = {name: rows.filter("reason = ''") for name, rows in parsed.items()}
        _merge(out_dir, f"batch-{batch_id}", best_chart_rows(chart_feed.chart_rows(pages)),
               tag_rows(accepted["stats"]), _platforms(accepted["store"], False))
        write_batch(chart_feed.chart_rejects(pages), f"{out_dir}/chart_quarantine", batch_id)
        for name, rows in parsed.items():
            write_batch(rows.filter("reason <> ''").select("request_id", "fetched_at", "reason"),
                        f"{out_dir}/{name}_quarantine", batch_id)
        _store_dashboard(batch.sparkSession, out_dir, batch_id)
    return handle


def run_dashboard_stream(spark: SparkSession, landings: dict[str, tuple[str, str | None]], out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process everything landed since the last call, then stop.

    ``landings`` gives the folder, and optionally a file name filter, of the feeds
    ``chart``, ``stats`` and ``store``.
    """
    feeds = [read_landing_stream(spark, *landing, max_files_per_trigger).withColumn("feed", F.lit(name))
             for name, landing in landings.items()]
    run_available(reduce(DataFrame.unionByName, feeds), dashboard_batch_handler(out_dir), f"{out_dir}/checkpoint")


def read_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dashboard as of the last batch. Earlier versions are kept beside it and may be deleted."""
    versions = read_batches(spark, f"{out_dir}/dashboard", DASHBOARD_SCHEMA)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), "version").drop("version")
