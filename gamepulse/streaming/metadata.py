"""Stream landed statistics and store responses into the metadata tables.

Each micro-batch keeps, per appid, its newest accepted response and writes
it as an upsert record; the current table is the stored base folded with
all records by ``newer_than_stored`` (a record replaces the stored row only
when it is strictly later), which makes the result independent of batch
boundaries, arrival order and replays. ``compact`` writes the folded
table as a new base.

The cleaning streams keep their tables current instead: each micro-batch is
cleaned and merged into the clean statistics (keyed on appid), the tags
(keyed on appid and tag, so withdrawn tags stay) or the clean listings
(keyed on appid). The newest payload of a key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions.columns import row_id
from gamepulse.operators.nested import child_rows, tag_rows
from gamepulse.operators.upsert import append_new, newer_than_stored, newest_per_key
from gamepulse.plans.cleaning import CLEAN_LISTING_COLUMNS, CLEAN_STATS_COLUMNS, clean_game_stats, clean_listings
from gamepulse.sinks.buckets import merge_into_buckets, newest_wins, read_buckets
from gamepulse.sinks.tables import write_table
from gamepulse.sources import stats_feed, store_feed
from gamepulse.streaming.common import (earlier_batches, parsed_store, read_batches, read_landing_stream,
                                        run_available, write_batch)

STATS_RECORD_SCHEMA = schemas.GAME_STATS_BUSINESS + ", body string"
STORE_RECORD_SCHEMA = schemas.STORE_LISTINGS_BUSINESS + ", body string"
TAG_SCHEMA = "appid bigint, tag string, user_count bigint"
STATS_REJECT_SCHEMA = "request_id bigint, fetched_at timestamp_ntz, reason string"
# The clean tables keep the response a row came from, to settle equal fetch times.
CLEAN_STATS_SCHEMA = schemas.CLEAN_STATS + ", body string"
CLEAN_TAG_SCHEMA = "appid bigint, tag string, user_count bigint, unique_id string, date_added timestamp_ntz, body string"
CLEAN_STORE_SCHEMA = schemas.CLEAN_LISTINGS + ", body string"


def _quarantine(parsed: DataFrame, path: str, batch_id: int) -> None:
    write_batch(parsed.filter(F.col("reason") != "").select("request_id", "fetched_at", "reason"), path, batch_id)


def stats_batch_handler(records: str, quarantine: str):
    """Upsert records of the newest accepted statistics per game, plus rejects."""
    stored = parsed_store(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stored(stats_feed.parse_stats(batch))
        accepted = parsed.filter(F.col("reason") == "")
        newest = newest_per_key(accepted, ["appid"]).select(*schemas.GAME_STATS_COLUMNS, "body")
        write_batch(newest, records, batch_id)
        _quarantine(parsed, quarantine, batch_id)
    return handle


def store_batch_handler(records: str, quarantine: str):
    """Upsert records of the newest accepted listing per game, plus rejects."""
    stored = parsed_store(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stored(store_feed.parse_listings(batch))
        accepted = parsed.filter(F.col("reason") == "")
        newest = newest_per_key(accepted, ["appid"]).select(*schemas.STORE_LISTINGS_COLUMNS, "body")
        write_batch(newest, records, batch_id)
        _quarantine(parsed, quarantine, batch_id)
    return handle


def tag_history_batch_handler(base: DataFrame, target: str):
    """Append (appid, tag, user_count) triples not yet in the history."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = stats_feed.parse_stats(batch).filter(F.col("reason") == "")
        triples = tag_rows(accepted).select("appid", "tag", "user_count").distinct()
        stored = base.select("appid", "tag", "user_count")
        earlier = earlier_batches(spark, target, TAG_SCHEMA, batch_id)
        if earlier is not None:
            stored = stored.unionByName(earlier)
        write_batch(append_new(stored, triples, ["appid", "tag", "user_count"]), target, batch_id)
    return handle


def run_stats_stream(spark: SparkSession, landing: str, records: str, quarantine: str,
                     checkpoint: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    stream = read_landing_stream(spark, landing, file_glob, max_files_per_trigger)
    run_available(stream, stats_batch_handler(records, quarantine), checkpoint)


def run_store_stream(spark: SparkSession, landing: str, records: str, quarantine: str,
                     checkpoint: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    stream = read_landing_stream(spark, landing, file_glob, max_files_per_trigger)
    run_available(stream, store_batch_handler(records, quarantine), checkpoint)


def run_tag_history_stream(spark: SparkSession, landing: str, base: DataFrame, target: str,
                           checkpoint: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    stream = read_landing_stream(spark, landing, file_glob, max_files_per_trigger)
    run_available(stream, tag_history_batch_handler(base, target), checkpoint)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def current_stats(spark: SparkSession, records: str, base: DataFrame | None = None) -> DataFrame:
    """The statistics table: the base folded with every streamed upsert record."""
    base = base if base is not None else _empty(spark, schemas.GAME_STATS_BUSINESS)
    return newer_than_stored(base.select(*schemas.GAME_STATS_COLUMNS),
                             read_batches(spark, records, STATS_RECORD_SCHEMA))


def current_listings(spark: SparkSession, records: str, base: DataFrame | None = None) -> DataFrame:
    """The listing table: the base folded with every streamed upsert record."""
    base = base if base is not None else _empty(spark, schemas.STORE_LISTINGS_BUSINESS)
    return newer_than_stored(base.select(*schemas.STORE_LISTINGS_COLUMNS),
                             read_batches(spark, records, STORE_RECORD_SCHEMA))


def current_children(listings: DataFrame) -> DataFrame:
    """Child list rows of the current listings: a replaced game's lists are replaced whole."""
    return child_rows(listings, "appid").select("appid", "list_name", "position", "value",
                                                "description")


def current_tag_history(spark: SparkSession, base: DataFrame, target: str) -> DataFrame:
    """Distinct vote-count triples of the base history and every streamed append."""
    return base.select("appid", "tag", "user_count").unionByName(
        read_batches(spark, target, TAG_SCHEMA)).distinct()


def clean_stats_batch_handler(out_dir: str):
    """Merge a batch of responses into ``clean_stats`` and ``game_tags``; rejects go to a quarantine."""
    stored = parsed_store(f"{out_dir}/stats")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stored(stats_feed.parse_stats(batch))
        accepted = parsed.filter(F.col("reason") == "")
        newest = clean_game_stats(newest_per_key(accepted, ["appid"]).select(*schemas.GAME_STATS_COLUMNS, "body"))
        merge_into_buckets(newest.select(*CLEAN_STATS_COLUMNS, "body"), f"{out_dir}/clean_stats",
                           CLEAN_STATS_SCHEMA, ["appid"], newest_wins(["appid"]), f"batch-{batch_id}")
        tags = tag_rows(accepted, "date_added", "body")
        merge_into_buckets(tags, f"{out_dir}/game_tags", CLEAN_TAG_SCHEMA, ["appid", "tag"],
                           newest_wins(["appid", "tag"]), f"batch-{batch_id}")
        _quarantine(parsed, f"{out_dir}/stats_quarantine", batch_id)
    return handle


def clean_store_batch_handler(out_dir: str):
    """Merge a batch of responses into ``clean_store``; rejects go to a quarantine."""
    stored = parsed_store(f"{out_dir}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the listings that are kept have their long texts converted.
        parsed = stored(store_feed.parse_listings(batch, plain_text=False))
        newest = store_feed.with_plain_text(newest_per_key(parsed.filter(F.col("reason") == ""), ["appid"]))
        lineage = newest.withColumns({"_row_id": row_id("store_listings", F.col("appid")),
                                      "_load_id": F.lit(f"batch-{batch_id}")})
        merge_into_buckets(clean_listings(lineage, "body"), f"{out_dir}/clean_store", CLEAN_STORE_SCHEMA, ["appid"],
                           newest_wins(["appid"]), f"batch-{batch_id}")
        _quarantine(parsed, f"{out_dir}/store_quarantine", batch_id)
    return handle


def run_clean_streams(spark: SparkSession, stats_landing: tuple[str, str | None],
                      store_landing: tuple[str, str | None], out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Clean everything landed since the last call, then stop.

    A landing is a folder and an optional file name filter. Tables, quarantines and
    checkpoints lie below ``out_dir``.
    """
    for name, (landing, file_glob), handler in (("stats", stats_landing, clean_stats_batch_handler(out_dir)),
                                                ("store", store_landing, clean_store_batch_handler(out_dir))):
        stream = read_landing_stream(spark, landing, file_glob, max_files_per_trigger)
        run_available(stream, handler, f"{out_dir}/{name}_checkpoint")


def clean_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean statistics as of the last batch, one row per game."""
    return read_buckets(spark, f"{out_dir}/clean_stats", CLEAN_STATS_SCHEMA).select(*CLEAN_STATS_COLUMNS)


def clean_tag_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest votes of every game and tag ever seen together, withdrawn tags included."""
    return read_buckets(spark, f"{out_dir}/game_tags", CLEAN_TAG_SCHEMA).drop("date_added", "body")


def clean_store_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean listings as of the last batch, one row per game."""
    return read_buckets(spark, f"{out_dir}/clean_store", CLEAN_STORE_SCHEMA).select(*CLEAN_LISTING_COLUMNS)


def compact(df: DataFrame, path: str) -> DataFrame:
    """Write a folded table as a new base (readers then start from it)."""
    return write_table(df, path)
