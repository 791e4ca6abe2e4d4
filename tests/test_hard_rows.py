"""Landed rows that must not stop or mislead a job, made up for the test, and tables stored as folders."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from gamepulse import runs, schemas
from gamepulse.functions.columns import number_or_zero
from gamepulse.session import run_dir
from gamepulse.sources import chart_feed, stats_feed, store_feed
from gamepulse.sources.tables import read_table
from tests.compare import rows_of_spark

AS_OF = datetime(2025, 12, 6)
NOON = datetime(2025, 12, 5, 12)


def feed(spark, *bodies):
    return spark.createDataFrame([(7, NOON, b) for b in bodies], schemas.LANDING)


def page(**change):
    entry = {"appid": 7, "rank": 1, "last_week_rank": 2, "peak_in_game": 3}
    return json.dumps({"response": {"rollup_date": 1764892799, "ranks": [entry]} | change})


def test_chart_bodies(spark):
    odd = feed(spark, "{}", "[]", page() + " junk", page() + page(), page() + " \n")
    assert chart_feed.chart_rows(odd).count() == 1
    assert chart_feed.chart_rejects(odd).count() == 4


def test_store_and_stats_bodies(spark, odd):
    accepted = store_feed.parse_listings(read_table(spark, odd, "store_feed")).filter("reason = ''")
    row = accepted.select("request_id", "fetched_at", "body").limit(1)
    said = F.regexp_replace("body", r'"success":\s*true', '"success": "true"')
    for body, kept in ((F.col("body"), 1), (said, 0), (F.concat("body", F.lit(" x")), 0), (F.lit("{}"), 0)):
        assert store_feed.listing_rows(row.withColumn("body", body)).count() == kept
    assert store_feed.html_field_text(feed(spark, "{}")).count() == 0
    good = stats_feed.parse_stats(read_table(spark, odd, "stats_feed")).filter("reason = ''").limit(1)
    good = good.select("request_id", "fetched_at", "body")
    assert stats_feed.stats_rows(good).count() == 1
    assert stats_feed.stats_rejects(good.withColumn("body", F.concat("body", F.lit(" junk")))).count() == 1


def test_numbers_in_text(spark):
    rows = spark.createDataFrame([("NaN", 0.0), ("5d", 0.0), ("50", 50.0), (" 1.5 ", 1.5), (None, 0.0), ("Infinity", 0.0)],
                                 "t string, n double")
    assert rows.filter(number_or_zero(F.col("t")) != F.col("n")).count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf001):
    folder = run_dir(spark, "folder_tables")
    for name in ("chart_feed", "stats_feed", "store_feed", "game_stats", "store_listings"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream in (runs.stream_chart, runs.stream_stats_ingest, runs.stream_tag_history):
        assert rows_of_spark(stream(spark, folder)) == rows_of_spark(stream(spark, sf001))


def test_run_time_does_not_come_from_the_chart(spark, odd):
    folder = run_dir(spark, "metadata_only")
    for name in ("game_stats", "store_listings"):
        read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    for job in (runs.stale_ids, runs.recent_rows):
        assert rows_of_spark(job(spark, folder, AS_OF)) == rows_of_spark(job(spark, odd, AS_OF))
    assert runs.stale_ids(spark, folder, AS_OF).count() > 0
