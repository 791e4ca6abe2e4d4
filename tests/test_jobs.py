"""The daily ingest and cleaning jobs on the small odd tables."""

from __future__ import annotations

import tempfile
from datetime import datetime

from gamepulse import runs
from gamepulse.jobs.clean import run_clean
from gamepulse.sources import chart_feed
from gamepulse.sources.tables import read_table

AS_OF = datetime(2025, 12, 6)
FEEDS = ("chart_feed", "stats_feed", "store_feed")
STATE = ("chart_history", "game_stats", "store_listings")


def test_clean_run_counts_and_rerun(spark, odd):
    stats = read_table(spark, odd, "game_stats")
    store = read_table(spark, odd, "store_listings")
    out = tempfile.mkdtemp(prefix="run-clean-")
    counts = {r.table_name: r.rows_written for r in run_clean(spark, stats, store, out, AS_OF).collect()}
    recent_stats = stats.filter("date_added >= timestamp_ntz'2025-12-05 23:00:00'")
    assert counts["clean_stats"] == recent_stats.count()
    assert counts["clean_store"] == store.filter(
        "date_added >= timestamp_ntz'2025-12-05 23:00:00'").count()
    assert counts["game_tags"] == runs.game_tags(spark, odd).join(
        recent_stats.select("appid").distinct(), "appid").count()
    clean_stats = spark.read.parquet(f"{out}/clean_stats")
    tags = spark.read.parquet(f"{out}/game_tags")
    # Rerunning against the written tables adds no rows.
    out2 = tempfile.mkdtemp(prefix="run-clean-")
    run_clean(spark, stats, store, out2, AS_OF,
              targets={"clean_stats": clean_stats, "game_tags": tags,
                       "clean_store": spark.read.parquet(f"{out}/clean_store")})
    assert spark.read.parquet(f"{out2}/clean_stats").count() == clean_stats.count()
    assert spark.read.parquet(f"{out2}/game_tags").count() == tags.count()


def test_chart_load_row_ids_are_unique(spark, odd):
    appended = runs.chart_append(spark, odd)
    new = appended.filter(appended._load_id.startswith("load-"))
    assert new.select("_load_id").distinct().count() == 1
    assert appended.select("_row_id").distinct().count() == appended.count()
    assert new.filter("_row_id IS NULL").count() == 0
