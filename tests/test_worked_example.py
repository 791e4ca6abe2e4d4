"""A small end-to-end example of the marts, built in the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gamepulse.plans import marts, staging

D1, D2 = datetime(2024, 1, 1), datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def example(spark):
    chart = spark.createDataFrame([
        ("r1", 10, 1, 2, 900, D1, "l1"), ("r2", 10, 1, 2, 900, D1, "l2"),
        ("r3", 20, 2, 1, 500, D1, "l1"), ("r4", 10, 5, 1, 700, D2, "l3"),
        ("r5", None, 4, 0, 100, D2, "l3")],
        "_row_id string, appid bigint, rank bigint, last_week_rank bigint, peak_in_game bigint, "
        "date_added timestamp_ntz, _load_id string")
    tags = spark.createDataFrame([(10, "Action", 50), (10, "Action", 60), (20, "Action", 5),
                                  (20, "Puzzle", 7), (30, "UNK", -1)],
                                 "appid bigint, tag string, user_count bigint")
    return chart, tags


def test_stage_chart_collapses_reruns(example):
    chart, _ = example
    staged = staging.stage_chart(chart)
    assert sorted((r.appid, r.rank, r._row_id) for r in staged.collect()) == [
        (10, 1, "r1"), (10, 5, "r4"), (20, 2, "r3")]


def test_tag_stats_weights_versions(example):
    chart, tags = example
    got = {r.tag: tuple(r)[1:] for r in marts.tag_stats(tags, staging.stage_chart(chart)).collect()}
    assert got == {"Action": (2, 2.8, 900, 1), "Puzzle": (1, 2.0, 500, 2),
                   "UNK": (1, None, None, None)}


def test_dashboard_summary_survives_empty_platforms(spark, example):
    chart, tags = example
    summary = marts.tag_stats(tags, staging.stage_chart(chart))
    platforms = spark.createDataFrame([("platform__windows", 2), ("platform__linux", 1)],
                                      "platform string, game_count bigint")
    assert marts.dashboard_summary(summary, platforms).count() == 6
    empty = platforms.filter(F.lit(False))
    rows = marts.dashboard_summary(summary, empty).collect()
    assert len(rows) == 3 and all(r.platform is None for r in rows)


def test_games_overview_multiplicity(spark):
    listing = spark.createDataFrame(
        [(10, "A", "platform__windows platform__linux", "d", 0, 0, False, None, 0),
         (20, "B", "platform__windows", "d", 0, 0, False, None, 0),
         (30, "C", "", "d", 0, 0, False, None, 0)],
        "appid bigint, name string, platforms string, description string, metacritic bigint, "
        "recommendations bigint, is_free boolean, release_date timestamp_ntz, "
        "achievements_number bigint")
    developers = spark.createDataFrame([(10, "x"), (10, "y"), (20, "z")], "appid bigint, value string")
    genres = spark.createDataFrame([(10, "Action"), (10, "Indie"), (20, "Action")],
                                   "appid bigint, category string")
    categories = spark.createDataFrame([(10, "Single-player")], "appid bigint, category string")
    tags = spark.createDataFrame([(10, "Action", 50), (10, "Action", 60), (20, "Action", 5),
                                  (20, "Puzzle", 7), (30, "UNK", -1)],
                                 "appid bigint, tag string, user_count bigint")
    stats = spark.createDataFrame([(10, "dev", 1.0, "pub"), (20, "dev", 2.0, "pub"),
                                   (30, "dev", 3.0, "pub")],
                                  "appid bigint, developer string, price double, publisher string")
    out = marts.games_overview(listing, developers, genres, categories, tags, stats)
    counts = {r.appid: r["count"] for r in out.groupBy("appid").count().collect()}
    # 2 developers x 2 genres x 1 category x 2 tag rows, then 1 x 1 x 1 x 2, then 1.
    assert counts == {10: 8, 20: 2, 30: 1}
    assert out.count() == 11
