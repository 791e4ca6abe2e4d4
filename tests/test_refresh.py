"""The newest landed response of each listed game."""

from __future__ import annotations

import re
from datetime import datetime

from gamepulse import schemas
from gamepulse.operators.refresh import newest_payloads
from tests.compare import rows_of_spark


def at(day: int) -> datetime:
    return datetime(2025, 12, day)


def test_newest_payload_wins_and_ties_go_to_the_greatest_body(spark):
    feed = spark.createDataFrame(
        [(1, at(1), "z"), (1, at(2), "a"), (1, at(2), "b"), (1, at(2), "b"), (1, at(3), ""), (1, at(3), None),
         (2, None, "c"), (2, None, "d"), (3, None, "e"), (3, at(1), "f"), (4, at(1), "g"), (None, at(1), "h")],
        schemas.LANDING)
    worklist = spark.createDataFrame([(1,), (1,), (2,), (3,), (5,), (None,)], "appid bigint")
    expected = spark.createDataFrame([(1, at(2), "b"), (2, None, "d"), (3, at(1), "f")], schemas.LANDING)
    assert rows_of_spark(newest_payloads(feed, worklist)) == rows_of_spark(expected)


def test_responses_of_one_game_are_not_sent_to_one_task(spark):
    """Where the work list is too long to broadcast, bodies are dealt by game and time, not by game."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = spark.createDataFrame([(1, at(day), "body") for day in range(1, 20)], schemas.LANDING)
        found = newest_payloads(feed, spark.createDataFrame([(1,)], "appid bigint"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [part.splitlines() for part in re.split(r"(?=Exchange hashpartitioning)", plan)]
    dealt = [lines[0] for lines in scans if any("Scan" in line and "body" in line for line in lines)]
    assert any(re.search(r"\(request_id#\d+L, _at#\d+, ", line) for line in dealt), plan


def test_only_the_newest_bodies_are_shuffled(spark):
    feed = spark.createDataFrame([(game, at(day), "body") for game in (1, 2) for day in range(1, 20)], schemas.LANDING)
    found = newest_payloads(feed, spark.createDataFrame([(1,), (2,)], "appid bigint"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    joined = plan.index("BroadcastHashJoin")
    assert "Exchange hashpartitioning" not in plan[joined:], plan
