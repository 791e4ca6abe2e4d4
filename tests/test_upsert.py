"""Laws of the write operators on small tables built in the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from gamepulse.operators.upsert import append_new, newer_than_stored, replace_children, upsert
from tests.compare import rows_of_spark


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "appid bigint, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "appid bigint, v string")
    once = upsert(target, batch, ["appid"])
    twice = upsert(once, batch, ["appid"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "B"), (3, "C")]
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_append_new_uses_plain_equality(spark):
    target = spark.createDataFrame([(1, None), (1, "x")], "appid bigint, category string")
    batch = spark.createDataFrame([(1, None), (1, "x"), (1, "y"), (1, "y")],
                                  "appid bigint, category string")
    new = Counter(tuple(r) for r in append_new(target, batch, ["appid", "category"]).collect())
    # NULL equals nothing, so it is appended again; duplicates in the batch are kept.
    assert new == Counter([(1, None), (1, "y"), (1, "y")])


def test_replace_children_drops_emptied_lists(spark):
    children = spark.createDataFrame([(1, "genres", 0), (1, "genres", 1), (2, "genres", 0)],
                                     "appid bigint, list_name string, position bigint")
    parents = spark.createDataFrame([(1,)], "appid bigint")
    none = children.filter("false")
    out = replace_children(children, parents, none, ["appid"])
    assert [tuple(r) for r in out.collect()] == [(2, "genres", 0)]


def test_newer_than_stored_is_order_independent(spark):
    t0, t1, t2 = datetime(2025, 1, 1), datetime(2025, 1, 2), datetime(2025, 1, 3)
    stored = spark.createDataFrame([(1, "old", t1), (2, "keep", t2)],
                                   "appid bigint, v string, date_added timestamp_ntz")
    incoming = spark.createDataFrame(
        [(1, "newer", t2, "b"), (1, "newest-tie-low", t2, "a"), (2, "same-time", t2, "z"),
         (3, "fresh", t0, "x")],
        "appid bigint, v string, date_added timestamp_ntz, body string")
    got = sorted(tuple(r) for r in newer_than_stored(stored, incoming).collect())
    assert got == [(1, "newer", t2), (2, "keep", t2), (3, "fresh", t0)]
    reversed_order = newer_than_stored(stored, incoming.orderBy("body"))
    assert rows_of_spark(reversed_order) == rows_of_spark(newer_than_stored(stored, incoming))
