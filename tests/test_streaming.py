"""Streams equal their batch counterparts, across restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.plans.cleaning import clean_game_stats, clean_listings
from gamepulse.plans.staging import best_chart_rows
from gamepulse.sinks import buckets
from gamepulse.sinks.buckets import merge_into_buckets, newest_wins, read_buckets
from gamepulse.sources import chart_feed
from gamepulse.sources.tables import read_table
from gamepulse.streaming import chart as chart_stream
from gamepulse.streaming import metadata as meta_stream
from tests.compare import diff, rows_of_spark


def land_in_parts(feed, landing, parts):
    """Write a feed as ``parts`` files split by a hash of each row; returns writers."""
    tagged = feed.withColumn("_part", F.abs(F.xxhash64("fetched_at", "body")) % parts)

    def writer(i):
        return lambda: part(i).coalesce(1).write.mode("append").parquet(landing)

    def part(i):
        return tagged.filter(F.col("_part") == i).drop("_part")
    land_in_parts.part = part
    return [writer(i) for i in range(parts)]


def test_chart_stream_restart_and_replay_equal_batch(spark, odd):
    out = tempfile.mkdtemp(prefix="run-stream-")
    feed = read_table(spark, odd, "chart_feed")
    expected = best_chart_rows(chart_feed.chart_rows(feed)).select(*chart_stream.CHART_COLUMNS)
    landing = os.path.join(out, "landing")
    first, second = land_in_parts(feed, landing, 2)
    args = (spark, landing, f"{out}/chart", f"{out}/quarantine", f"{out}/checkpoint")
    first()
    chart_stream.run_chart_stream(*args)
    second()
    chart_stream.run_chart_stream(*args)
    got = chart_stream.read_chart_table(spark, f"{out}/chart")
    assert rows_of_spark(got) == rows_of_spark(expected), diff(rows_of_spark(got), rows_of_spark(expected))
    # Replaying the last batch (as after a failure before its commit) changes nothing.
    handler = chart_stream.chart_batch_handler(f"{out}/chart", f"{out}/quarantine")
    batches = sorted(int(d.split("=")[1]) for d in os.listdir(f"{out}/chart") if d.startswith("batch="))
    rejects = chart_stream.read_chart_quarantine(spark, f"{out}/quarantine")
    assert rows_of_spark(rejects) == rows_of_spark(chart_feed.chart_rejects(feed))
    handler(land_in_parts.part(1), batches[-1])
    again = chart_stream.read_chart_table(spark, f"{out}/chart")
    assert rows_of_spark(again) == rows_of_spark(expected)
    rejects = chart_stream.read_chart_quarantine(spark, f"{out}/quarantine")
    assert rows_of_spark(rejects) == rows_of_spark(chart_feed.chart_rejects(feed))


def stats_body(appid: int, tags: str, votes: int = 5) -> str:
    """A statistics response made up for the test."""
    return (f'{{"appid": {appid}, "name": "g{votes}", "developer": "", "publisher": "", "score_rank": "", "positive": 1,'
            f' "negative": {votes}, "userscore": 0, "owners": "0 .. 20,000", "average_forever": 0, "average_2weeks": 0,'
            f' "median_forever": 0, "median_2weeks": 0, "price": "999", "initialprice": "999", "discount": "0",'
            f' "ccu": 3, "languages": "English", "genre": "", "tags": {tags}}}')


def test_clean_stream_keeps_withdrawn_tags_in_any_order(spark, monkeypatch):
    """Tags stay with their newest votes, whichever payload lands first, and after a replay."""
    day = datetime(2025, 12, 1)
    rows = [(1, day, stats_body(1, '{"Action": 5, "RPG": 7}')),
            (1, day + timedelta(days=1), stats_body(1, '{"Action": 6}', 6)),
            (1, day + timedelta(days=2), stats_body(1, '[]', 7)),
            (1, day + timedelta(days=2), stats_body(1, '{"Action": 8}', 8)),
            (2, day, stats_body(2, '{"action": 1, "Action ": 2}')),
            (2, day + timedelta(days=1), "{broken")]
    feed = spark.createDataFrame(rows, schemas.LANDING)
    want = {(1, "Action", 8), (1, "RPG", 7), (1, "UNK", -1), (2, "action", 1), (2, "Action ", 2)}
    none = spark.createDataFrame([], schemas.LANDING)
    for order in ([0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0], [2, 0, 3, 1, 5, 4]):
        out = tempfile.mkdtemp(prefix="run-clean-")
        handler = meta_stream.clean_stats_batch_handler(out)
        parts = [order[:2], order[2:4], order[4:]]
        for number, part in enumerate(parts):
            handler(spark.createDataFrame([rows[i] for i in part], schemas.LANDING), number)
        handler(spark.createDataFrame([rows[i] for i in parts[-1]], schemas.LANDING), 2)
        handler(feed, 3)
        handler(none, 4)
        tags = meta_stream.clean_tag_table(spark, out).collect()
        assert {(r.appid, r.tag, r.user_count) for r in tags} == want and len(tags) == len(want)
        assert {(r.appid, r.negative) for r in meta_stream.clean_stats_table(spark, out).collect()} == {(1, 8), (2, 5)}


def test_merge_leaves_other_buckets_alone(spark):
    path = tempfile.mkdtemp(prefix="run-buckets-")
    kind, keep = "k bigint, date_added int, body string", newest_wins(["k"])

    def merge(rows, run):
        return merge_into_buckets(spark.createDataFrame(rows, kind), f"{path}/t", kind, ["k"], keep, run, buckets=8)

    def files():
        return {os.path.join(d, f) for d, _, fs in os.walk(f"{path}/t") for f in fs if f.endswith(".parquet")}
    merge([(k, 1, "a") for k in range(100)], "one")
    before = files()
    assert len(merge([(5, 2, "b"), (6, 0, "c")], "two")) <= 2
    assert len(before - files()) <= 2 and len(files()) == len(before)
    assert merge([(5, 3, "x")], "two")          # a repeated merge gives what it gave before
    rows = {r.k: r.body for r in read_buckets(spark, f"{path}/t", kind).collect()}
    assert len(rows) == 100 and rows[5] == "b" and rows[6] == "a"


def test_merge_that_starts_a_table_writes_rows_once(spark, monkeypatch):
    """Its rows go straight to the table; after a failure, repeating it doubles no row, not even without a key."""
    path, kind = tempfile.mkdtemp(prefix="run-buckets-"), "k bigint, v string"

    def merge(rows, run, name="t"):
        batch = spark.createDataFrame(rows, kind)
        return merge_into_buckets(batch, f"{path}/{name}", kind, ["k"], buckets.batch_wins(["k"]), run)

    def fail_at_the_end(session, record, touched):
        if record.endswith("_done"):
            raise OSError("disk full")
        note(session, record, touched)
    note, first = buckets._note, [(None, "a"), (1, "a"), (2, "a"), (2, "a")]
    assert merge([], "one", "empty") == [] and read_buckets(spark, f"{path}/empty", kind).isEmpty()
    monkeypatch.setattr(buckets, "_note", fail_at_the_end)
    with pytest.raises(OSError):
        merge(first, "one")
    monkeypatch.undo()
    touched = merge(first, "one")
    assert touched == merge(first, "one") == sorted(touched) and 1 < len(touched) <= 3
    assert not os.path.exists(f"{path}/t.merges/one/rows")
    assert rows_of_spark(read_buckets(spark, f"{path}/t", kind)) == rows_of_spark(spark.createDataFrame(first, kind))
    merge([(None, "b"), (1, "b")], "two")
    want = spark.createDataFrame([(None, "a"), (None, "b"), (1, "b"), (2, "a"), (2, "a")], kind)
    assert rows_of_spark(read_buckets(spark, f"{path}/t", kind)) == rows_of_spark(want)


def test_parsed_batches_are_stored_not_cached(spark):
    """Every step of a batch reads stored rows; a batch replaces those of the one before."""
    out = tempfile.mkdtemp(prefix="run-stream-")
    handlers = {f"{out}/records": meta_stream.store_batch_handler(f"{out}/records", f"{out}/quarantine"),
                f"{out}/more": meta_stream.stats_batch_handler(f"{out}/more", f"{out}/more_quarantine"),
                f"{out}/stats": meta_stream.clean_stats_batch_handler(out),
                f"{out}/store": meta_stream.clean_store_batch_handler(out)}
    # Made-up responses: one game with an empty listing record and statistics that fail their rules.
    body = ('{"7": {"success": true, "data": {"type": 1, "name": "x", "store_appid": 7, "required_age": 0, "is_free": true,'
            ' "header_image": "", "capsule_image": "", "pc_requirements": [], "platforms": {},'
            ' "release_date": {"date": "", "coming_soon": false}}}}')
    for path, handle in handlers.items():
        for batch_id, size in enumerate((3, 2)):
            batch = spark.createDataFrame([(7, datetime(2025, 12, 1 + i), body) for i in range(size)], schemas.LANDING)
            handle(batch, batch_id)
            name = os.path.basename(path) + ".parsed-"
            folders = [f for f in os.listdir(out) if f.startswith(name)]
            assert len(folders) == 1
            assert spark.read.parquet(os.path.join(out, folders[0])).count() == size


def test_clean_stream_converts_only_the_texts_it_keeps(spark):
    """Stored responses keep their HTML; the newest listing of a game has plain text."""
    out = tempfile.mkdtemp(prefix="run-clean-")

    def body(appid: int, text: str) -> str:
        """A store response made up for the test."""
        return (f'{{"{appid}": {{"success": true, "data": {{"type": "game", "name": "x", "store_appid": {appid},'
                f' "required_age": 0, "is_free": true, "header_image": "", "capsule_image": "", "pc_requirements": [],'
                f' "platforms": {{}}, "release_date": {{"date": "", "coming_soon": false}},'
                f' "detailed_description": {text}}}}}}}')
    rows = [(7, datetime(2025, 12, 1), body(7, '"<p>old</p>"')), (7, datetime(2025, 12, 2), body(7, '"<p>new &amp; best</p>"')),
            (8, datetime(2025, 12, 1), body(8, "null")), (8, datetime(2025, 12, 1), body(8, "null")),
            (9, datetime(2025, 12, 1), None)]
    meta_stream.clean_store_batch_handler(out)(spark.createDataFrame(rows, schemas.LANDING), 0)
    folder, = (f for f in os.listdir(out) if f.startswith("store.parsed-"))
    stored = spark.read.parquet(os.path.join(out, folder)).select("detailed_description").collect()
    assert sorted(r[0] or "" for r in stored) == ["", "", "<p>new &amp; best</p>", "<p>old</p>"]
    kept = {r.appid: r.description.split("Website")[0].strip() for r in meta_stream.clean_store_table(spark, out).collect()}
    assert kept == {7: "new & best", 8: ""}
