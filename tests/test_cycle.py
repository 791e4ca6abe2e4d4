"""Jobs that carry tables from run to run, against plain Python over the same rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime

from gamepulse import runs
from gamepulse.jobs.marts import append_incremental
from gamepulse.sources.tables import read_table
from tests.compare import rows_of_spark

AS_OF = datetime(2025, 12, 6)


def triples(df) -> list[tuple]:
    return [(r.appid, r.tag, r.user_count) for r in df.collect()]


def appended(stored: list[tuple], batch: list[tuple]) -> list[tuple]:
    """Stored rows and the batch's rows that equal none of them; NULL equals nothing."""
    seen = {row for row in stored if None not in row}
    return stored + [row for row in batch if row not in seen]


def test_daily_cycle_summarises_the_refreshed_tables(spark, odd):
    history = appended(triples(runs.game_tags(spark, odd)), triples(runs.tag_upsert(spark, odd, AS_OF)))
    best = {}
    for r in runs.chart_append(spark, odd).filter("appid is not null").collect():
        key = r.appid, r.date_added
        best[key] = min(best.get(key, r.rank), r.rank)
    ranks, games, pairs = defaultdict(list), defaultdict(set), defaultdict(list)
    for (appid, _), rank in best.items():
        ranks[appid].append(rank)
    for appid, tag, _ in history:
        games[tag].add(appid)
        pairs[tag] += ranks[appid]
    platforms = defaultdict(set)
    for r in runs.store_upsert(spark, odd, AS_OF).select("appid", "platform").collect():
        for name, on in (r.platform.asDict() if r.platform else {}).items():
            if on:
                platforms[f"platform__{name}"].add(r.appid)
    want = Counter((tag, len(games[tag]), round(sum(pairs[tag]) / len(pairs[tag]), 9) if pairs[tag] else None,
                    name, len(listed)) for tag in games for name, listed in platforms.items())
    assert rows_of_spark(runs.daily_cycle(spark, odd, AS_OF)) == want


def test_second_build_appends_only_unseen_rows(spark, odd):
    listed = {"game_genres": "genres", "game_categories": "categories", "game_dlc": "dlc"}

    def values(listings):
        out = {name: [] for name in listed}
        for r in listings.select("appid", "date_added", *listed.values()).collect():
            for name, column in listed.items():
                out[name] += [(r.appid, str(x) if name == "game_dlc" and x is not None else x and x["description"])
                              for x in r[column] or []]
        return out
    store = read_table(spark, odd, "store_listings")
    # Staging keeps one of several listings with one fetch time: left out here, as they would be ambiguous.
    keys = Counter(tuple(r) for r in store.select("appid", "date_added").collect())
    repeated = {appid for (appid, _), n in keys.items() if n > 1}
    first, second = values(store), values(runs.store_upsert(spark, odd, AS_OF))
    want = Counter()
    for name in listed:
        want.update((name, *row, None) for row in appended(first[name], second[name]) if row[0] not in repeated)
    history = appended(triples(runs.game_tags(spark, odd)), triples(runs.tag_upsert(spark, odd, AS_OF)))
    want.update(("tag_history", appid, tag, votes) for appid, tag, votes in history if appid not in repeated)
    got = rows_of_spark(runs.marts_next_run(spark, odd, AS_OF))
    assert Counter({row: n for row, n in got.items() if row[1] not in repeated}) == want


def test_unseen_rows_are_written_once(spark):
    """They go straight to the table, without a copy beside it; rows with a NULL key are appended every time."""
    out, kind = tempfile.mkdtemp(prefix="run-append-"), "appid bigint, tag string"

    def append(rows):
        return append_incremental(spark, spark.createDataFrame(rows, kind), f"{out}/t", ["appid", "tag"])
    first, second = [(1, "a"), (1, "a"), (None, "a")], [(1, "a"), (2, "b"), (2, "b"), (None, "a"), (3, None)]
    append(first)
    assert rows_of_spark(append(second)) == Counter(appended(first, second))
    assert rows_of_spark(append([])) == Counter(appended(first, second)) and os.listdir(out) == ["t"]
