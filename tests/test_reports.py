"""Reports, work lists, backfills and sketches against brute-force versions."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from gamepulse import runs
from gamepulse.sources.tables import read_table
from tests.compare import _norm, diff, rows_of_spark
from tests.test_feeds import chart_reference, html_text, load

AS_OF = datetime(2025, 12, 6)


@pytest.fixture
def fixed_run_time(spark):
    spark.conf.set("gamepulse.as_of", AS_OF.isoformat(sep=" "))
    yield
    spark.conf.unset("gamepulse.as_of")


def test_feed_health_adds_up(spark, odd):
    rows = runs.feed_health(spark, odd).collect()
    for r in rows:
        assert r.failed + r.dropped + r.rejected + r.accepted == r.responses
    totals = Counter()
    for r in rows:
        totals[r.feed] += r.responses
    for feed in ("chart", "stats", "store"):
        assert totals[feed] == read_table(spark, odd, f"{feed}_feed").count()


def test_late_chart_pages(spark, odd):
    want = Counter()
    for _, fetched_at, body in read_table(spark, odd, "chart_feed").collect():
        page = load(body) if body else None
        first = next(iter(page.values()), None) if isinstance(page, dict) else None
        if not (isinstance(first, dict) and type(first.get("rollup_date")) is int
                and isinstance(first.get("ranks"), list)):
            continue
        day = datetime.fromtimestamp(first["rollup_date"], timezone.utc).date()
        late = (fetched_at.date() - day).days - 1
        if late >= 1:
            want[(_norm(fetched_at), _norm(day), late)] += 1
    got = rows_of_spark(runs.late_chart_pages(spark, odd))
    assert got == want and sum(want.values()) >= 1


def test_chart_backfill_is_best_row_per_game_day(spark, odd):
    best = {}
    candidates = [(r.appid, r.rank, r.peak_in_game, r.date_added)
                  for r in read_table(spark, odd, "chart_history").collect()]
    accepted, _ = chart_reference([tuple(r) for r in read_table(spark, odd, "chart_feed").collect()])
    for (_, _, appid, rank, _, peak, day) in accepted:
        candidates.append((appid, rank, peak, datetime.fromisoformat(day)))
    for appid, rank, peak, day in candidates:
        if appid is None:
            continue
        key = (appid, day)
        if key not in best or (rank, -peak) < (best[key][0], -best[key][1]):
            best[key] = (rank, peak)
    want = Counter((a, r, p, _norm(d)) for (a, d), (r, p) in best.items())
    got = rows_of_spark(runs.chart_backfill(spark, odd))
    assert got == want, diff(got, want)


def test_latest_payload_per_game(spark, odd, fixed_run_time):
    worklist = {r.appid for r in runs.refresh_worklist(spark, odd).collect()}
    want = Counter()
    for feed in ("stats", "store"):
        newest = {}
        for request_id, fetched_at, body in read_table(spark, odd, f"{feed}_feed").collect():
            if request_id in worklist and body:
                key = (fetched_at, body.encode("utf-8"))
                if request_id not in newest or key > newest[request_id][0]:
                    newest[request_id] = (key, body)
        for request_id, ((fetched_at, _), body) in newest.items():
            want[(feed, request_id, _norm(fetched_at), body)] += 1
    got = rows_of_spark(runs.latest_payload_per_game(spark, odd))
    assert got == want, diff(got, want)


def test_refresh_worklist_by_hand(spark, odd, fixed_run_time):
    chart_rows, _ = chart_reference([tuple(r) for r in read_table(spark, odd, "chart_feed").collect()])
    newest_day = max(key[-1] for key in chart_rows)
    candidates = {key[2] for key in chart_rows if key[-1] == newest_day}
    cutoff = AS_OF - timedelta(days=7)
    want = set()
    for table in ("game_stats", "store_listings"):
        rows = read_table(spark, odd, table).select("appid", "date_added").collect()
        stored = {r.appid for r in rows}
        want |= candidates - stored
        want |= {r.appid for r in rows if r.date_added < cutoff}
    got = [r.appid for r in runs.refresh_worklist(spark, odd).collect()]
    assert sorted(got) == sorted(want) and len(got) == len(set(got))


def test_listing_html_text(spark, odd):
    fields = ("detailed_description", "about_the_game", "short_description",
              "supported_languages", "reviews")
    want = Counter()
    for request_id, fetched_at, body in read_table(spark, odd, "store_feed").collect():
        doc = load(body) if body else None
        first = next(iter(doc.values()), None) if isinstance(doc, dict) else None
        data = first.get("data") if isinstance(first, dict) else None
        if not isinstance(data, dict):
            continue
        for f in fields:
            if f in data:
                raw = data[f]
                text = None if raw is None else html_text(raw if isinstance(raw, str) else json.dumps(raw))
                want[(request_id, _norm(fetched_at), f, text)] += 1
    got = rows_of_spark(runs.listing_html_text(spark, odd))
    assert got == want, diff(got, want)


def test_tags_json_round_trip(spark, odd):
    stored = {r.appid: r.tags for r in read_table(spark, odd, "game_stats").collect()}
    for r in runs.stats_tags_json(spark, odd).collect():
        expect = stored[r.appid]
        assert (r.tags_json is None) == (expect is None)
        if expect is not None:
            assert json.loads(r.tags_json) == expect


def test_row_lineage_ids_are_stable_and_distinct(spark, odd):
    first = rows_of_spark(runs.row_lineage_ids(spark, odd))
    assert first == rows_of_spark(runs.row_lineage_ids(spark, odd))
    by_table = {}
    for (table, appid, row_id), _ in first.items():
        by_table.setdefault(table, {}).setdefault(row_id, set()).add(appid)
    assert all(len(ids) == 1 for table in by_table.values() for ids in table.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_sketch_counts_within_bounds(spark, folder):
    from tests.conftest import data_dir
    path = data_dir(folder)
    exact = {r.tag: r.game_count for r in runs.tag_stats(spark, path).collect()}
    approx = {r.tag: r.approx_game_count for r in runs.approx_tag_game_counts(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for tag, n in exact.items():
        assert approx[tag] == n if n < 100 else abs(approx[tag] - n) <= 0.05 * n
    platforms = {r.platform: r.game_count for r in runs.platform_counts(spark, path).collect()}
    approx_p = {r.platform: r.approx_game_count
                for r in runs.approx_platform_counts(spark, path).collect()}
    assert approx_p.keys() == platforms.keys()
    for p, n in platforms.items():
        assert approx_p[p] == n if n < 100 else abs(approx_p[p] - n) <= 0.05 * n


def test_staging_preview_heads(spark, odd):
    rows = runs.staging_preview(spark, odd).collect()
    views = Counter(r.view_name for r in rows)
    assert set(views) == {"stage_chart", "stage_game_stats", "stage_store", "child_genres",
                          "child_categories", "child_developers", "child_publishers", "child_dlc"}
    assert all(n <= 10 for n in views.values())
    chart = sorted((r.appid, r.date_added) for r in runs.stage_chart(spark, odd).collect())[:10]
    assert sorted((r.appid, r.date_added) for r in rows if r.view_name == "stage_chart") == chart


def test_rank_movers_by_hand(spark, odd):
    best = {}
    for r in read_table(spark, odd, "chart_history").collect():
        if r.appid is None or r.rank is None:
            continue
        key = (r.appid, r.date_added)
        cand = (r.rank, -(r.peak_in_game if r.peak_in_game is not None else -(1 << 62)),
                r._row_id or "￿", r.last_week_rank)
        if key not in best or cand[:3] < best[key][:3]:
            best[key] = cand
    groups = {}
    for (appid, day), (rank, _, _, last) in best.items():
        if last == 0:
            direction, move, order = "new", None, rank
        elif last > rank:
            direction, move, order = "up", last - rank, -(last - rank)
        elif last < rank:
            direction, move, order = "down", last - rank, -(rank - last)
        else:
            continue
        groups.setdefault((day, direction), []).append((order, rank, appid, last, move))
    want = Counter()
    for (day, direction), items in groups.items():
        for place, (_, rank, appid, last, move) in enumerate(sorted(items)[:10], start=1):
            want[(_norm(day), appid, rank, last, move, direction, place)] += 1
    got = rows_of_spark(runs.rank_movers(spark, odd))
    assert got == want, diff(got, want)


def test_feed_health_store_counts_by_hand(spark, odd):
    from tests.test_feeds import store_reference
    want = Counter()
    for request_id, _, body in read_table(spark, odd, "store_feed").collect():
        if body is None or body == "":
            want["failed"] += 1
            continue
        result = store_reference(request_id, body)
        want[result if result in ("dropped", "rejected") else "accepted"] += 1
    got = Counter()
    for r in runs.feed_health(spark, odd).collect():
        if r.feed == "store":
            for status in ("failed", "dropped", "rejected", "accepted"):
                got[status] += r[status]
    assert +got == +want
