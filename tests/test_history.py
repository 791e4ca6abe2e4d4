"""Price periods, prices on chart days and stays, on rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from gamepulse import runs
from gamepulse.plans import history

DAY = datetime(2025, 11, 1)


def responses(spark, rows):
    """(appid, hours after the first day, price, initial price, body)."""
    return spark.createDataFrame(
        [(a, DAY + timedelta(hours=h), b, p, i) for a, h, p, i, b in rows],
        "appid long, fetched_at timestamp_ntz, body string, price long, initialprice long")


def test_price_periods_in_any_order(spark):
    rows = [(1, 0, 5, 5, "a"), (1, 3, 5, 5, "a"), (1, 30, 5, 5, "a"), (1, 31, 4, 5, "a"), (1, 31, 3, 5, "b"),
            (1, 31, 3, 5, "b"), (1, 60, None, 5, "a"), (1, 61, None, 5, "a"), (1, 90, 0, 5, "a"), (1, 200, 5, 5, "a"),
            (2, 7, None, None, "a")]
    want = {(1, 0, 31, 5, 5), (1, 31, 60, 3, 5), (1, 60, 90, None, 5), (1, 90, 200, 0, 5), (1, 200, None, 5, 5),
            (2, 7, None, None, None)}
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        got = history.price_history(responses(spark, rows)).collect()

        def hours(t):
            return None if t is None else int((t - DAY).total_seconds() // 3600)
        assert {(r.appid, hours(r.valid_from), hours(r.valid_to), r.price, r.initialprice) for r in got} == want
        assert len(got) == len(want)


def test_later_responses_change_no_earlier_day(spark):
    chart = spark.createDataFrame(
        [(1, 1, 100 * d, DAY + timedelta(days=d)) for d in range(4)] + [(3, 2, 9, DAY)],
        "appid long, rank long, peak_in_game long, date_added timestamp_ntz")
    # Fetched at the very end of day 0: known from day 1 on. Day 0 has no price.
    rows = [(1, 24, 5, 5, "a"), (1, 71, 3, 5, "a")]
    got = history.discount_effect(chart, history.price_history(responses(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 250.0, 100.0)]


def test_stays_end_only_on_missed_chart_days(spark):
    # No game is charted on day 2, so it is no chart day and ends no stay.
    days = {1: [0, 1, 3, 5], 2: [0, 3, 4, 5]}
    chart = spark.createDataFrame(
        [(a, d + 1, 10 * d, DAY + timedelta(days=d)) for a, ds in days.items() for d in ds],
        "appid long, rank long, peak_in_game long, date_added timestamp_ntz")
    got = {(r.appid, (r.first_day - DAY).days, (r.last_day - DAY).days, r.days, r.best_rank, r.max_peak)
           for r in history.chart_stays(chart).collect()}
    assert got == {(1, 0, 3, 3, 1, 30), (1, 5, 5, 1, 6, 50), (2, 0, 0, 1, 1, 0), (2, 3, 5, 3, 4, 50)}


def test_release_years_cover_all_listings(spark, odd):
    years = runs.release_year_chart_stats(spark, odd).collect()
    listings = runs.clean_listings(spark, odd).select("appid", "release_date_year").distinct().collect()
    charted = {}
    for r in runs.stage_chart(spark, odd).collect():
        charted.setdefault(r.appid, []).append(r.rank)
    for year in years:
        games = {r.appid for r in listings if r.release_date_year == year.release_year}
        ranks = [r for g in games for r in charted.get(g, [])]
        assert (year.game_count, year.best_rank) == (len(games), min(ranks, default=None))
    assert {r.release_year for r in years} == {r.release_date_year for r in listings}
