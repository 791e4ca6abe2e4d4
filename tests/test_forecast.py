"""Peak player forecasts on charts made up for the test."""

import random
from datetime import datetime, timedelta

from gamepulse import runs
from gamepulse.plans.forecast import player_forecast

DAY = datetime(2025, 11, 1)


def chart(spark, rows):
    return spark.createDataFrame([(a, 1, p, DAY + timedelta(days=d)) for a, d, p in rows],
                                 "appid long, rank long, peak_in_game long, date_added timestamp_ntz")


def forecasts(spark, rows):
    return {(r.appid, (r.date_added - DAY).days): (r.peak_in_game, r.forecast)
            for r in player_forecast(chart(spark, rows)).collect()}


def test_rows_and_blindness_to_the_test_days(spark):
    rng = random.Random(2)
    rows = [(a, d, 1000 * a + rng.randint(-300, 300)) for a in range(1, 8) for d in range(40) if (a + d) % 9]
    rows += [(77, 36, 5), (77, 39, 6)]  # new on the test days
    got = forecasts(spark, rows)
    last = {a for a, d, _ in rows if d == 39}
    assert set(got) == {(a, d) for a, d, _ in rows if d > 32} | {(a, 40 + d) for a in last for d in range(7)}
    assert all((p is None) == (d > 39) and f >= 0 for (_, d), (p, f) in got.items())
    changed = forecasts(spark, [(a, d, p * 50 if d > 32 else p) for a, d, p in rows])
    assert {k: f for k, (_, f) in got.items() if k[1] <= 39} == {k: f for k, (_, f) in changed.items() if k[1] <= 39}


def test_noise_is_smoothed_and_a_trend_is_followed(spark):
    rng = random.Random(3)
    noisy = [(a, d, 1000 * a + rng.randint(-400, 400)) for a in range(1, 9) for d in range(60)]
    for (a, _), (_, value) in forecasts(spark, noisy).items():
        assert abs(value - 1000 * a) < 200
    rising = [(a, d, 100 * a + 50 * d) for a in range(1, 9) for d in range(60)]
    assert {v for (a, d), (_, v) in forecasts(spark, rising).items() if a == 1 and d < 60} == {100 + 50 * 52}


def test_short_and_empty_charts(spark):
    assert forecasts(spark, []) == {}
    assert forecasts(spark, [(1, 0, 5)]) == {(1, 0): (5, None)} | {(1, d): (None, 5.0) for d in range(1, 8)}


def test_beats_repeating_the_latest_peak(spark, sf001):
    table = runs.chart_backfill(spark, sf001).collect()
    start = max(r.date_added for r in table) - timedelta(days=6)
    latest = {r.appid: r.peak_in_game for r in sorted(table, key=lambda r: r.date_added) if r.date_added < start}
    rows = [r for r in runs.player_forecast(spark, sf001).collect() if r.peak_in_game is not None and r.appid in latest]
    assert rows
    assert sum(abs(r.forecast - r.peak_in_game) for r in rows) <= sum(abs(latest[r.appid] - r.peak_in_game) for r in rows)
