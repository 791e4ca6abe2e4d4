"""Daily peak players of charted games for the next week, and a test of the forecast."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 7
TRIALS = 3
# Days after which an older peak counts half; 0 repeats the latest peak.
HALF_LIVES = (0, 3, 10, 30, 1000)
# A smoothed level is used only if it beats the latest peak by this share in the trials.
LEAST_GAIN = 0.02


def _levels(chart: DataFrame, origins: list[datetime]) -> DataFrame:
    """Per game and origin: the level under every half-life, from rows dated before the origin."""
    known = F.filter(F.array(*[F.lit(o).cast("timestamp_ntz") for o in origins]), lambda o: o > F.col("date_added"))
    rows = chart.filter("peak_in_game is not null").withColumn("origin", F.explode(known))
    age = F.datediff("origin", "date_added") - 1
    latest = F.max_by("peak_in_game", "date_added").cast("double")

    def level(half_life: int) -> Column:
        weight = F.pow(F.lit(0.5), age / half_life)
        # Weights of peaks long ago may round to zero.
        return F.coalesce(F.try_divide(F.sum(weight * F.col("peak_in_game")), F.sum(weight)), latest)
    return rows.groupBy("appid", "origin").agg(*[(level(h) if h else latest).alias(f"level_{h}") for h in HALF_LIVES])


def _best_half_lives(chart: DataFrame, levels: DataFrame, origins: list[datetime]) -> dict[datetime, int]:
    """Per origin, the half-life with the least error over the trial weeks before it."""
    errors = {}
    days = chart.withColumn("origin", F.explode(F.array(*[F.lit(o).cast("timestamp_ntz") for o in origins])))
    week = (F.col("date_added") >= F.col("origin")) & (F.datediff("date_added", "origin") < HORIZON)
    missed = days.filter(week).join(levels, ["appid", "origin"]).groupBy("origin").agg(
        *[F.sum(F.abs(F.col(f"level_{h}") - F.col("peak_in_game"))).alias(str(h)) for h in HALF_LIVES])
    for row in missed.collect():  # one row per trial week
        errors[row.origin] = row
    best = {}
    for origin in origins:
        trials = [errors[t] for k in range(1, TRIALS + 1) if (t := origin - timedelta(days=k * HORIZON)) in errors]
        total = {h: sum(row[str(h)] or 0 for row in trials) for h in HALF_LIVES}
        least = min(HALF_LIVES, key=total.get)
        best[origin] = least if total[least] < (1 - LEAST_GAIN) * total[0] else 0
    return best


def player_forecast(chart: DataFrame) -> DataFrame:
    """(appid, date_added, peak_in_game, forecast) for the last seven known days and the next seven.

    ``chart`` holds one row per game and day. A game's forecast is its level: the mean of
    its earlier peaks, in which old ones weigh less. How much less is chosen for each of the two
    weeks from trial forecasts of the weeks before it, so the known days are forecast without
    looking at them. Games new to the chart get the mean level of all others. Each game is
    reduced to one row per week by partial aggregation; only one row per trial week is collected.
    """
    last = chart.agg(F.max("date_added")).first()[0]
    if last is None:
        return chart.select("appid", "date_added", "peak_in_game", F.lit(None).cast("double").alias("forecast"))
    test, future = last - timedelta(days=HORIZON - 1), last + timedelta(days=1)
    origins = sorted({o - timedelta(days=k * HORIZON) for o in (test, future) for k in range(TRIALS + 1)})
    levels = _levels(chart, origins)
    best = _best_half_lives(chart, levels, origins)
    chosen = F.coalesce(*[F.when(F.col("origin") == F.lit(o).cast("timestamp_ntz"), F.col(f"level_{best[o]}"))
                          for o in (test, future)])
    forecasts = levels.select("appid", "origin", chosen.alias("forecast")).filter("forecast is not null")
    others = forecasts.groupBy("origin").agg(F.avg("forecast").alias("typical"))  # two rows

    at = lambda o: F.lit(o).cast("timestamp_ntz").alias("origin")
    known = chart.filter(F.col("date_added") >= F.lit(test)).select("appid", "date_added", "peak_in_game", at(test))
    days = F.explode(F.array(*[F.lit(last + timedelta(days=d)).cast("timestamp_ntz") for d in range(1, HORIZON + 1)]))
    coming = chart.filter(F.col("date_added") == F.lit(last)).select(
        "appid", days.alias("date_added"), F.lit(None).cast("bigint").alias("peak_in_game"), at(future))
    value = F.coalesce("forecast", "typical")
    return known.unionByName(coming).join(forecasts, ["appid", "origin"], "left").join(
        F.broadcast(others), "origin", "left").select(
        "appid", "date_added", "peak_in_game",
        F.when(value < 0, 0.0).otherwise(value).alias("forecast"))
