"""Periods in time: price history, prices valid on a chart day, and stays in the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key

PRICE = ["price", "initialprice"]


def _changes(rows: DataFrame, *partition: str) -> DataFrame:
    """Rows whose price differs from the one before in their partition, and its first row."""
    before = Window.partitionBy(*partition).orderBy("fetched_at")
    price = F.struct(*PRICE)
    last = F.lag(price).over(before)
    return rows.withColumn("_same", last.isNotNull() & last.eqNullSafe(price)).filter("not _same").drop("_same")


def price_history(accepted: DataFrame) -> DataFrame:
    """(appid, valid_from, valid_to, price, initialprice): periods of unchanged prices, in cents.

    ``accepted`` holds accepted statistics responses. Of several with one fetch time the
    one with the greatest body counts. A period lasts until the next one starts; the last
    is open. NULL equals NULL here, and differs from 0.

    Changes are looked for within each day first. A popular game's many responses are so
    reduced in parallel, and only its changes and one row a day are put in order as a whole.
    """
    rows = first_per_key(accepted.select("appid", "fetched_at", "body", *PRICE).filter("appid is not null"),
                         ["appid", "fetched_at"], [F.col("body").desc_nulls_last()]).drop("body")
    daily = _changes(rows.withColumn("_day", F.to_date("fetched_at")), "appid", "_day")
    periods = _changes(daily.drop("_day"), "appid")
    following = F.lead("fetched_at").over(Window.partitionBy("appid").orderBy("fetched_at"))
    return periods.select("appid", F.col("fetched_at").alias("valid_from"), following.alias("valid_to"), *PRICE)


def chart_prices(chart: DataFrame, periods: DataFrame) -> DataFrame:
    """Chart rows with the price last known when their day ended (NULL if there was none).

    Days and price periods of a game are sorted together once, and each day takes the
    last period before it, so no join compares every price with every day.
    """
    price = F.struct(*PRICE)
    days = chart.withColumns({"_at": F.col("date_added") + F.expr("interval 1 day"), "_day": F.lit(0),
                              "_price": F.lit(None).cast(periods.select(price.alias("p")).schema["p"].dataType)})
    starts = periods.select("appid", F.col("valid_from").alias("_at"), F.lit(1).alias("_day"), price.alias("_price"))
    both = days.unionByName(starts, allowMissingColumns=True)
    # A price fetched exactly at the end of the day comes too late: days sort first.
    known = F.last("_price", ignorenulls=True).over(
        Window.partitionBy("appid").orderBy("_at", "_day").rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("_known", known).filter("_day = 0").select(
        *chart.columns, *[F.col(f"_known.{c}").alias(c) for c in PRICE])


def discount_effect(chart: DataFrame, periods: DataFrame) -> DataFrame:
    """Per game: chart days and mean peak players on sale and at full price.

    Days without a known price count for neither.
    """
    priced = chart_prices(chart, periods).filter("price is not null and initialprice is not null")
    sale = F.col("price") < F.col("initialprice")
    return priced.groupBy("appid").agg(
        F.count_if(sale).alias("sale_days"), F.count_if(~sale).alias("full_price_days"),
        F.avg(F.when(sale, F.col("peak_in_game"))).alias("sale_peak"),
        F.avg(F.when(~sale, F.col("peak_in_game"))).alias("full_price_peak"))


def chart_stays(chart: DataFrame) -> DataFrame:
    """Unbroken stays of each game in the chart, over the days that have a chart.

    ``chart`` holds one row per game and day. Chart days are numbered without gaps; the
    table of numbers has one row per calendar day at most, so it is broadcast.
    """
    days = chart.select("date_added").distinct().withColumn(
        "_number", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("date_added")))
    numbered = chart.join(F.broadcast(days), "date_added")
    in_game = F.row_number().over(Window.partitionBy("appid").orderBy("_number"))
    return numbered.withColumn("_stay", F.col("_number") - in_game).groupBy("appid", "_stay").agg(
        F.min("date_added").alias("first_day"), F.max("date_added").alias("last_day"),
        F.count("*").alias("days"), F.min("rank").alias("best_rank"),
        F.max("peak_in_game").alias("max_peak")).drop("_stay")


def _chart_sql() -> str:
    from gamepulse.jobs.backfill import CHART_BACKFILL_SQL
    return CHART_BACKFILL_SQL


def _stats_sql() -> str:
    from gamepulse.sources.stats_feed import STATS_ROWS_WITH_BODY_SQL
    return STATS_ROWS_WITH_BODY_SQL


# Reference SQL (DuckDB dialect) of the price periods: runs of equal prices per game.
PRICE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM (
    SELECT appid, date_added AS t, price AS p, initialprice AS i,
           row_number() OVER (PARTITION BY appid, date_added ORDER BY body DESC) AS n
    FROM ({_stats_sql()})) WHERE n = 1),
c AS (SELECT *, lag(t) OVER w IS NULL OR p IS DISTINCT FROM lag(p) OVER w
                OR i IS DISTINCT FROM lag(i) OVER w AS new FROM r WINDOW w AS (PARTITION BY appid ORDER BY t))
SELECT appid, t AS valid_from, lead(t) OVER (PARTITION BY appid ORDER BY t) AS valid_to,
       p AS price, i AS initialprice
FROM c WHERE new
"""

# Reference SQL of the mean peak players on sale and at full price, by an as-of join.
DISCOUNT_EFFECT_SQL = f"""
WITH d AS (SELECT c.appid, c.peak_in_game AS peak, h.price < h.initialprice AS sale
           FROM ({_chart_sql()}) c ASOF JOIN ({PRICE_HISTORY_SQL}) h
             ON c.appid = h.appid AND c.date_added + INTERVAL 1 DAY > h.valid_from)
SELECT appid, count(*) FILTER (sale) AS sale_days, count(*) FILTER (NOT sale) AS full_price_days,
       avg(peak) FILTER (sale) AS sale_peak, avg(peak) FILTER (NOT sale) AS full_price_peak
FROM d WHERE sale IS NOT NULL GROUP BY appid
"""

# Reference SQL of the stays: chart days get dense numbers, unbroken runs share a difference.
CHART_STAYS_SQL = f"""
WITH c AS (SELECT *, dense_rank() OVER (ORDER BY date_added) AS day FROM ({_chart_sql()})),
s AS (SELECT *, day - row_number() OVER (PARTITION BY appid ORDER BY day) AS stay FROM c)
SELECT appid, min(date_added) AS first_day, max(date_added) AS last_day, count(*) AS days,
       min(rank) AS best_rank, max(peak_in_game) AS max_peak
FROM s GROUP BY appid, stay
"""
