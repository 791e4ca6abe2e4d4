"""Operational reports over the stored tables and landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import row_id
from gamepulse.operators.nested import child_rows, flatten_struct
from gamepulse.operators.quality import not_null_check, unique_check
from gamepulse.operators.upsert import newest_per_key
from gamepulse.schemas import CHILD_LISTS
from gamepulse.sources import chart_feed, stats_feed, store_feed


def chart_reruns(history: DataFrame) -> DataFrame:
    """Per chart day: distinct loads, rows (NULL games included) and distinct games."""
    return history.groupBy("date_added").agg(
        F.countDistinct("_load_id").alias("loads"), F.count("*").alias("rows"),
        F.countDistinct("appid").alias("games"))


def games_without_metadata(history: DataFrame, stats: DataFrame, store: DataFrame) -> DataFrame:
    """Charted games lacking a stored statistics row or a stored listing."""
    charted = history.filter(F.col("appid").isNotNull()).select("appid").distinct()
    has_stats = stats.select("appid").distinct().withColumn("_s", F.lit(True))
    has_store = store.select("appid").distinct().withColumn("_l", F.lit(True))
    flagged = (charted.join(has_stats, "appid", "left").join(has_store, "appid", "left")
               .select("appid", F.col("_s").isNull().alias("missing_stats"),
                       F.col("_l").isNull().alias("missing_store")))
    return flagged.filter(F.col("missing_stats") | F.col("missing_store"))


def _failed(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("body").isNull() | (F.col("body") == "")).select(
        "fetched_at", F.lit("failed").alias("status"))


def feed_health(chart: DataFrame, stats: DataFrame, store: DataFrame) -> DataFrame:
    """Per feed and UTC landing day: responses, failed, dropped, rejected and accepted."""
    pages = chart_feed.parse_pages(chart).select(
        "fetched_at", F.when(F.col("page_reason").isNull(), "accepted").otherwise("rejected")
        .alias("status"))
    stat_rows = stats_feed.parse_stats(stats).select(
        "fetched_at", F.when(F.col("reason") == "", "accepted").otherwise("rejected").alias("status"))
    listings = store_feed.response_status(store).select("fetched_at", "status")
    tagged = (_failed(chart).unionByName(pages).withColumn("feed", F.lit("chart"))
              .unionByName(_failed(stats).unionByName(stat_rows).withColumn("feed", F.lit("stats")))
              .unionByName(_failed(store).unionByName(listings).withColumn("feed", F.lit("store"))))
    counts = {s: F.count_if(F.col("status") == s).cast("bigint").alias(s)
              for s in ("failed", "dropped", "rejected", "accepted")}
    return tagged.groupBy("feed", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("responses"), *counts.values())


def stats_tags_json(stats: DataFrame) -> DataFrame:
    """Each stored game's tag-vote map as one JSON object text (NULL map gives NULL)."""
    return stats.select("appid", F.to_json("tags").alias("tags_json"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, repeats and NULL rows included."""
    parts = [df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_listing(store: DataFrame) -> DataFrame:
    """Platform flags as ``platform__windows``, ``platform__linux``, ``platform__mac``."""
    flat = flatten_struct(store.select("appid", "platform"), "platform")
    return flat.select("appid", "platform__windows", "platform__linux", "platform__mac")


def row_lineage_ids(stats: DataFrame, store: DataFrame) -> DataFrame:
    """A deterministic row id per metadata row, derived from table name and appid."""
    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), "appid",
                         row_id(name, F.col("appid")).alias("row_id"))
    return ids(stats, "game_stats").unionByName(ids(store, "store_listings"))


def quality_checks(history: DataFrame, store: DataFrame) -> DataFrame:
    """Seven not-null and two uniqueness checks on lineage columns (warn-only)."""
    children = child_rows(store, "appid")
    child_nulls = children.groupBy("list_name").agg(
        F.count_if(F.col("appid").isNull()).cast("bigint").alias("failing_rows"))
    names = history.sparkSession.createDataFrame([(n,) for n in CHILD_LISTS], "list_name string")
    child_checks = names.join(child_nulls, "list_name", "left").select(
        F.lit("not_null").alias("check"), F.concat(F.lit("child_"), "list_name").alias("table_name"),
        F.lit("appid").alias("column_name"),
        F.coalesce("failing_rows", F.lit(0).cast("bigint")).alias("failing_rows"))
    return (not_null_check(history, "chart_history", "_row_id")
            .unionByName(not_null_check(store, "store_listings", "_row_id"))
            .unionByName(child_checks)
            .unionByName(unique_check(history, "chart_history", "_row_id"))
            .unionByName(unique_check(store, "store_listings", "_row_id")))


# Reference SQL (DuckDB dialect) of the rerun report.
CHART_RERUNS_SQL = """
SELECT date_added, CAST(count(DISTINCT _load_id) AS BIGINT) AS loads,
       CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT appid) AS BIGINT) AS games
FROM chart_history GROUP BY date_added
"""

# Reference SQL of charted games lacking metadata.
GAMES_WITHOUT_METADATA_SQL = """
SELECT c.appid, s.appid IS NULL AS missing_stats, l.appid IS NULL AS missing_store
FROM (SELECT DISTINCT appid FROM chart_history WHERE appid IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT appid FROM game_stats) s ON c.appid = s.appid
LEFT JOIN (SELECT DISTINCT appid FROM store_listings) l ON c.appid = l.appid
WHERE s.appid IS NULL OR l.appid IS NULL
"""

# Reference SQL of the per-table row counts.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in ("chart_feed", "stats_feed", "store_feed", "chart_history", "game_stats",
                 "store_listings"))

# Reference SQL of the flattened platform flags.
FLATTEN_LISTING_SQL = """
SELECT appid, platform.windows AS platform__windows, platform.linux AS platform__linux,
       platform.mac AS platform__mac
FROM store_listings
"""

# Reference SQL of the lineage-column checks.
QUALITY_CHECKS_SQL = """
WITH lists AS (
  SELECT 'genres' AS list_name, appid, len(genres) AS n FROM store_listings
  UNION ALL SELECT 'categories', appid, len(categories) FROM store_listings
  UNION ALL SELECT 'developers', appid, len(developers) FROM store_listings
  UNION ALL SELECT 'publishers', appid, len(publishers) FROM store_listings
  UNION ALL SELECT 'dlc', appid, len(dlc) FROM store_listings),
names AS (SELECT unnest(['genres', 'categories', 'developers', 'publishers', 'dlc']) AS list_name)
SELECT 'not_null' AS "check", 'chart_history' AS table_name, '_row_id' AS column_name,
       CAST(count(*) FILTER (WHERE _row_id IS NULL) AS BIGINT) AS failing_rows FROM chart_history
UNION ALL
SELECT 'not_null', 'store_listings', '_row_id',
       CAST(count(*) FILTER (WHERE _row_id IS NULL) AS BIGINT) FROM store_listings
UNION ALL
SELECT 'not_null', 'child_' || n.list_name, 'appid',
       CAST(coalesce(sum(CASE WHEN l.appid IS NULL THEN l.n ELSE 0 END), 0) AS BIGINT)
FROM names n LEFT JOIN lists l ON l.list_name = n.list_name AND l.n > 0 GROUP BY n.list_name
UNION ALL
SELECT 'unique', 'chart_history', '_row_id', CAST(count(*) AS BIGINT)
FROM (SELECT _row_id FROM chart_history WHERE _row_id IS NOT NULL GROUP BY _row_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique', 'store_listings', '_row_id', CAST(count(*) AS BIGINT)
FROM (SELECT _row_id FROM store_listings WHERE _row_id IS NOT NULL GROUP BY _row_id HAVING count(*) > 1)
"""


def discount_watch(stats: DataFrame, accepted: DataFrame) -> DataFrame:
    """Games whose price, list price or discount changed in a newer accepted response.

    ``accepted`` holds accepted statistics rows (with ``fetched_at`` and ``body``);
    per game the newest one (ties: greatest body) is compared, null-safely, with the
    stored row, and only responses later than the stored row count.
    """
    newest = newest_per_key(accepted, ["appid"]).select(
        "appid", "fetched_at", F.col("price").alias("new_price"),
        F.col("initialprice").alias("new_initialprice"), F.col("discount").alias("new_discount"))
    stored = stats.select("appid", F.col("date_added").alias("stored_at"),
                          F.col("price").alias("stored_price"),
                          F.col("initialprice").alias("stored_initialprice"),
                          F.col("discount").alias("stored_discount"))
    joined = newest.join(stored, "appid", "inner")
    changed = ~(F.col("new_price").eqNullSafe(F.col("stored_price"))
                & F.col("new_initialprice").eqNullSafe(F.col("stored_initialprice"))
                & F.col("new_discount").eqNullSafe(F.col("stored_discount")))
    return joined.filter((F.col("fetched_at") > F.col("stored_at")) & changed).select(
        "appid", "stored_at", "fetched_at", "stored_price", "new_price", "stored_initialprice",
        "new_initialprice", "stored_discount", "new_discount")


def _stats_rows_with_body_sql() -> str:
    from gamepulse.sources.stats_feed import STATS_ROWS_WITH_BODY_SQL
    return STATS_ROWS_WITH_BODY_SQL


# Reference SQL of the price and discount changes in newer accepted responses.
DISCOUNT_WATCH_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, body DESC) AS r
    FROM ({_stats_rows_with_body_sql()})) WHERE r = 1)
SELECT n.appid, s.date_added AS stored_at, n.fetched_at, s.price AS stored_price,
       n.price AS new_price, s.initialprice AS stored_initialprice,
       n.initialprice AS new_initialprice, s.discount AS stored_discount,
       n.discount AS new_discount
FROM newest n JOIN game_stats s ON n.appid = s.appid
WHERE n.fetched_at > s.date_added
  AND NOT (n.price IS NOT DISTINCT FROM s.price AND n.initialprice IS NOT DISTINCT FROM s.initialprice
           AND n.discount IS NOT DISTINCT FROM s.discount)
"""


def owners_band_counts(clean_stats: DataFrame) -> DataFrame:
    """Games per owner band of the cleaned statistics, with their mean positive review share.

    The share of a game is positive / (positive + negative); games without reviews
    have no share and do not enter the mean. Bands aggregate partially map-side.
    """
    total = F.col("positive") + F.col("negative")
    share = F.when(total > 0, F.col("positive") / total)
    return clean_stats.groupBy("owners_lower_range", "owners_upper_range").agg(
        F.count("*").alias("games"), F.avg(share).alias("positive_share"))


def _clean_stats_sql() -> str:
    from gamepulse.plans.cleaning import CLEAN_GAME_STATS_SQL
    return CLEAN_GAME_STATS_SQL


# Reference SQL of the owner bands.
OWNERS_BAND_COUNTS_SQL = f"""
SELECT owners_lower_range, owners_upper_range, CAST(count(*) AS BIGINT) AS games,
       avg(CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END)
         AS positive_share
FROM ({_clean_stats_sql()}) GROUP BY owners_lower_range, owners_upper_range
"""
