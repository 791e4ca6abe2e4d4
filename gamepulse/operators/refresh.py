"""Which games need fresh metadata: candidates, missing, stale and the work list."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import ts_literal
from gamepulse.operators.dedupe import first_per_key
from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table


def newest_day_ids(chart_rows: DataFrame) -> DataFrame:
    """Distinct games on the newest chart day among the given chart rows.

    The newest day is a one-row aggregate, so the join against it is a
    broadcast of a single row.
    """
    newest = chart_rows.agg(F.max("date_added").alias("_newest"))
    on_newest = chart_rows.join(F.broadcast(newest), F.col("date_added") == F.col("_newest"))
    return on_newest.select("appid").distinct()


def missing_ids(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct candidates with no stored row (age does not matter)."""
    return candidates.select("appid").distinct().join(
        stored.select("appid"), "appid", "left_anti")


def stale_ids(stored: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Stored games with any row strictly older than ``as_of - days`` (whole table)."""
    cutoff = ts_literal(as_of - timedelta(days=days))
    return stored.filter(F.col("date_added") < cutoff).select("appid").distinct()


def ids_to_refresh(candidates: DataFrame, stored: DataFrame, as_of: datetime,
                   days: int = 7) -> DataFrame:
    """Missing or stale games of one stored table."""
    return missing_ids(candidates, stored).union(stale_ids(stored, as_of, days)).distinct()


def refresh_worklist(candidates: DataFrame, stats: DataFrame | None, store: DataFrame | None,
                     as_of: datetime, days: int = 7) -> DataFrame:
    """Games whose statistics and listings must be fetched again.

    If either metadata table does not exist yet (first run) the list is the
    candidates themselves.
    """
    if stats is None or store is None:
        return candidates.select("appid").distinct()
    return (ids_to_refresh(candidates, stats, as_of, days)
            .union(ids_to_refresh(candidates, store, as_of, days)).distinct())


def newest_payloads(feed: DataFrame, worklist: DataFrame) -> DataFrame:
    """Per work-list id: its newest landed response with a body (ties: greatest body).

    The newest time of each id is found without the bodies and stored. It is small, so
    Spark can send it to the responses, and only the newest bodies are shuffled. Where
    it is too large for that, responses are dealt by id and time to meet it, so those of
    a game with a large share of the feed still spread over many tasks.
    """
    wanted = worklist.select(F.col("appid").alias("request_id")).distinct()
    never = F.lit("0001-01-01").cast("timestamp_ntz")
    landed = (feed.filter(F.col("body").isNotNull() & (F.col("body") != ""))
              .withColumn("_at", F.coalesce("fetched_at", never)))
    newest = landed.groupBy("request_id").agg(F.max("_at").alias("_at")).join(wanted, "request_id", "left_semi")
    newest = write_table(newest, run_dir(feed.sparkSession, "newest_times"))
    rows = landed.join(newest, ["request_id", "_at"])
    return first_per_key(rows.select(*feed.columns), ["request_id"],
                         [F.col("fetched_at").desc(), F.col("body").desc()])


def recent(stored: DataFrame, as_of: datetime, hours: int = 1) -> DataFrame:
    """Rows fetched at or after ``as_of - hours`` (no upper bound)."""
    return stored.filter(F.col("date_added") >= ts_literal(as_of - timedelta(hours=hours)))


# Reference SQL (DuckDB dialect) of stale games per table, for a given cutoff
# ``{cutoff}`` (as_of minus the freshness limit).
STALE_IDS_SQL = """
SELECT DISTINCT 'game_stats' AS table_name, appid FROM game_stats
WHERE date_added < TIMESTAMP '{cutoff}'
UNION ALL
SELECT DISTINCT 'store_listings', appid FROM store_listings
WHERE date_added < TIMESTAMP '{cutoff}'
"""

# Reference SQL of recently fetched rows per table, for a lower bound ``{since}``.
RECENT_ROWS_SQL = """
SELECT 'game_stats' AS table_name, appid FROM game_stats WHERE date_added >= TIMESTAMP '{since}'
UNION ALL
SELECT 'store_listings', appid FROM store_listings WHERE date_added >= TIMESTAMP '{since}'
"""


def _chart_rows_sql() -> str:
    from gamepulse.sources.chart_feed import CHART_ROWS_SQL
    return CHART_ROWS_SQL


# Reference SQL of the refresh candidates: games on the newest landed chart day.
CHART_CANDIDATE_IDS_SQL = f"""
WITH rows AS ({_chart_rows_sql()})
SELECT DISTINCT appid FROM rows WHERE date_added = (SELECT max(date_added) FROM rows)
"""

# Reference SQL of candidates missing from each metadata table.
MISSING_IDS_SQL = f"""
WITH c AS ({CHART_CANDIDATE_IDS_SQL})
SELECT 'game_stats' AS table_name, appid FROM c WHERE appid NOT IN (SELECT appid FROM game_stats
                                                                    WHERE appid IS NOT NULL)
UNION ALL
SELECT 'store_listings', appid FROM c WHERE appid NOT IN (SELECT appid FROM store_listings
                                                          WHERE appid IS NOT NULL)
"""

# Reference SQL of the ids each table needs refreshed, for a cutoff ``{{cutoff}}``.
IDS_TO_REFRESH_SQL = f"""
SELECT DISTINCT table_name, appid FROM (
  {MISSING_IDS_SQL}
  UNION ALL
  {STALE_IDS_SQL})
"""

# Reference SQL of the daily work list, for a cutoff ``{{cutoff}}``.
REFRESH_WORKLIST_SQL = f"SELECT DISTINCT appid FROM ({IDS_TO_REFRESH_SQL})"
