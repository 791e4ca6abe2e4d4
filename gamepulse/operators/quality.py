"""Warn-only data checks on lineage columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHECK_COLUMNS = ["check", "table_name", "column_name", "failing_rows"]


def not_null_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: the number of NULLs in ``column``."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failing_rows")).select(
        F.lit("not_null").alias("check"), F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"), "failing_rows")


def unique_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values that occur more than once."""
    repeated = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
                .filter(F.col("count") > 1))
    return repeated.agg(F.count("*").cast("bigint").alias("failing_rows")).select(
        F.lit("unique").alias("check"), F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"), "failing_rows")


def warn_failures(results: DataFrame) -> DataFrame:
    """Log a warning for each failing check; the job carries on whatever the counts.

    The results hold one row per check, so they are collected once (a bounded
    handful of rows) and returned as a small local DataFrame.
    """
    rows = results.collect()
    for row in rows:
        if row["failing_rows"]:
            log.warning("data check %s on %s.%s failed for %d rows", row["check"],
                        row["table_name"], row["column_name"], row["failing_rows"])
    return results.sparkSession.createDataFrame(rows, results.schema)
