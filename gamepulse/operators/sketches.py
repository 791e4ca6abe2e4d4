"""Bounded-memory distinct counts with HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 0.8% standard error, and exact coupon counting for
# small groups, so counts below a hundred come out exact.
LG_CONFIG_K = 14


def approx_distinct(df: DataFrame, group: str, value: str, out: str,
                    lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``group``; sketches merge map-side before the shuffle."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("bigint").alias(out))
