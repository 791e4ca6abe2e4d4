"""Keep one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_column: str | None = None) -> DataFrame:
    """The first row of each key group under ``order``.

    A ``row_number() = 1`` filter, which Spark plans with a partial
    per-partition group limit before the shuffle, so a hot key sends at most
    one row per input partition across the network.
    """
    name = rank_column or "_rn"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = ranked.filter(F.col(name) == 1)
    if rank_column:
        return kept.withColumn(name, F.col(name).cast("bigint"))
    return kept.drop(name)


def schema_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last order over the remaining non-map columns in schema order."""
    cols = []
    for field in df.schema.fields:
        if field.name in exclude or field.dataType.typeName() == "map":
            continue
        cols.append(F.col(field.name).asc_nulls_last())
    return cols
