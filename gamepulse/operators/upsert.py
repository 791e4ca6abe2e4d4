"""Write semantics of the stored tables as DataFrame operations.

Upserts and incremental appends compute the new table content; writing it
to storage is the sink's job (see ``gamepulse.sinks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the batch, insert the rest, delete nothing.

    The batch must hold one row per key (see ``newest_per_key``). The target
    side is reduced to a key anti-join, so only keys cross the network once.
    """
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns), allowMissingColumns=False)


def newest_per_key(batch: DataFrame, keys: Sequence[str], time_col: str = "fetched_at",
                   tiebreak: str | None = "body") -> DataFrame:
    """One row per key: the greatest ``time_col``, ties broken by ``tiebreak`` descending."""
    order = [F.col(time_col).desc_nulls_last()]
    if tiebreak:
        order.append(F.col(tiebreak).desc_nulls_last())
    return first_per_key(batch, keys, order)


def replace_children(target: DataFrame, parents: DataFrame, children: DataFrame,
                     parent_key: Sequence[str]) -> DataFrame:
    """Child rows after upserting ``parents``: a refreshed parent's children are replaced whole.

    A parent whose list became empty or NULL keeps no child rows.
    """
    kept = target.join(parents.select(*parent_key).distinct(), list(parent_key), "left_anti")
    return kept.unionByName(children.select(*target.columns))


def append_new(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key equals no target row by plain equality.

    NULL never equals anything, so rows with a NULL key are appended again on
    every run, and duplicates inside the batch are all kept.
    """
    if target is None:
        return batch
    stored = target.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    cond: Column | None = None
    for k in keys:
        c = F.col(k) == F.col(f"_stored_{k}")
        cond = c if cond is None else cond & c
    return batch.join(stored, cond, "left_anti")


def newer_than_stored(stored: DataFrame, incoming: DataFrame, key: str = "appid",
                      time_col: str = "date_added", tiebreak: str | None = "body") -> DataFrame:
    """Current state after applying incoming rows that are newer than the stored row.

    For each key: the incoming row with the greatest ``time_col`` (ties:
    greatest ``tiebreak``) when it is strictly later than the stored row or
    none is stored; otherwise the stored row. Order-independent, so replaying
    incoming rows in any batches gives the same state.
    """
    cols = stored.columns
    stored_side = stored.select(*cols, F.lit(1).alias("_stored"),
                                F.lit(None).cast("string").alias("_tb"))
    tb = F.col(tiebreak) if tiebreak else F.lit(None).cast("string")
    incoming_side = incoming.select(*cols, F.lit(0).alias("_stored"), tb.alias("_tb"))
    both = stored_side.unionByName(incoming_side)
    order = [F.col(time_col).desc_nulls_last(), F.col("_stored").desc(),
             F.col("_tb").desc_nulls_last()]
    return first_per_key(both, [key], order).select(*cols)
