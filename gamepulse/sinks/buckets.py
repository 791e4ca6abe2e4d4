"""Keyed tables in hash buckets: a merge rewrites only the buckets that hold its keys.

A table is a plain Parquet folder, partitioned by ``bucket``, a hash of the key. Spark's
dynamic partition overwrite replaces the touched buckets and leaves all others alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key
from gamepulse.operators.upsert import upsert
from gamepulse.sinks.tables import read_if_exists

BUCKET = "bucket"
BUCKETS = 64

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias(BUCKET)


def _write(df: DataFrame, path: str) -> None:
    df.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(BUCKET).parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The whole table (empty when nothing was written yet)."""
    stored = read_if_exists(spark, path, f"{schema}, {BUCKET} int")
    return spark.createDataFrame([], schema) if stored is None else stored.drop(BUCKET)


def newest_wins(keys: Sequence[str], time_col: str = "date_added", tiebreak: str = "body") -> Merge:
    """A merge that keeps, per key, the row with the greatest time, then the greatest tie-break.

    It gives the same table whatever the order and number of merges of a row.
    """
    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        order = [F.col(time_col).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()]
        return first_per_key(stored.unionByName(batch), keys, order)
    return merge


def batch_wins(keys: Sequence[str]) -> Merge:
    """A merge that replaces stored rows whose key is in the batch, which holds each key once."""
    return lambda stored, batch: upsert(stored, batch, keys)


def _known(spark: SparkSession, record: str) -> list[int] | None:
    """The buckets that a merge has noted in ``record`` (None when it hasn't, or failed to)."""
    noted = read_if_exists(spark, record, "buckets array<int>")
    row = None if noted is None else noted.first()
    return None if row is None else row[0]


def _note(spark: SparkSession, record: str, touched: list[int]) -> None:
    spark.createDataFrame([(touched,)], "buckets array<int>").coalesce(1).write.mode("overwrite").parquet(record)


def merge_into_buckets(batch: DataFrame, path: str, schema: str, keys: Sequence[str], merge: Merge,
                       run: str, buckets: int = BUCKETS) -> list[int]:
    """Merge a batch into the table at ``path``; returns the buckets it rewrote.

    ``merge(stored, batch)`` sees the stored rows of the batch's buckets only. ``run``
    names this merge. Its result is stored next to the table before the buckets are
    replaced; when a merge of the same name is repeated after a failure, that stored
    result is used, so a half-replaced table can't lose rows. Stored results of older
    merges are no longer needed and may be deleted.

    The merge that starts the table replaces nothing, so it writes its rows only once.
    If it fails, repeating it starts the table again.
    """
    spark = batch.sparkSession
    pending = f"{path}.merges/{run}"
    touched = _known(spark, f"{pending}/_done")
    if touched is None:
        batch = batch.withColumn(BUCKET, _bucket(keys, buckets))
        stored = read_if_exists(spark, path, f"{schema}, {BUCKET} int")
        if stored is None or _known(spark, f"{pending}/_start") is not None:
            return _start_table(batch, path, merge, pending)
        # At most one row per bucket reaches the driver.
        touched = sorted(row[0] for row in batch.select(BUCKET).distinct().collect())
        if touched:
            merged = merge(stored.filter(F.col(BUCKET).isin(touched)).select(*batch.columns), batch)
            merged.write.mode("overwrite").parquet(f"{pending}/rows")
        _note(spark, f"{pending}/_done", touched)
    elif _known(spark, f"{pending}/_start") is not None:
        return touched
    if touched:
        _write(spark.read.schema(f"{schema}, {BUCKET} int").parquet(f"{pending}/rows"), path)
    return touched


def _start_table(batch: DataFrame, path: str, merge: Merge, pending: str) -> list[int]:
    """Write the first rows of a table; returns their buckets."""
    spark = batch.sparkSession
    _note(spark, f"{pending}/_start", [])
    _write(merge(batch.limit(0), batch), path)
    written = read_if_exists(spark, path, f"{BUCKET} int")
    # The folders of the files name the buckets, so no row is read.
    files = [] if written is None else written.inputFiles()
    touched = sorted({int(file.split(f"/{BUCKET}=")[1].split("/")[0]) for file in files})
    _note(spark, f"{pending}/_done", touched)
    return touched
