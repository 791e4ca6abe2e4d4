"""Table writes. Every write goes to a folder the job owns; inputs are never overwritten."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each execution in this block as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect
    garbage, which adds up over the steps of a long job.
    """
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write (replace) a table at ``path`` and return it read back from storage.

    Reading back cuts the lineage, so later steps start from the stored rows, and
    nothing needs the shuffle files of this step any more.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_released(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path`` (no key checks)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        _ = df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def materialize(df: DataFrame, name: str, kind: str, out_dir: str | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a fully rebuilt table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if out_dir is None:
            raise ValueError("a table needs an output folder")
        stored = write_table(df, f"{out_dir}/{name}")
        stored.createOrReplaceTempView(name)
        return stored
    raise ValueError(f"unknown kind {kind!r}")
