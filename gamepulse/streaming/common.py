"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamepulse import schemas
from gamepulse.sinks.tables import read_if_exists, write_table
from gamepulse.sources.tables import table_path

BATCH = "batch"


def read_landing_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in a folder, with the landing schema."""
    reader = spark.readStream.schema(schemas.LANDING)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def landing_of(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream a feed table from: (folder, file name filter).

    A table stored as a folder is streamed itself. One stored as a single file is
    picked by name from the folder around it, since a stream reads folders only.
    """
    path = table_path(tables_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(jvm_path).isDirectory():
        return path, None
    return tables_dir, f"{name}.parquet"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's own partition, so replays are idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def parsed_store(path: str) -> Callable[[DataFrame], DataFrame]:
    """A function that stores the parsed rows of a batch and returns them read back.

    Unlike cached rows, stored ones are read in pieces of bounded size, and each step
    reads only its columns. They lie next to ``path`` in a folder of this run, where each
    batch replaces the one before; after the run it may be deleted.
    """
    folder = f"{path}.parsed-{uuid.uuid4().hex}"
    return lambda parsed: write_table(parsed, folder)


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches other than ``batch_id`` (None before the first write)."""
    stored = read_if_exists(spark, path, f"{schema}, {BATCH} bigint")
    if stored is None:
        return None
    return stored.filter(F.col(BATCH) != batch_id).drop(BATCH)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by any batch (empty when nothing was written)."""
    stored = read_if_exists(spark, path, f"{schema}, {BATCH} bigint")
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop(BATCH)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything landed so far in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
