"""Scan stored tables and landed feeds with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a tables folder with its declared schema."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder holding the table ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)
