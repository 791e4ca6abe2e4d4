"""Contiguous shards of nearly equal size, cut from a global running byte total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table


def running_totals(rows: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over all earlier rows, and ``row_before``, their number.

    Rows are split into ranges of ``order_col`` and stored with their range, so
    a recomputed task can't move them. Only one total per range meets in one
    task; the rows of a range are summed from its total on, range by range.
    Rows that tie on ``order_col`` follow the order of their other columns.
    """
    stored = write_table(rows.repartitionByRange(F.col(order_col).asc_nulls_first())
                         .withColumn("range_no", F.spark_partition_id()), f"{out}/ranges")
    totals = stored.groupBy("range_no").agg(F.sum(value_col).alias("range_sum"), F.count("*").alias("range_rows"))
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range_no", F.coalesce(F.sum("range_sum").over(earlier), F.lit(0)).alias("base"),
                           F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("row_base"))
    order = Window.partitionBy("range_no").orderBy(
        F.col(order_col).asc_nulls_first(), *[c for c in rows.columns if c != order_col])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return stored.join(starts, "range_no").select(
        *rows.columns,
        (F.col("base") + F.coalesce(F.sum(value_col).over(before), F.lit(0))).alias("before"),
        (F.col("row_base") + F.row_number().over(order) - 1).alias("row_before"))


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   row_overhead: int = 16) -> DataFrame:
    """(id, size, text_crc32, shard, slot): contiguous id ranges of nearly equal bytes.

    A row weighs the UTF-8 bytes of its text plus ``row_overhead``; a NULL text
    has none. A row belongs to the shard in whose equal share of the total its
    middle byte falls, so a shard misses its share by less than one row.
    ``slot`` numbers the rows of a shard from 0 in id order. Rows without an id
    come first. An empty table gives no rows.
    """
    out = run_dir(docs.sparkSession, "byte_shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = running_totals(rows, "id", "size", out)
    total = placed.select(F.max(F.col("before") + F.col("size")).alias("total"))
    middle = F.expr("before + size div 2").cast("decimal(30,0)")
    cut = placed.join(F.broadcast(total)).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("total")).cast("int")))
    cut = write_table(cut.drop("total"), f"{out}/placed")
    first = cut.groupBy("shard").agg(F.min("row_before").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("row_before") - F.col("first")).alias("slot"))
