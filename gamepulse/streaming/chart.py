"""Stream landed chart pages into a chart table of one row per game and day.

Late days are accepted (there is no watermark). Each micro-batch appends
only game-day pairs that are unseen, or whose row beats the stored one
(lower rank, then higher peak); the reader keeps the best row per pair.
Rejected pages and entries go to the chart quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.plans.staging import best_chart_rows
from gamepulse.sources import chart_feed
from gamepulse.streaming.common import (earlier_batches, read_batches, read_landing_stream,
                                        run_available, write_batch)

CHART_SCHEMA = "appid bigint, rank bigint, peak_in_game bigint, date_added timestamp_ntz"
CHART_COLUMNS = ["appid", "rank", "peak_in_game", "date_added"]
REJECT_SCHEMA = "fetched_at timestamp_ntz, position bigint, reason string"


def _beats(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``new`` whose game-day is unseen in ``old`` or better than its best row."""
    best_old = best_chart_rows(old).select(
        "appid", "date_added", F.col("rank").alias("_r"), F.col("peak_in_game").alias("_p"))
    joined = new.join(best_old, ["appid", "date_added"], "left")
    better = (F.col("_r").isNull() | (F.col("rank") < F.col("_r"))
              | ((F.col("rank") == F.col("_r")) & (F.col("peak_in_game") > F.col("_p"))))
    return joined.filter(better).select(*CHART_COLUMNS)


def chart_batch_handler(target: str, quarantine: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = batch.persist()
        rows = best_chart_rows(chart_feed.chart_rows(pages)).select(*CHART_COLUMNS)
        stored = earlier_batches(spark, target, CHART_SCHEMA, batch_id)
        new_rows = rows if stored is None else _beats(rows, stored)
        write_batch(new_rows, target, batch_id)
        write_batch(chart_feed.chart_rejects(pages), quarantine, batch_id)
        pages.unpersist()
    return handle


def run_chart_stream(spark: SparkSession, landing: str, target: str, quarantine: str,
                     checkpoint: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every chart page landed so far, then stop."""
    stream = read_landing_stream(spark, landing, file_glob, max_files_per_trigger)
    run_available(stream, chart_batch_handler(target, quarantine), checkpoint)


def read_chart_table(spark: SparkSession, target: str) -> DataFrame:
    """The streamed chart: the best row per game and day."""
    return best_chart_rows(read_batches(spark, target, CHART_SCHEMA)).select(*CHART_COLUMNS)


def read_chart_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, REJECT_SCHEMA)
