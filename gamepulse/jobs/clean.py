"""The cleaning job: clean recently fetched metadata and upsert the clean tables.

Statistics become ``clean_stats`` (keyed on appid) and ``game_tags`` (keyed
on appid and tag, withdrawn tags kept); listings become ``clean_store``
(keyed on appid). A branch whose recent input is empty is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators.refresh import recent
from gamepulse.operators.dedupe import first_per_key
from gamepulse.operators.upsert import upsert
from gamepulse.plans.cleaning import clean_game_stats, clean_listings, game_tags
from gamepulse.sinks.tables import write_table


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(df, keys, [F.col("date_added").desc_nulls_last()])


def _upsert_into(target: DataFrame | None, batch: DataFrame, keys: list[str], path: str) -> DataFrame:
    merged = batch if target is None else upsert(target, batch, keys)
    return write_table(merged, path)


def run_clean(spark: SparkSession, game_stats: DataFrame, store_listings: DataFrame,
              out_dir: str, as_of: datetime, hours: int = 1,
              targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Clean the last ``hours`` of stored metadata and upsert the clean tables.

    Returns (table_name, rows_written): the number of cleaned rows each branch
    wrote, 0 for a skipped branch.
    """
    targets = targets or {}
    written = {"clean_stats": 0, "game_tags": 0, "clean_store": 0}

    recent_stats = recent(game_stats, as_of, hours)
    if not recent_stats.isEmpty():
        clean = clean_game_stats(recent_stats)
        tags = game_tags(recent_stats)
        written["clean_stats"] = clean.count()
        written["game_tags"] = tags.count()
        _upsert_into(targets.get("clean_stats"), _newest(clean, ["appid"]), ["appid"],
                     f"{out_dir}/clean_stats")
        _upsert_into(targets.get("game_tags"),
                     first_per_key(tags, ["appid", "tag"], [F.col("user_count").desc()]),
                     ["appid", "tag"], f"{out_dir}/game_tags")

    recent_store = recent(store_listings, as_of, hours)
    if not recent_store.isEmpty():
        clean = clean_listings(recent_store)
        written["clean_store"] = clean.count()
        _upsert_into(targets.get("clean_store"), _newest(clean, ["appid"]), ["appid"],
                     f"{out_dir}/clean_store")

    return spark.createDataFrame(list(written.items()), "table_name string, rows_written bigint")
