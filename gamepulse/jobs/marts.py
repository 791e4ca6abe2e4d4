"""Build every staging view, core table and dashboard mart, then run the checks.

Models are produced in dependency order. Staging models are published as
temporary views; core tables and marts are written in full below
``out_dir``, except the incremental ones, which append only unseen rows to
their stored table. Building again below the same folder extends those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.jobs.concurrent import run_all
from gamepulse.operators.quality import warn_failures
from gamepulse.operators.upsert import append_new
from gamepulse.plans import marts, reports, staging
from gamepulse.plans.cleaning import clean_game_stats, game_tags
from gamepulse.sinks.tables import append_table, materialize, read_if_exists, write_table


def append_incremental(spark: SparkSession, batch: DataFrame, path: str,
                       keys: list[str]) -> DataFrame:
    """Append batch rows with no equal stored row; the first run writes everything."""
    # Spark lists the stored files before it writes, so the table can be read and extended in one step.
    append_table(append_new(read_if_exists(spark, path, batch.schema), batch, keys), path)
    return spark.read.schema(batch.schema).parquet(path)


def update_incremental(spark: SparkSession, staged_rows: DataFrame, tags: DataFrame,
                       out_dir: str) -> dict[str, DataFrame]:
    """Bring the genre, category, add-on and tag history tables up to date, side by side."""
    batches = {"game_genres": (marts.game_genres(staged_rows), ["appid", "category"]),
               "game_categories": (marts.game_categories(staged_rows), ["appid", "category"]),
               "game_dlc": (marts.game_dlc(staged_rows), ["appid", "dlc"]),
               "tag_history": (marts.tag_history_rows(tags), ["appid", "tag", "user_count"])}
    tables = run_all(*[(lambda n=name, b=batch, k=keys: append_incremental(spark, b, f"{out_dir}/{n}", k))
                       for name, (batch, keys) in batches.items()])
    return dict(zip(batches, tables))


def build_models(spark: SparkSession, chart_history: DataFrame, clean_stats: DataFrame, tags: DataFrame,
                 clean_store: DataFrame, out_dir: str) -> dict[str, tuple[str, DataFrame]]:
    """Produce all models from the chart and the clean tables; returns name -> (kind, rows).

    ``clean_store`` holds clean listings with their raw lists.
    """
    built: dict[str, tuple[str, DataFrame]] = {}

    def publish(df: DataFrame, name: str, kind: str) -> DataFrame:
        stored = materialize(df, name, kind, out_dir)
        built[name] = kind, stored
        return stored

    stg_chart = publish(staging.stage_chart(chart_history), "stg_chart", "view")
    stg_stats = publish(staging.stage_clean_stats(clean_stats), "stg_stats", "view")
    # Staged listings feed five models: store them once.
    staged_rows = write_table(staging.stage_clean_listings(clean_store), f"{out_dir}/staged_listings")
    stg_store = publish(staged_rows.select(*staging.STAGE_STORE_COLUMNS), "stg_store", "view")
    children = staging.stage_child_lists(clean_store)
    for name in staging.LIST_COLUMNS:
        publish(children.filter(children.list_name == name), f"stg_{name}", "view")

    # Core tables do not depend on each other: build them side by side.
    _, incremental = run_all(
        lambda: publish(marts.rankings(stg_chart, stg_stats), "rankings", "table"),
        lambda: update_incremental(spark, staged_rows, tags, out_dir))
    built.update({name: ("incremental", table) for name, table in incremental.items()})
    history = incremental["tag_history"]

    tag_summary, platforms = run_all(
        lambda: publish(marts.tag_stats(history, stg_chart), "tag_stats", "table"),
        lambda: publish(marts.platform_counts(stg_store), "platform_counts", "table"))
    developers = children.filter(children.list_name == "developers")
    run_all(
        lambda: publish(marts.dashboard_summary(tag_summary, platforms), "dashboard_summary",
                        "table"),
        lambda: publish(marts.games_overview(staged_rows, developers, incremental["game_genres"],
                                             incremental["game_categories"], history, clean_stats),
                        "games_overview", "table"))

    checks = write_table(reports.quality_checks(chart_history, clean_store), f"{out_dir}/quality_checks")
    warn_failures(checks)
    return built


def run_build_marts(spark: SparkSession, chart_history: DataFrame, game_stats: DataFrame,
                    store_listings: DataFrame, out_dir: str, preview: bool = False) -> DataFrame:
    """Produce all models from the stored tables; returns (model, kind, rows) per model."""
    built = build_models(spark, chart_history, clean_game_stats(game_stats), game_tags(game_stats),
                         staging.clean_listings_with_lists(store_listings), out_dir)
    if preview:
        rows = staging.staging_preview(chart_history, game_stats, store_listings)
        built["stg_preview"] = "view", materialize(rows, "stg_preview", "view", out_dir)
    names = sorted(built)
    counts = run_all(*[(lambda df=built[name][1]: df.count()) for name in names])
    rows = [(name, built[name][0], n) for name, n in zip(names, counts)]
    return spark.createDataFrame(rows, "model string, kind string, rows bigint")
