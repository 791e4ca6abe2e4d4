"""Staging views: one row per game and time, child lists, and the preview mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key, schema_order
from gamepulse.operators.nested import child_rows
from gamepulse.plans.cleaning import CLEAN_LISTING_COLUMNS, clean_game_stats, clean_listings

STAGE_CHART_COLUMNS = ["_row_id", "appid", "rank", "peak_in_game", "date_added", "rn"]
LIST_COLUMNS = ("genres", "categories", "developers", "publishers", "dlc")


def best_chart_rows(rows: DataFrame, *extra_order) -> DataFrame:
    """One row per (appid, chart day): lowest rank, then highest peak; NULL appids dropped."""
    order = [F.col("rank").asc_nulls_last(), F.col("peak_in_game").desc_nulls_last(), *extra_order]
    return first_per_key(rows.filter(F.col("appid").isNotNull()), ["appid", "date_added"], order,
                         rank_column="rn")


def stage_chart(history: DataFrame) -> DataFrame:
    """Chart history without NULL games, reruns collapsed to one row per game and day."""
    return best_chart_rows(history, F.col("_row_id").asc_nulls_last()).select(*STAGE_CHART_COLUMNS)


def stage_clean_stats(clean: DataFrame) -> DataFrame:
    """Clean statistics, one row per game and fetch time, without the user count."""
    order = schema_order(clean, exclude=("appid", "date_added"))
    staged = first_per_key(clean, ["appid", "date_added"], order, rank_column="rn")
    return staged.drop("ccu")


def stage_game_stats(stats: DataFrame) -> DataFrame:
    """Stored statistics, cleaned and staged."""
    return stage_clean_stats(clean_game_stats(stats))


# Largest number of repeated (game, fetch time) pairs that is broadcast.
REPEATED_LIMIT = 100_000


def stage_clean_listings(clean: DataFrame) -> DataFrame:
    """Clean listings, one row per game and fetch time, with the raw lists carried along.

    ``clean`` also holds the list columns (see ``clean_listings_with_lists``). Core tables
    that explode a listing's lists use this directly, so they need no join back from
    child rows to the staged parent.

    Which game and fetch time repeat is found from these two columns alone. Only rows
    of such pairs are ordered by all their columns; all others, with their long texts,
    are not shuffled, and columns that a caller doesn't use are not even read.
    """
    keys = ["appid", "date_added"]
    rows = clean.select(*CLEAN_LISTING_COLUMNS, *[F.col(c).alias(f"_list_{c}") for c in LIST_COLUMNS])
    order = [F.col(c).asc_nulls_last() for c in CLEAN_LISTING_COLUMNS if c not in keys]
    repeated = clean.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(
        *[F.col(k).alias(f"_{k}") for k in keys])
    count = repeated.limit(REPEATED_LIMIT + 1).count()
    if count > REPEATED_LIMIT:
        return first_per_key(rows, keys, order, rank_column="rn")
    once = F.lit(1).cast("bigint").alias("rn")
    if not count:
        return rows.select("*", once)
    repeated = F.broadcast(repeated)
    same = F.col("appid").eqNullSafe(F.col("_appid")) & F.col("date_added").eqNullSafe(F.col("_date_added"))
    return rows.join(repeated, same, "left_anti").select("*", once).unionByName(
        first_per_key(rows.join(repeated, same, "left_semi"), keys, order, rank_column="rn"))


def clean_listings_with_lists(store: DataFrame) -> DataFrame:
    """Clean listings next to their five raw lists."""
    return clean_listings(store, *LIST_COLUMNS)


def staged_listing_rows(store: DataFrame) -> DataFrame:
    """Stored listings, cleaned and staged, with their raw lists."""
    return stage_clean_listings(clean_listings_with_lists(store))


STAGE_STORE_COLUMNS = [c for c in CLEAN_LISTING_COLUMNS if c != "_load_id"] + ["rn"]


def stage_store(store: DataFrame) -> DataFrame:
    """Clean listings, one row per game and fetch time, without the load id."""
    return staged_listing_rows(store).select(*STAGE_STORE_COLUMNS)


def stage_child_lists(store: DataFrame) -> DataFrame:
    """The five child lists of stored listings: (list_name, appid, position, value, description)."""
    return child_rows(store, "appid").select("list_name", "appid", "position", "value",
                                              "description")


def staging_preview(chart: DataFrame, stats: DataFrame, store: DataFrame, n: int = 10) -> DataFrame:
    """Test-run mode: the first ``n`` rows of each staging view in key order.

    Each view is cut with a top-``n`` (a bounded per-partition sort), not a
    full sort of the view.
    """
    def head(df: DataFrame, view: str, order: list[str], date_col, pos_col) -> DataFrame:
        top = df.orderBy(*order).limit(n)
        return top.select(F.lit(view).alias("view_name"), "appid",
                          date_col.alias("date_added"), pos_col.alias("position"))

    no_pos = F.lit(None).cast("bigint")
    no_date = F.lit(None).cast("timestamp_ntz")
    parts = [
        head(stage_chart(chart), "stage_chart", ["appid", "date_added"], F.col("date_added"), no_pos),
        head(stage_game_stats(stats), "stage_game_stats", ["appid", "date_added"],
             F.col("date_added"), no_pos),
        head(stage_store(store), "stage_store", ["appid", "date_added"], F.col("date_added"), no_pos),
    ]
    children = stage_child_lists(store)
    for name in LIST_COLUMNS:
        parts.append(head(children.filter(F.col("list_name") == name), f"child_{name}",
                          ["appid", "position"], no_date, F.col("position")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect, tables as views under their names) of the
# staged chart: the rows the staging dedupe keeps.
STAGE_CHART_SQL = """
SELECT _row_id, appid, rank, peak_in_game, date_added, CAST(1 AS BIGINT) AS rn
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY appid, date_added
    ORDER BY rank ASC NULLS LAST, peak_in_game DESC NULLS LAST, _row_id ASC NULLS LAST) AS r
  FROM chart_history WHERE appid IS NOT NULL)
WHERE r = 1
"""

# Reference SQL of the five child lists of stored listings.
STAGE_CHILD_LISTS_SQL = """
WITH s AS (SELECT * FROM store_listings)
SELECT 'genres' AS list_name, appid, CAST(i - 1 AS BIGINT) AS position,
       genres[i].id AS value, genres[i].description AS description
FROM (SELECT appid, genres, unnest(range(1, len(genres) + 1)) AS i FROM s)
UNION ALL
SELECT 'categories', appid, CAST(i - 1 AS BIGINT), categories[i].id, categories[i].description
FROM (SELECT appid, categories, unnest(range(1, len(categories) + 1)) AS i FROM s)
UNION ALL
SELECT 'developers', appid, CAST(i - 1 AS BIGINT), developers[i], NULL
FROM (SELECT appid, developers, unnest(range(1, len(developers) + 1)) AS i FROM s)
UNION ALL
SELECT 'publishers', appid, CAST(i - 1 AS BIGINT), publishers[i], NULL
FROM (SELECT appid, publishers, unnest(range(1, len(publishers) + 1)) AS i FROM s)
UNION ALL
SELECT 'dlc', appid, CAST(i - 1 AS BIGINT), CAST(dlc[i] AS VARCHAR), NULL
FROM (SELECT appid, dlc, unnest(range(1, len(dlc) + 1)) AS i FROM s)
"""
