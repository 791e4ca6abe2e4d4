"""Clean stored statistics and store listings (narrow transformations, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.operators.nested import tag_rows

CLEAN_STATS_COLUMNS = [
    "appid", "name", "date_added", "developer", "publisher", "positive", "negative",
    "average_2weeks", "median_2weeks", "price", "initialprice", "discount", "ccu",
    "languages", "genre", "tags", "owners_lower_range", "owners_upper_range"]

CLEAN_LISTING_COLUMNS = [
    "name", "appid", "date_added", "required_age", "is_free", "description", "platforms",
    "metacritic", "recommendations", "achievements_number", "release_date", "_load_id",
    "_row_id", "reviews", "controller_support", "english", "release_date_year",
    "release_date_month", "release_date_day"]


# Columns the cleaned statistics leave out by default: the fields no model reads,
# the raw owner range (replaced by its bounds) and the lineage columns.
DEFAULT_DROP = ("score_rank", "average_forever", "median_forever", "userscore", "owners",
                "_row_id", "_load_id")
TEXT_DEFAULTS = ("name", "developer", "publisher", "languages", "genre")


def drop_unused(df: DataFrame, columns=None) -> DataFrame:
    """Drop the given columns (default: ``DEFAULT_DROP``); unknown names are ignored."""
    return df.drop(*[c for c in (DEFAULT_DROP if columns is None else columns) if c in df.columns])


def clean_game_stats(stats: DataFrame, drop_cols=None) -> DataFrame:
    """Split the owner range, drop unused columns, fill text defaults, prices to dollars.

    Dropped by default: score_rank, average_forever, median_forever, userscore,
    owners and lineage. Text is not trimmed or re-cased.
    """
    lower, upper = C.owner_bounds(F.col("owners"))
    with_bounds = stats.withColumns({"owners_lower_range": lower, "owners_upper_range": upper})
    kept = drop_unused(with_bounds, drop_cols)
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_DEFAULTS if c in kept.columns}
    fills.update({c: C.cents_to_dollars(F.col(c)) for c in ("price", "initialprice")
                  if c in kept.columns})
    if "discount" in kept.columns:
        fills["discount"] = C.number_or_zero(F.col("discount"))
    return kept.withColumns(fills)


def game_tags(stats: DataFrame) -> DataFrame:
    """Tag rows of stored statistics: (appid, tag, user_count, unique_id)."""
    return tag_rows(stats)


def clean_listing_columns() -> dict:
    """Clean columns over a listing that already carries ``_release`` (the parsed date)."""
    release = F.col("_release")
    return {
        "name": F.col("name"),
        "appid": F.col("appid"),
        "date_added": F.col("date_added"),
        "required_age": F.col("required_age"),
        "is_free": F.col("is_free"),
        "description": C.listing_description(
            F.col("detailed_description"), F.col("about_the_game"), F.col("short_description"),
            F.col("website"), F.col("header_image")),
        "platforms": C.platform_list(F.col("platform")),
        "metacritic": F.col("metacritic"),
        "recommendations": F.col("recommendations"),
        "achievements_number": F.col("achievements_number"),
        "release_date": release,
        "_load_id": F.col("_load_id"),
        "_row_id": F.col("_row_id"),
        "reviews": F.col("reviews"),
        "controller_support": C.controller_flag(F.col("controller_support")),
        "english": C.supports_english(F.col("supported_languages")),
        "release_date_year": C.date_part_or_zero(F.year, release),
        "release_date_month": C.date_part_or_zero(F.month, release),
        "release_date_day": C.date_part_or_zero(F.dayofmonth, release),
    }


def clean_listings(store: DataFrame, *carry: str) -> DataFrame:
    """Platform text, language and controller flags, release date parts, one description.

    ``carry`` keeps extra stored columns (such as the lists) next to the result.
    """
    cols = clean_listing_columns()
    parsed = store.withColumn("_release", C.parse_release_date(F.col("release_date")))
    return parsed.select(*[c.alias(n) for n, c in cols.items()], *carry)


# Reference SQL (DuckDB dialect) of the owner-range split: NULL owners give 0 and
# 0, a side that is not an integer after removing commas and spaces is NULL.
_OWNER_SIDE = ("CASE WHEN owners IS NULL THEN 0 WHEN regexp_full_match("
               "trim(replace(split_part(owners, '..', {i}), ',', '')), '[+-]?[0-9]+') "
               "THEN CAST(trim(replace(split_part(owners, '..', {i}), ',', '')) AS BIGINT) END")

# Reference SQL of the cleaned statistics.
CLEAN_GAME_STATS_SQL = f"""
SELECT appid, coalesce(name, '') AS name, date_added, coalesce(developer, '') AS developer,
       coalesce(publisher, '') AS publisher, positive, negative, average_2weeks, median_2weeks,
       coalesce(price, 0) / 100.0 AS price, coalesce(initialprice, 0) / 100.0 AS initialprice,
       coalesce(TRY_CAST(discount AS DOUBLE), 0.0) AS discount, ccu,
       coalesce(languages, '') AS languages, coalesce(genre, '') AS genre, tags,
       {_OWNER_SIDE.format(i=1)} AS owners_lower_range,
       CASE WHEN owners IS NULL THEN 0 WHEN strpos(owners, '..') = 0 THEN NULL
            ELSE {_OWNER_SIDE.format(i=2)} END AS owners_upper_range
FROM game_stats
"""

# Reference SQL of the tag rows, with the hashed id (valid for ASCII tag text).
GAME_TAGS_SQL = """
WITH t AS (
  SELECT appid, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS user_count
  FROM game_stats WHERE tags IS NOT NULL
  UNION ALL
  SELECT appid, 'UNK', CAST(-1 AS BIGINT) FROM game_stats WHERE tags IS NULL)
SELECT appid, tag, user_count,
       md5(from_hex('FFFE' || regexp_replace(hex(CAST(appid AS VARCHAR) || tag), '(..)', '\\100', 'g')))
         AS unique_id
FROM t
"""
