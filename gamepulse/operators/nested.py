"""Nested data: child list rows, flattened records, tag rows and platform tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import tag_id

CHILD_COLUMNS = ["list_name", "position", "value", "description"]


def _items(name: str, values) -> Column:
    return F.transform(F.coalesce(F.col(name), F.array()), values)


def child_items(listing_cols: list[str] | None = None) -> Column:
    """All five lists of a listing as one array of (list_name, position, value, description).

    One pass over the listing builds every child row, instead of five scans
    and a union.
    """
    def struct(name, pos, value, description):
        return F.struct(F.lit(name).alias("list_name"), pos.cast("bigint").alias("position"),
                        value.alias("value"), description.alias("description"))

    none = F.lit(None).cast("string")
    return F.concat(
        _items("genres", lambda x, i: struct("genres", i, x["id"], x["description"])),
        _items("categories", lambda x, i: struct("categories", i, x["id"], x["description"])),
        _items("developers", lambda x, i: struct("developers", i, x, none)),
        _items("publishers", lambda x, i: struct("publishers", i, x, none)),
        _items("dlc", lambda x, i: struct("dlc", i, x.cast("string"), none)),
    )


def child_rows(listings: DataFrame, *carry: str) -> DataFrame:
    """One row per element of the five lists, with the carried parent columns."""
    return listings.select(*carry, F.inline(child_items()))


def flatten_struct(df: DataFrame, column: str, sep: str = "__") -> DataFrame:
    """Replace a struct column by one column per member, named ``parent__child``."""
    fields = df.schema[column].dataType.fields
    others = [c for c in df.columns if c != column]
    return df.select(*others, *[F.col(column).getField(f.name).alias(f"{column}{sep}{f.name}")
                                for f in fields])


def tag_rows(stats: DataFrame, *carry: str) -> DataFrame:
    """One row per tag of each game: (appid, tag, user_count, unique_id), and carried columns.

    A NULL tag map gives one ('UNK', -1) row; an empty map gives no row.
    """
    unknown = F.create_map(F.lit("UNK"), F.lit(-1).cast("bigint"))
    rows = stats.select("appid", *carry, F.explode(F.coalesce(F.col("tags"), unknown))
                        .alias("tag", "user_count"))
    return rows.select("appid", "tag", "user_count",
                       tag_id(F.col("appid"), F.col("tag")).alias("unique_id"), *carry)


def platform_tokens(listings: DataFrame) -> DataFrame:
    """Split platform text on white space and commas into lower-case tokens."""
    tokens = F.filter(F.transform(F.split(F.col("platforms"), r"[\s,]+"),
                                  lambda t: F.trim(F.lower(t))), lambda t: t != "")
    return listings.select("appid", F.explode(tokens).alias("platform"))
