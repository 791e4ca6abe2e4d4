"""Column rules used by the cleaning and staging jobs.

All are native expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date formats tried in order; the first that matches the whole text wins.
RELEASE_DATE_FORMATS = (
    "d MMM, yyyy", "MMM d, yyyy", "d MMMM, yyyy", "MMMM d, yyyy", "d MMM yyyy",
    "yyyy-MM-dd", "MMM yyyy", "MMMM yyyy", "yyyy",
)

# Labels that the cleaned listing uses for its three platform flags, in order.
PLATFORM_LABELS = (("windows", "platform__windows"), ("linux", "platform__linux"),
                   ("mac", "platform__mac"))

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def ts_literal(value: datetime | str) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def day_of_epoch_seconds(seconds: Column) -> Column:
    """Midnight (UTC) of the day that contains the given epoch second."""
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("timestamp_ntz")


def integer_text(text: Column) -> Column:
    """Decimal text (optional sign) as bigint; anything else is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def owner_bounds(owners: Column) -> tuple[Column, Column]:
    """Split an owner range ``"20,000 .. 40,000"`` into lower and upper bounds.

    Each side loses its commas and surrounding spaces; a side that is not an
    integer (or is missing) is NULL, and a NULL range gives 0 and 0.
    """
    def side(i: int) -> Column:
        part = F.split_part(owners, F.lit(".."), F.lit(i))
        return integer_text(F.trim(F.replace(part, F.lit(","), F.lit(""))))

    lower = F.when(owners.isNull(), F.lit(0).cast("bigint")).otherwise(side(1))
    upper = F.when(owners.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(F.size(F.split(owners, r"\.\.")) >= 2, side(2)))
    return lower, upper


def cents_to_dollars(cents: Column) -> Column:
    return F.coalesce(cents, F.lit(0)).cast("double") / F.lit(100.0)


def number_or_zero(text: Column) -> Column:
    """Text read as a number; NULL or non-numeric text gives 0.0."""
    return F.coalesce(F.when(text.rlike(NUMBER_TEXT), text.try_cast("double")), F.lit(0.0))


def platform_list(platform: Column) -> Column:
    """Space-joined labels of the true platform flags; none gives ''."""
    return F.concat_ws(" ", *[F.when(platform.getField(flag), F.lit(label))
                              for flag, label in PLATFORM_LABELS])


def supports_english(languages: Column) -> Column:
    return F.coalesce(F.lower(languages).contains("english"), F.lit(False))


def controller_flag(support: Column) -> Column:
    """1 for exactly 'full', 0 for anything else including NULL."""
    return F.when(support == F.lit("full"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


# The shape each format can match; a format is only tried on text of its shape,
# so unparsable text does not pay for nine failed parses.
_FORMAT_SHAPES = {
    "d MMM, yyyy": r"^[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$",
    "d MMMM, yyyy": r"^[0-9]{1,2} [A-Za-z]+, [0-9]{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
    "d MMM yyyy": r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "MMM yyyy": r"^[A-Za-z]{3} [0-9]{4}$",
    "MMMM yyyy": r"^[A-Za-z]+ [0-9]{4}$",
    "yyyy": r"^[0-9]{4}$",
}


def parse_release_date(text: Column) -> Column:
    """Midnight of the date given in free text, or NULL when no format fits."""
    return F.coalesce(*[F.when(text.rlike(_FORMAT_SHAPES[fmt]), F.try_to_date(text, fmt))
                        for fmt in RELEASE_DATE_FORMATS]).cast("timestamp_ntz")


def date_part_or_zero(part, ts: Column) -> Column:
    return F.coalesce(part(ts), F.lit(0)).cast("bigint")


def listing_description(detailed: Column, about: Column, short: Column,
                        website: Column, header_image: Column) -> Column:
    """One text of the three descriptions, the website and the header image."""
    missing = F.lit("Not available")
    return F.concat(F.coalesce(detailed, F.lit("")), F.lit(" "),
                    F.coalesce(about, F.lit("")), F.lit(" "),
                    F.coalesce(short, F.lit("")),
                    F.lit(" Website: "), F.coalesce(website, missing),
                    F.lit(" Game Image: "), F.coalesce(header_image, missing))


def tag_id(appid: Column, tag: Column) -> Column:
    """MD5 hex of a UTF-16 text (little-endian with byte-order mark) of appid and tag.

    The id and tag are joined without a separator, as the tag table has
    always keyed them.
    """
    text = F.concat(appid.cast("string"), tag)
    return F.md5(F.concat(F.unhex(F.lit("FFFE")), F.encode(text, "UTF-16LE")))


def row_id(table_name: str, appid: Column) -> Column:
    """Deterministic row id of a keyed table row: the table name and the key."""
    return F.concat(F.lit(f"{table_name}:"), appid.cast("string"))
