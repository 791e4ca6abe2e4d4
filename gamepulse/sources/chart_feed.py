"""Parse landed chart pages into typed chart rows and quarantined rejects.

A page is one response: ``{"<any key>": {"rollup_date": <epoch s>, "ranks":
[...]}}``. Only the first member of the envelope is read, whatever its key
(member order is kept by parsing the envelope into a map). ``rollup_date``
must be a JSON integer. Each rank entry needs integral ``appid``, ``rank``,
``last_week_rank`` and ``peak_in_game`` (JSON integers or digit strings);
the chart day is midnight UTC of the day of ``rollup_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import json as J
from gamepulse.functions.columns import day_of_epoch_seconds

ENTRY_FIELDS = ("appid", "rank", "last_week_rank", "peak_in_game")


def has_body(feed: DataFrame) -> DataFrame:
    """Drop failed requests: NULL or empty bodies."""
    return feed.filter(F.col("body").isNotNull() & (F.col("body") != ""))


def parse_pages(feed: DataFrame) -> DataFrame:
    """One row per landed page with a body: page checks, chart day and entries.

    Columns: fetched_at, page_reason (NULL when the page is accepted),
    rollup_date, date_added, chart_day, ranks (array<variant>).
    """
    pages = J.parse_envelope(has_body(feed).select("fetched_at", "body"))
    pages = pages.selectExpr("fetched_at", "_env", "try_element_at(map_values(_env), 1) AS _first")
    pages = pages.selectExpr(
        "fetched_at", "_env", "_first", f"{J.json_type('_first')} AS _t_first",
        f"{J.member('_first', 'rollup_date')} AS _m_rollup",
        f"{J.as_array(J.member('_first', 'ranks'))} AS ranks")
    pages = pages.selectExpr(
        "fetched_at", "_env", "_t_first", "ranks",
        f"CASE WHEN {J.json_type('_m_rollup')} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') "
        "THEN try_variant_get(_m_rollup, '$', 'bigint') END AS rollup_date")
    pages = pages.selectExpr(
        "fetched_at",
        "CASE WHEN _env IS NULL THEN 'body is not a JSON object' "
        f"WHEN NOT {J.startswith('_t_first', 'OBJECT')} THEN 'first member is not an object' "
        "WHEN rollup_date IS NULL THEN 'rollup_date is not an integer' "
        "WHEN ranks IS NULL THEN 'ranks is not an array' END AS page_reason",
        "rollup_date", "ranks")
    day = day_of_epoch_seconds(F.col("rollup_date"))
    return J.fence(pages.withColumns({"date_added": day, "chart_day": day.cast("date")}))


def parse_entries(pages: DataFrame) -> DataFrame:
    """One row per rank entry of accepted pages, with its entry reason ('' if valid)."""
    entries = (pages.filter(F.col("page_reason").isNull())
               .selectExpr("fetched_at", "date_added", "posexplode(ranks) AS (position, _e)"))
    entries = J.with_members(entries, "_e", ENTRY_FIELDS, typed=ENTRY_FIELDS)
    values = {f: J.as_integer(J.m(f), J.t(f)) for f in ENTRY_FIELDS}
    entries = entries.selectExpr(
        "fetched_at", "CAST(position AS bigint) AS position",
        *[f"{values[f]} AS {f}" for f in ENTRY_FIELDS], "date_added")
    reason = J.reasons((f"{f} IS NULL", f"{f} is missing, null or not an integer")
                       for f in ENTRY_FIELDS)
    return J.fence(entries.selectExpr("*", f"{reason} AS reason"))


def chart_rows(feed: DataFrame) -> DataFrame:
    """Typed chart rows: one per valid rank entry of every accepted page.

    Repeated and refetched pages each give their own rows.
    """
    return (parse_entries(parse_pages(feed)).filter(F.col("reason") == "")
            .select("fetched_at", "position", *ENTRY_FIELDS, "date_added"))


def chart_rejects(feed: DataFrame) -> DataFrame:
    """Rejected pages (position NULL) and rejected entries, each with a reason."""
    pages = parse_pages(feed)
    bad_pages = pages.filter(F.col("page_reason").isNotNull()).select(
        "fetched_at", F.lit(None).cast("bigint").alias("position"),
        F.col("page_reason").alias("reason"))
    bad_entries = (parse_entries(pages).filter(F.col("reason") != "")
                   .select("fetched_at", "position", "reason"))
    return bad_pages.unionByName(bad_entries)


def late_pages(feed: DataFrame) -> DataFrame:
    """Accepted pages that landed one or more days after the day after their chart day."""
    pages = parse_pages(feed).filter(F.col("page_reason").isNull())
    days_late = (F.datediff(F.to_date("fetched_at"), F.col("chart_day")) - 1).cast("bigint")
    return (pages.select("fetched_at", "chart_day", days_late.alias("days_late"))
            .filter(F.col("days_late") >= 1))


def _sql_integer(field: str) -> str:
    """DuckDB: a JSON integer or digit string member of entry ``e`` as BIGINT."""
    return (f"CASE WHEN json_type(e, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(e, '$.{field}') AS BIGINT) "
            f"WHEN json_type(e, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(e, '$.{field}'), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(e, '$.{field}') AS BIGINT) END")


# Reference SQL (DuckDB dialect, feeds as views under their names) of the accepted
# pages: the first envelope member, its integer rollup_date and its ranks array.
ACCEPTED_PAGES_SQL = """
WITH bodies AS (
  SELECT fetched_at, body FROM chart_feed
  WHERE body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0),
firsts AS (
  SELECT fetched_at, json_extract(body, '$."' || json_keys(body)[1] || '"') AS page FROM bodies)
SELECT fetched_at, CAST(json_extract(page, '$.rollup_date') AS BIGINT) AS rollup_date,
       json_extract(page, '$.ranks') AS ranks
FROM firsts
WHERE json_type(page) = 'OBJECT' AND json_type(page, '$.rollup_date') IN ('BIGINT', 'UBIGINT')
  AND json_type(page, '$.ranks') = 'ARRAY'
"""

# Reference SQL of the typed chart rows: one per rank entry with four integral fields.
CHART_ROWS_SQL = f"""
WITH entries AS (
  SELECT fetched_at, rollup_date, i - 1 AS position, json_extract(ranks, '$[' || (i - 1) || ']') AS e
  FROM (SELECT *, unnest(range(1, CAST(json_array_length(ranks) AS BIGINT) + 1)) AS i FROM ({ACCEPTED_PAGES_SQL}))),
typed AS (
  SELECT fetched_at, CAST(position AS BIGINT) AS position,
         {_sql_integer('appid')} AS appid, {_sql_integer('rank')} AS rank,
         {_sql_integer('last_week_rank')} AS last_week_rank,
         {_sql_integer('peak_in_game')} AS peak_in_game,
         CAST(to_timestamp(rollup_date - rollup_date % 86400) AT TIME ZONE 'UTC' AS TIMESTAMP) AS date_added
  FROM entries)
SELECT * FROM typed
WHERE appid IS NOT NULL AND rank IS NOT NULL AND last_week_rank IS NOT NULL
  AND peak_in_game IS NOT NULL
"""

# Reference SQL of the accepted pages that landed a day or more late.
LATE_PAGES_SQL = f"""
SELECT fetched_at, chart_day, days_late FROM (
  SELECT fetched_at, CAST(to_timestamp(rollup_date) AT TIME ZONE 'UTC' AS DATE) AS chart_day,
         CAST(date_diff('day', CAST(to_timestamp(rollup_date) AT TIME ZONE 'UTC' AS DATE),
                        CAST(fetched_at AS DATE)) - 1 AS BIGINT) AS days_late
  FROM ({ACCEPTED_PAGES_SQL}))
WHERE days_late >= 1
"""
