"""Parse and validate landed per-game statistics responses.

Record rules (integers are JSON integers or digit strings with optional sign):

* required, not null: appid, positive, negative, average_forever,
  average_2weeks, median_forever, median_2weeks (integers); name, developer,
  publisher, owners (strings);
* required, nullable: price, initialprice (integers), discount (string);
* optional: score_rank (string, or an integer kept as its decimal text;
  absent or null gives ''), userscore (number), ccu (integer), languages,
  genre (strings), tags (object of tag to integer votes; ``[]``, null or
  absent give NULL, anything else fails).

Unknown keys are ignored and strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions import json as J

REQUIRED_INTEGERS = ("appid", "positive", "negative", "average_forever", "average_2weeks",
                     "median_forever", "median_2weeks")
REQUIRED_STRINGS = ("name", "developer", "publisher", "owners")
NULLABLE_INTEGERS = ("price", "initialprice")
OPTIONAL_STRINGS = ("languages", "genre")
FIELDS = (REQUIRED_INTEGERS + REQUIRED_STRINGS + NULLABLE_INTEGERS + OPTIONAL_STRINGS
          + ("discount", "score_rank", "userscore", "ccu", "tags"))

ROW_COLUMNS = ["request_id", "fetched_at"] + schemas.GAME_STATS_COLUMNS


def _integer(f: str) -> str:
    return J.as_integer(J.m(f), J.t(f))


def _string(f: str) -> str:
    return J.as_string(J.m(f), J.t(f))


def _record_checks() -> list[tuple[str, str]]:
    m, t = J.m, J.t
    checks = [("NOT _is_object", "body is not a JSON object")]
    checks += [(f"{_integer(f)} IS NULL", f"{f} must be an integer") for f in REQUIRED_INTEGERS]
    checks += [(f"NOT {J.is_type(t(f), 'STRING')}", f"{f} must be a string")
               for f in REQUIRED_STRINGS]
    checks += [(f"{m(f)} IS NULL OR NOT ({t(f)} = 'VOID' OR {_integer(f)} IS NOT NULL)",
                f"{f} must be present and an integer or null") for f in NULLABLE_INTEGERS]
    checks.append((f"{m('discount')} IS NULL OR NOT ({t('discount')} IN ('VOID', 'STRING'))",
                   "discount must be present and a string or null"))
    checks += [(f"NOT ({J.absent_or_null(m(f))} OR {J.is_type(t(f), 'STRING')})",
                f"{f} must be a string") for f in OPTIONAL_STRINGS]
    checks.append((f"NOT ({J.absent_or_null(m('score_rank'))} OR "
                   f"{J.is_type(t('score_rank'), 'STRING')} OR {J.is_integer_type(t('score_rank'))})",
                   "score_rank must be a string or an integer"))
    checks.append((f"NOT ({J.absent_or_null(m('userscore'))} OR "
                   f"{J.as_number(m('userscore'), t('userscore'))} IS NOT NULL)",
                   "userscore must be a number"))
    checks.append((f"NOT ({J.absent_or_null(m('ccu'))} OR {_integer('ccu')} IS NOT NULL)",
                   "ccu must be an integer"))
    checks.append(("NOT _tags_ok", "tags must be an object of integer votes, [] or null"))
    return checks


def parse_stats(feed: DataFrame) -> DataFrame:
    """Every response with a body, typed, with its failed rules in ``reason`` ('' if none)."""
    # As the only element of an array, a body with text after its end is not valid JSON.
    parsed = feed.filter(F.col("body").isNotNull() & (F.col("body") != "")).selectExpr(
        "request_id", "fetched_at", "body", "try_parse_json(concat('[', body, ']')) AS _list")
    parsed = parsed.selectExpr(
        "request_id", "fetched_at", "body", "CASE WHEN body RLIKE '\\\\}\\\\s*\\\\z' AND "
        "variant_get(_list, '$[1]', 'variant') IS NULL THEN variant_get(_list, '$[0]', 'variant') END AS _v")
    parsed = J.with_members(parsed, "_v", FIELDS, typed=FIELDS)
    m, t = J.m, J.t
    # Tags: an object of integer votes becomes a map; [] (or null/absent) is NULL.
    parsed = parsed.selectExpr(
        "*", "_v IS NOT NULL AND body RLIKE '^\\\\s*\\\\{' AS _is_object",
        f"transform_values(CASE WHEN startswith(_t_tags, 'OBJECT') THEN {J.as_map(m('tags'))} END, "
        f"(k, x) -> {J.as_integer_of('x')}) AS _tag_votes",
        f"coalesce(_t_tags = 'ARRAY<VOID>' OR (startswith(_t_tags, 'ARRAY') "
        f"AND size({J.as_array(m('tags'))}) = 0), false) AS _tags_empty_list")
    parsed = parsed.selectExpr(
        "*", "coalesce(forall(map_values(_tag_votes), x -> x IS NOT NULL), false) AS _votes_ok")
    parsed = parsed.selectExpr(
        "*", f"({J.absent_or_null(m('tags'))} OR _tags_empty_list OR _votes_ok) AS _tags_ok")
    score_rank = (f"CASE WHEN {t('score_rank')} = 'STRING' THEN {_string('score_rank')} "
                  f"WHEN {J.is_integer_type(t('score_rank'))} "
                  f"THEN CAST({_integer('score_rank')} AS string) ELSE '' END")
    cols = {
        "appid": _integer("appid"),
        "name": _string("name"),
        "date_added": "fetched_at",
        "developer": _string("developer"),
        "publisher": _string("publisher"),
        "score_rank": score_rank,
        "positive": _integer("positive"),
        "negative": _integer("negative"),
        "userscore": J.as_number(m("userscore"), t("userscore")),
        "owners": _string("owners"),
        "average_forever": _integer("average_forever"),
        "average_2weeks": _integer("average_2weeks"),
        "median_forever": _integer("median_forever"),
        "median_2weeks": _integer("median_2weeks"),
        "price": _integer("price"),
        "initialprice": _integer("initialprice"),
        "discount": _string("discount"),
        "ccu": _integer("ccu"),
        "languages": _string("languages"),
        "genre": _string("genre"),
        "tags": "CASE WHEN _votes_ok THEN _tag_votes END",
    }
    return J.fence(parsed.selectExpr(
        "request_id", "fetched_at", "body", *[f"{c} AS {n}" for n, c in cols.items()],
        f"{J.reasons(_record_checks())} AS reason"))


def stats_rows(feed: DataFrame) -> DataFrame:
    """Accepted statistics responses as typed rows (``date_added = fetched_at``)."""
    return parse_stats(feed).filter(F.col("reason") == "").select(*ROW_COLUMNS)


def stats_rejects(feed: DataFrame) -> DataFrame:
    """Responses with a body that fail a record rule, with the failed rules."""
    return parse_stats(feed).filter(F.col("reason") != "").select(
        "request_id", "fetched_at", "reason")


def _sql_int(path: str, source: str = "body") -> str:
    """DuckDB: a JSON integer or digit string at ``path`` of ``source`` as BIGINT."""
    return (f"CASE WHEN json_type({source}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({source}, '{path}') AS BIGINT) "
            f"WHEN json_type({source}, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({source}, '{path}'), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({source}, '{path}') AS BIGINT) END")


def _sql_str(field: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '$.{field}') END")


def _sql_tag_votes() -> str:
    """DuckDB: the tag object as a list of (key, integer votes) entries."""
    path = "'$.tags.\"' || k || '\"'"
    value = (f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT') "
             f"THEN TRY_CAST(json_extract(body, {path}) AS BIGINT) "
             f"WHEN json_type(body, {path}) = 'VARCHAR' "
             f"AND regexp_full_match(json_extract_string(body, {path}), '[+-]?[0-9]+') "
             f"THEN TRY_CAST(json_extract_string(body, {path}) AS BIGINT) END")
    return f"list_transform(json_keys(body, '$.tags'), lambda k: {{'key': k, 'value': {value}}})"


def _stats_rows_sql(with_body: bool = False) -> str:
    t = "json_type(body, '$.{f}')"
    ok = ["json_valid(body)", "json_type(body) = 'OBJECT'"]
    ok += [f"{_sql_int('$.' + f)} IS NOT NULL" for f in REQUIRED_INTEGERS]
    ok += [f"{t.format(f=f)} = 'VARCHAR'" for f in REQUIRED_STRINGS]
    ok += [f"({t.format(f=f)} = 'NULL' OR {_sql_int('$.' + f)} IS NOT NULL)" for f in NULLABLE_INTEGERS]
    ok.append(f"{t.format(f='discount')} IN ('NULL', 'VARCHAR')")
    ok += [f"coalesce({t.format(f=f)} IN ('NULL', 'VARCHAR'), true)" for f in OPTIONAL_STRINGS]
    ok.append(f"coalesce({t.format(f='score_rank')} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'), true)")
    ok.append(f"coalesce({t.format(f='userscore')} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)")
    ok.append(f"coalesce({t.format(f='ccu')} = 'NULL' OR {_sql_int('$.ccu')} IS NOT NULL, true)")
    ok.append("coalesce(json_type(body, '$.tags') = 'NULL' OR (json_type(body, '$.tags') = 'ARRAY' "
              "AND json_array_length(body, '$.tags') = 0) OR (json_type(body, '$.tags') = 'OBJECT' "
              "AND coalesce(list_bool_and(list_transform(_votes, lambda x: x.value IS NOT NULL)), "
              "true)), true)")
    cols = {
        "request_id": "request_id", "fetched_at": "fetched_at", "appid": _sql_int("$.appid"),
        "name": _sql_str("name"), "date_added": "fetched_at",
        "developer": _sql_str("developer"), "publisher": _sql_str("publisher"),
        "score_rank": f"CASE WHEN {t.format(f='score_rank')} IN ('BIGINT', 'UBIGINT') "
                      f"THEN CAST({_sql_int('$.score_rank')} AS VARCHAR) "
                      f"ELSE coalesce({_sql_str('score_rank')}, '') END",
        "positive": _sql_int("$.positive"), "negative": _sql_int("$.negative"),
        "userscore": f"CASE WHEN {t.format(f='userscore')} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                     f"THEN CAST(json_extract(body, '$.userscore') AS DOUBLE) END",
        "owners": _sql_str("owners"),
        **{f: _sql_int("$." + f) for f in ("average_forever", "average_2weeks", "median_forever",
                                           "median_2weeks", "price", "initialprice")},
        "discount": _sql_str("discount"), "ccu": _sql_int("$.ccu"),
        "languages": _sql_str("languages"), "genre": _sql_str("genre"),
        "tags": "CASE WHEN json_type(body, '$.tags') = 'OBJECT' THEN map_from_entries(_votes) END",
    }
    if with_body:
        cols["body"] = "body"
    select = ",\n       ".join(f"{c} AS {n}" for n, c in cols.items())
    return (f"SELECT {select}\nFROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.tags') = 'OBJECT' "
            f"THEN {_sql_tag_votes()} END AS _votes FROM stats_feed WHERE body IS NOT NULL AND body <> '')\n"
            f"WHERE {' AND '.join(ok)}")


# Reference SQL (DuckDB dialect, feeds as views under their names) of the accepted
# statistics rows, the record rules written with DuckDB's JSON functions.
STATS_ROWS_SQL = _stats_rows_sql()
STATS_ROWS_WITH_BODY_SQL = _stats_rows_sql(with_body=True)
