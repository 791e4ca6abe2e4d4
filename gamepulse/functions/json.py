"""Typed access to loosely typed JSON held in VARIANT columns, as SQL expressions.

Feeds send counts as JSON integers or as digit strings, keys may be absent
or JSON ``null``, and lists arrive where objects are expected. A VARIANT
keeps the JSON type of every value, so each rule can be checked exactly
without a typed ``from_json`` silently turning bad values into NULL.

Helpers return Spark SQL text over column references; parsers apply whole
projections with ``selectExpr``, so a parser costs a few parses rather than
thousands of client calls. Conventions: a member lookup is SQL NULL when the
key is absent and a variant ``null`` (JSON type ``VOID``) when the value is
``null``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
# An integer given as text: decimal digits with an optional sign, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_INTEGER_TEXT_SQL = "'^[+-]?[0-9]+\\\\z'"


def q(name: str) -> str:
    """A quoted column reference."""
    return f"`{name}`"


def parse_envelope(df: DataFrame) -> DataFrame:
    """Add ``_env``: the body as a map of its members, NULL unless it is one JSON object.

    Parsed as the only element of an array, a body with text after its closing
    brace is no longer valid JSON.
    """
    parsed = df.selectExpr("*", "from_json(concat('[', body, ']'), 'array<map<string,variant>>') AS _parsed")
    only = "CASE WHEN size(_parsed) = 1 AND body RLIKE '\\\\}\\\\s*\\\\z' THEN _parsed[0] END AS _env"
    return parsed.selectExpr(*[q(c) for c in df.columns], only)


def member(source: str, name: str) -> str:
    """The member ``name`` of a JSON object as a VARIANT (SQL NULL if absent)."""
    return f"variant_get({source}, '$.{name}', 'variant')"


def json_type(value: str) -> str:
    return f"schema_of_variant({value})"


def absent_or_null(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_type(kind: str, name: str) -> str:
    return f"coalesce({kind} = '{name}', false)"


def is_integer_type(kind: str) -> str:
    return f"coalesce({kind} IN {_INTS}, false)"


def startswith(kind: str, prefix: str) -> str:
    return f"coalesce(startswith({kind}, '{prefix}'), false)"


def as_string(value: str, kind: str) -> str:
    """The text of a JSON string; NULL for any other type."""
    return f"CASE WHEN {kind} = 'STRING' THEN try_variant_get({value}, '$', 'string') END"


def as_boolean(value: str, kind: str) -> str:
    return f"CASE WHEN {kind} = 'BOOLEAN' THEN try_variant_get({value}, '$', 'boolean') END"


def as_integer(value: str, kind: str) -> str:
    """A JSON integer, or a string of decimal digits with optional sign, as bigint.

    Anything else (decimals, booleans, ``"n/a"``, out-of-range numbers) is NULL.
    """
    text = f"try_variant_get({value}, '$', 'string')"
    return (f"CASE WHEN {kind} IN {_INTS} THEN try_variant_get({value}, '$', 'bigint') "
            f"WHEN {kind} = 'STRING' AND {text} RLIKE {_INTEGER_TEXT_SQL} "
            f"THEN try_cast({text} AS bigint) END")


def as_integer_of(value: str) -> str:
    """``as_integer`` for a value whose type has not been computed yet."""
    return as_integer(value, json_type(value))


def as_number(value: str, kind: str) -> str:
    """Any JSON number as a double; NULL for other types."""
    return (f"CASE WHEN {kind} IN {_INTS} OR startswith({kind}, 'DECIMAL') "
            f"OR {kind} IN ('DOUBLE', 'FLOAT') THEN try_variant_get({value}, '$', 'double') END")


def scalar_text(value: str) -> str:
    """Text of a JSON scalar (strings unquoted), nested values as JSON text; NULL for null."""
    return (f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN CAST(NULL AS string) "
            f"ELSE try_variant_get({value}, '$', 'string') END")


def as_array(value: str) -> str:
    return f"try_variant_get({value}, '$', 'array<variant>')"


def as_map(value: str) -> str:
    return f"try_variant_get({value}, '$', 'map<string,variant>')"


def reasons(checks: Iterable[tuple[str, str]]) -> str:
    """'; '-joined messages of the failed checks ('' when all pass).

    A check whose condition is NULL counts as failed.
    """
    parts = [f"CASE WHEN coalesce({failed}, true) THEN '{message}' END"
             for failed, message in checks]
    return f"array_join(array_compact(array({', '.join(parts)})), '; ')"


def with_members(df: DataFrame, source: str, names: Iterable[str],
                 typed: Iterable[str] = ()) -> DataFrame:
    """Add ``_m_<name>`` member columns, then ``_t_<name>`` JSON-type columns.

    Computing each lookup once as a column keeps later rules small and
    evaluates every member and type probe a single time per row.
    """
    names = list(names)
    df = df.selectExpr("*", *[f"{member(q(source), n)} AS _m_{n}" for n in names])
    typed = list(typed)
    if typed:
        df = df.selectExpr("*", *[f"{json_type(m(n))} AS _t_{n}" for n in typed])
    return df


def m(name: str) -> str:
    return f"_m_{name}"


def t(name: str) -> str:
    return f"_t_{name}"


def fence(df: DataFrame) -> DataFrame:
    """Re-emit the rows through a generator so later filters stay above the parse.

    Filters on generated columns are not pushed below a ``Generate``; without
    this, a filter on the validation result would be rewritten in terms of
    every JSON lookup beneath it and grow the plan multiplicatively.
    """
    cols = ", ".join(q(c) for c in df.columns)
    return df.selectExpr(f"inline(array(struct({cols})))")
