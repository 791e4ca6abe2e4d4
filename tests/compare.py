"""Multiset comparison of query results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value[0][0], tuple):
            # DuckDB map: list of (key, value) pairs
            return tuple(sorted((k, _norm(v)) for k, v in value))
        return tuple(_norm(v) for v in value)
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    return value


def rows_of_spark(df) -> Counter:
    out = Counter()
    for row in df.collect():
        out[tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in row)] += 1
    return out


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = Counter()
    for row in cur.fetchall():
        out[tuple(_norm(v) for v in row)] += 1
    return cols, out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in query: {only_a}\nonly in reference: {only_b}"
