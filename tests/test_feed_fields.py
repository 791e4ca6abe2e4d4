"""Fields of the landed feeds against a plain reading of their JSON."""

import json

from gamepulse import runs
from gamepulse.sources import chart_feed, stats_feed, store_feed

USED = {"chart": chart_feed.ENTRY_FIELDS, "stats": stats_feed.FIELDS, "store": store_feed.DATA_FIELDS}
TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def objects(spark, folder, feed):
    for row in runs.read_table(spark, folder, f"{feed}_feed").collect():
        try:
            body = json.loads(row.body or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            yield row.fetched_at, body


def records(spark, folder, feed):
    for at, body in objects(spark, folder, feed):
        first = next(iter(body.values()), None)
        if feed == "stats":
            yield at, body
        elif isinstance(first, dict) and feed == "store" and isinstance(first.get("data"), dict):
            yield at, first["data"]
        elif isinstance(first, dict) and feed == "chart" and type(first.get("rollup_date")) is int:
            yield from ((at, e) for e in first.get("ranks") or [] if isinstance(e, dict))


def test_fields_of_all_feeds(spark, odd, sf001):
    for folder in (odd, sf001):
        want = {}
        for feed, used in USED.items():
            for at, record in records(spark, folder, feed):
                for name, value in record.items():
                    seen = want.setdefault((feed, name, TYPES[type(value)]), [0, at, at, name in used])
                    seen[:3] = seen[0] + 1, min(seen[1], at), max(seen[2], at)
        got = {tuple(r[:3]): list(r[3:]) for r in runs.feed_fields(spark, folder).collect()}
        assert got == want
