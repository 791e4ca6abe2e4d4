"""Feed parsers against a plain-Python reading of the record rules.

Every landed row of the small tables with NULLs, repeats and dirty bodies is
checked with ``json`` and the standard HTML parser, and the accepted rows and
the rejected responses must equal the Spark parsers' results.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone
from html.parser import HTMLParser

from gamepulse.sources import chart_feed, stats_feed, store_feed
from gamepulse.sources.tables import read_table
from tests.compare import _norm, diff

INT_RE = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def integer(value):
    """A JSON integer or a digit string as int; None otherwise."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if LONG_MIN <= value <= LONG_MAX else None
    if isinstance(value, str) and INT_RE.fullmatch(value):
        number = int(value)
        return number if LONG_MIN <= number <= LONG_MAX else None
    return None


def load(body):
    try:
        return json.loads(body, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return None


def landed(spark, folder, name):
    return [tuple(r) for r in read_table(spark, folder, name).collect()]


# -- chart ---------------------------------------------------------------------------------

def chart_reference(rows):
    accepted, rejected = Counter(), Counter()
    for _, fetched_at, body in rows:
        if body is None or body == "":
            continue
        page = load(body)
        first = next(iter(page.values()), None) if isinstance(page, dict) else None
        rollup = first.get("rollup_date") if isinstance(first, dict) else None
        ranks = first.get("ranks") if isinstance(first, dict) else None
        if not (isinstance(rollup, int) and not isinstance(rollup, bool)) or not isinstance(ranks, list):
            rejected[(_norm(fetched_at), None)] += 1
            continue
        day = datetime.fromtimestamp(rollup - rollup % 86400, tz=timezone.utc).replace(tzinfo=None)
        for position, entry in enumerate(ranks):
            values = [integer(entry.get(f)) if isinstance(entry, dict) else None
                      for f in chart_feed.ENTRY_FIELDS]
            if any(v is None for v in values):
                rejected[(_norm(fetched_at), position)] += 1
            else:
                accepted[(_norm(fetched_at), position, *values, _norm(day))] += 1
    return accepted, rejected


def test_chart_rows_and_rejects(spark, odd):
    feed = read_table(spark, odd, "chart_feed")
    want_rows, want_rejects = chart_reference(landed(spark, odd, "chart_feed"))
    got_rows = Counter(tuple(_norm(v) for v in r) for r in chart_feed.chart_rows(feed).collect())
    got_rejects = Counter((_norm(r.fetched_at), r.position)
                          for r in chart_feed.chart_rejects(feed).collect())
    assert sum(want_rows.values()) > 100 and sum(want_rejects.values()) > 0
    assert got_rows == want_rows, diff(got_rows, want_rows)
    assert got_rejects == want_rejects, diff(got_rejects, want_rejects)
    assert all(r.reason for r in chart_feed.chart_rejects(feed).collect())


# -- statistics ---------------------------------------------------------------------------

def stats_reference(body):
    """(row values or None, reason) for one non-empty body."""
    obj = load(body)
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in stats_feed.REQUIRED_INTEGERS:
        out[f] = integer(obj.get(f))
        if out[f] is None:
            return None
    for f in stats_feed.REQUIRED_STRINGS:
        if not isinstance(obj.get(f), str):
            return None
        out[f] = obj[f]
    for f in stats_feed.NULLABLE_INTEGERS:
        if f not in obj or (obj[f] is not None and integer(obj[f]) is None):
            return None
        out[f] = integer(obj[f])
    if "discount" not in obj or not (obj["discount"] is None or isinstance(obj["discount"], str)):
        return None
    out["discount"] = obj["discount"]
    rank = obj.get("score_rank")
    if rank is None:
        out["score_rank"] = ""
    elif isinstance(rank, str):
        out["score_rank"] = rank
    elif isinstance(rank, int) and not isinstance(rank, bool):
        out["score_rank"] = str(rank)
    else:
        return None
    score = obj.get("userscore")
    if score is not None and (isinstance(score, bool) or not isinstance(score, (int, float))):
        return None
    out["userscore"] = None if score is None else float(score)
    if obj.get("ccu") is not None and integer(obj["ccu"]) is None:
        return None
    out["ccu"] = integer(obj.get("ccu"))
    for f in stats_feed.OPTIONAL_STRINGS:
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return None
        out[f] = obj.get(f)
    tags = obj.get("tags")
    if tags is None or tags == []:
        out["tags"] = None
    elif isinstance(tags, dict) and all(integer(v) is not None for v in tags.values()):
        out["tags"] = {k: integer(v) for k, v in tags.items()}
    else:
        return None
    return out


STATS_COMPARED = ["appid", "name", "developer", "publisher", "score_rank", "positive", "negative",
                  "userscore", "owners", "average_forever", "average_2weeks", "median_forever",
                  "median_2weeks", "price", "initialprice", "discount", "ccu", "languages",
                  "genre", "tags"]


def test_stats_rows_and_rejects(spark, odd):
    feed = read_table(spark, odd, "stats_feed")
    want_rows, want_rejects = Counter(), Counter()
    for request_id, fetched_at, body in landed(spark, odd, "stats_feed"):
        if body is None or body == "":
            continue
        values = stats_reference(body)
        if values is None:
            want_rejects[(request_id, _norm(fetched_at))] += 1
        else:
            want_rows[(request_id, _norm(fetched_at), *[_norm(values[c]) for c in STATS_COMPARED])] += 1
    assert sum(want_rows.values()) > 500 and sum(want_rejects.values()) > 10
    rows = stats_feed.stats_rows(feed)
    got_rows = Counter((r.request_id, _norm(r.fetched_at), *[_norm(r[c]) for c in STATS_COMPARED])
                       for r in rows.collect())
    got_rejects = Counter((r.request_id, _norm(r.fetched_at))
                          for r in stats_feed.stats_rejects(feed).collect())
    assert got_rows == want_rows, diff(got_rows, want_rows)
    assert got_rejects == want_rejects, diff(got_rejects, want_rejects)
    assert rows.filter("date_added != fetched_at").count() == 0


# -- store listings -------------------------------------------------------------------------

class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.hidden = [], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.hidden:
            self.hidden -= 1

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def html_text(markup):
    if not markup:
        return None
    parser = _Text()
    parser.feed(markup)
    parser.close()
    pieces = [p.strip() for p in parser.parts]
    return "\n".join(p for p in pieces if p) or None


def scalar_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


MANDATORY = ("type", "name", "store_appid", "required_age", "is_free", "header_image",
             "capsule_image", "pc_requirements", "platforms")


def store_reference(request_id, body):
    """'dropped', 'rejected' or the projected listing for one non-empty body."""
    obj = load(body)
    own = obj.get(str(request_id)) if isinstance(obj, dict) else None
    data = own.get("data") if isinstance(own, dict) else None
    release = data.get("release_date") if isinstance(data, dict) else None
    if not (isinstance(own, dict) and own.get("success") is True and isinstance(data, dict)
            and all(k in data for k in MANDATORY) and isinstance(release, dict)
            and "date" in release and "coming_soon" in release
            and integer(data["store_appid"]) == request_id):
        return "dropped"
    age = data["required_age"]
    if isinstance(age, int) and not isinstance(age, bool):
        required_age = age
    elif isinstance(age, str) and re.search(r"[0-9]+", age):
        required_age = int(re.search(r"[0-9]+", age).group())
    else:
        return "rejected"
    dlc = data.get("dlc", [])
    lists_ok = (dlc is None or (isinstance(dlc, list) and all(integer(x) is not None for x in dlc)))
    for key in ("developers", "publishers"):
        v = data.get(key)
        lists_ok = lists_ok and (v is None or (isinstance(v, list) and all(isinstance(x, str) for x in v)))
    if not (lists_ok and isinstance(data["header_image"], str)
            and isinstance(data["capsule_image"], str)
            and (data.get("website") is None or isinstance(data.get("website"), str))
            and isinstance(data["type"], str) and isinstance(data["name"], str)
            and isinstance(data["is_free"], bool) and isinstance(release["coming_soon"], bool)):
        return "rejected"

    def count(obj_value, key):
        return integer(obj_value.get(key)) if isinstance(obj_value, dict) and \
            integer(obj_value.get(key)) is not None else 0

    def pairs(v):
        if not isinstance(v, list):
            return None
        return [(scalar_text(x.get("id")) if isinstance(x, dict) else None,
                 scalar_text(x.get("description")) if isinstance(x, dict) else None) for x in v]

    req = data["pc_requirements"]
    price = data.get("price_overview")
    return {
        "appid": request_id, "type": data["type"], "name": data["name"],
        "required_age": required_age, "is_free": data["is_free"],
        "dlc": None if dlc is None else [integer(x) for x in dlc],
        "controller_support": scalar_text(data.get("controller_support")),
        **{f: html_text(scalar_text(data.get(f))) for f in store_feed.HTML_FIELDS},
        "header_image": data["header_image"], "capsule_image": data["capsule_image"],
        "website": "" if "website" not in data else data["website"],
        "requirements": {} if isinstance(req, list) else
        ({k: scalar_text(v) for k, v in req.items()} if isinstance(req, dict) else None),
        "developers": data.get("developers"), "publishers": data.get("publishers"),
        "price_overview": {k: scalar_text(v) for k, v in price.items()} if isinstance(price, dict) else None,
        "platform": None if not isinstance(data["platforms"], dict) else
        {k: data["platforms"].get(k) for k in ("windows", "linux", "mac")},
        "metacritic": count(data.get("metacritic"), "score"),
        "categories": pairs(data.get("categories")), "genres": pairs(data.get("genres")),
        "recommendations": count(data.get("recommendations"), "total"),
        "achievements_number": count(data.get("achievements"), "total"),
        "release_date": scalar_text(release["date"]), "coming_soon": release["coming_soon"],
    }


STORE_COMPARED = ["appid", "type", "name", "required_age", "is_free", "dlc", "controller_support",
                  *store_feed.HTML_FIELDS, "header_image", "capsule_image", "website",
                  "requirements", "developers", "publishers", "price_overview", "platform",
                  "metacritic", "categories", "genres", "recommendations",
                  "achievements_number", "release_date", "coming_soon"]


def _row_value(value):
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, list):
        return _norm([tuple(v) if hasattr(v, "asDict") else v for v in value])
    return _norm(value)


def test_store_rows_and_rejects(spark, odd):
    feed = read_table(spark, odd, "store_feed")
    want_rows, want_rejects = Counter(), Counter()
    for request_id, fetched_at, body in landed(spark, odd, "store_feed"):
        if body is None or body == "":
            continue
        result = store_reference(request_id, body)
        if result == "rejected":
            want_rejects[(request_id, _norm(fetched_at))] += 1
        elif result != "dropped":
            want_rows[(request_id, _norm(fetched_at),
                       *[_norm(tuple(result[c]) if isinstance(result[c], list) and result[c]
                               and isinstance(result[c][0], tuple) else result[c])
                         for c in STORE_COMPARED])] += 1
    assert sum(want_rows.values()) > 200 and sum(want_rejects.values()) > 10
    got_rows = Counter((r.request_id, _norm(r.fetched_at), *[_row_value(r[c]) for c in STORE_COMPARED])
                       for r in store_feed.listing_rows(feed).collect())
    got_rejects = Counter((r.request_id, _norm(r.fetched_at))
                          for r in store_feed.listing_rejects(feed).collect())
    assert got_rejects == want_rejects, diff(got_rejects, want_rejects)
    assert got_rows == want_rows, diff(got_rows, want_rows)
