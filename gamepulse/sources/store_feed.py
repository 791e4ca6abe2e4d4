"""Unwrap, filter, project and validate landed store-listing responses.

A response is ``{"<id>": {"success": bool, "data": {...}}}``. The envelope
filter keeps a response only when the member named by the requested id has
``success`` true and a data object with every mandatory key, and the listing's
``store_appid`` equals the requested id; other responses are dropped without a
reject. Listings that pass the filter are then checked against the record
rules; failures go to the quarantine with their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.functions import json as J
from gamepulse.functions.html import html_to_text

MANDATORY_KEYS = ("type", "name", "store_appid", "required_age", "is_free", "header_image",
                  "capsule_image", "pc_requirements", "platforms")
HTML_FIELDS = ("detailed_description", "about_the_game", "short_description",
               "supported_languages", "reviews")
DATA_FIELDS = ("type", "name", "store_appid", "required_age", "is_free", "dlc",
               "controller_support", "header_image", "capsule_image", "website",
               "pc_requirements", "developers", "publishers", "price_overview", "platforms",
               "metacritic", "categories", "genres", "recommendations", "achievements",
               "release_date") + HTML_FIELDS
TYPED_FIELDS = ("type", "name", "store_appid", "required_age", "is_free", "dlc", "header_image",
                "capsule_image", "website", "pc_requirements", "developers", "publishers",
                "price_overview", "categories", "genres")

ROW_COLUMNS = ["request_id", "fetched_at"] + schemas.STORE_LISTINGS_COLUMNS


def _envelope(feed: DataFrame) -> DataFrame:
    """Every response with a body: the requested member, its data and the filter verdict."""
    with_body = feed.filter(F.col("body").isNotNull() & (F.col("body") != ""))
    parsed = J.parse_envelope(with_body.select("request_id", "fetched_at", "body")).selectExpr(
        "*", "try_element_at(_env, CAST(request_id AS string)) AS _own")
    parsed = parsed.selectExpr("*", f"{J.member('_own', 'data')} AS _data",
                               f"{J.member('_own', 'success')} AS _success")
    parsed = parsed.selectExpr("*", f"{J.member('_data', 'release_date')} AS _release")
    keys = [f"{J.member('_data', k)} IS NOT NULL" for k in MANDATORY_KEYS]
    keys += [f"{J.member('_release', 'date')} IS NOT NULL",
             f"{J.member('_release', 'coming_soon')} IS NOT NULL"]
    kept = " AND ".join([
        f"coalesce({J.as_boolean('_success', J.json_type('_success'))}, false)",
        f"{J.startswith(J.json_type('_data'), 'OBJECT')}",
        f"coalesce({J.as_integer_of(J.member('_data', 'store_appid'))} = request_id, false)",
        *[f"coalesce({k}, false)" for k in keys]])
    return J.fence(parsed.selectExpr("*", f"{kept} AS _kept"))


def _list_of(value: str, kind: str, element: str) -> str:
    """``transform`` of a JSON array (NULL unless it is an array)."""
    return f"transform(CASE WHEN startswith({kind}, 'ARRAY') THEN {J.as_array(value)} END, x -> {element})"


def _text_map(value: str, kind: str) -> str:
    """An object as map<string,string> (JSON scalars' text); NULL otherwise."""
    return (f"transform_values(CASE WHEN startswith({kind}, 'OBJECT') THEN {J.as_map(value)} END, "
            f"(k, x) -> {J.scalar_text('x')})")


def _count_or_zero(obj: str, name: str) -> str:
    return f"CAST(coalesce({J.as_integer_of(J.member(obj, name))}, 0) AS bigint)"


def parse_listings(feed: DataFrame, plain_text: bool = True) -> DataFrame:
    """Responses that pass the envelope filter, projected, with failed record rules.

    Without ``plain_text`` the text fields keep their HTML. A caller that stores these rows
    and then keeps only some can convert those with ``with_plain_text``.
    """
    parsed = _validate(_envelope(feed).filter(F.col("_kept")))
    return with_plain_text(parsed) if plain_text else parsed


def with_plain_text(listings: DataFrame) -> DataFrame:
    """Listings with the HTML of their text fields turned into plain text."""
    return listings.withColumns({f: html_to_text(f) for f in HTML_FIELDS})


def _validate(env: DataFrame) -> DataFrame:
    """Project and check the data object of each response (``_kept`` carried along)."""
    env = J.with_members(env, "_data", DATA_FIELDS, typed=TYPED_FIELDS)
    env = env.selectExpr("*", f"{J.member('_release', 'coming_soon')} AS _m_coming_soon",
                         f"{J.member('_release', 'date')} AS _m_release")
    env = env.selectExpr("*", f"{J.json_type('_m_coming_soon')} AS _t_coming_soon")
    m, t = J.m, J.t
    ok_list = "coalesce({absent} OR (_x IS NOT NULL AND forall(_x, y -> {cond})), false)"
    env = env.selectExpr(
        "*",
        f"{_list_of(m('dlc'), t('dlc'), J.as_integer_of('x'))} AS _dlc",
        f"{_list_of(m('developers'), t('developers'), J.as_string('x', J.json_type('x')))} AS _developers",
        f"{_list_of(m('publishers'), t('publishers'), J.as_string('x', J.json_type('x')))} AS _publishers",
        f"CASE WHEN {J.is_integer_type(t('required_age'))} "
        f"THEN try_variant_get({m('required_age')}, '$', 'bigint') "
        f"WHEN {t('required_age')} = 'STRING' THEN try_cast(nullif(regexp_extract("
        f"{J.as_string(m('required_age'), t('required_age'))}, '([0-9]+)', 1), '') AS bigint) END "
        "AS _required_age")
    env = env.selectExpr(
        "*",
        ok_list.format(absent=J.absent_or_null(m("dlc")), cond="y IS NOT NULL").replace("_x", "_dlc")
        + " AS _dlc_ok",
        f"coalesce({J.absent_or_null(m('developers'))} OR "
        f"(startswith({t('developers')}, 'ARRAY') AND forall({J.as_array(m('developers'))}, "
        f"y -> schema_of_variant(y) = 'STRING')), false) AS _developers_ok",
        f"coalesce({J.absent_or_null(m('publishers'))} OR "
        f"(startswith({t('publishers')}, 'ARRAY') AND forall({J.as_array(m('publishers'))}, "
        f"y -> schema_of_variant(y) = 'STRING')), false) AS _publishers_ok")
    checks = [
        ("_required_age IS NULL", "required_age must be an integer or text with digits"),
        (f"NOT {J.is_type(t('header_image'), 'STRING')}", "header_image must be a string"),
        (f"NOT {J.is_type(t('capsule_image'), 'STRING')}", "capsule_image must be a string"),
        (f"NOT ({J.absent_or_null(m('website'))} OR {J.is_type(t('website'), 'STRING')})",
         "website must be a string or null"),
        (f"NOT {J.is_type(t('type'), 'STRING')}", "type must be a string"),
        (f"NOT {J.is_type(t('name'), 'STRING')}", "name must be a string"),
        (f"NOT {J.is_type(t('is_free'), 'BOOLEAN')}", "is_free must be a boolean"),
        (f"NOT {J.is_type(t('coming_soon'), 'BOOLEAN')}", "coming_soon must be a boolean"),
        ("NOT _dlc_ok", "dlc must be a list of integers"),
        ("NOT _developers_ok", "developers must be a list of strings"),
        ("NOT _publishers_ok", "publishers must be a list of strings"),
    ]
    id_description = ("named_struct('id', {id}, 'description', {desc})".format(
        id=J.scalar_text(J.member("x", "id")), desc=J.scalar_text(J.member("x", "description"))))
    cols = {
        "appid": J.as_integer(m("store_appid"), t("store_appid")),
        "type": J.as_string(m("type"), t("type")),
        "name": J.as_string(m("name"), t("name")),
        "date_added": "fetched_at",
        "required_age": "_required_age",
        "is_free": J.as_boolean(m("is_free"), t("is_free")),
        "dlc": f"CASE WHEN {m('dlc')} IS NULL THEN CAST(array() AS array<bigint>) ELSE _dlc END",
        "controller_support": J.scalar_text(m("controller_support")),
        **{f: J.scalar_text(m(f)) for f in HTML_FIELDS},
        "header_image": J.as_string(m("header_image"), t("header_image")),
        "capsule_image": J.as_string(m("capsule_image"), t("capsule_image")),
        "website": f"CASE WHEN {m('website')} IS NULL THEN '' "
                   f"ELSE {J.as_string(m('website'), t('website'))} END",
        "requirements": f"CASE WHEN startswith({t('pc_requirements')}, 'ARRAY') "
                        f"THEN CAST(map() AS map<string,string>) "
                        f"ELSE {_text_map(m('pc_requirements'), t('pc_requirements'))} END",
        "developers": "_developers",
        "publishers": "_publishers",
        "price_overview": _text_map(m("price_overview"), t("price_overview")),
        "platform": f"try_variant_get({m('platforms')}, '$', "
                    "'struct<windows:boolean,linux:boolean,mac:boolean>')",
        "metacritic": _count_or_zero(m("metacritic"), "score"),
        "categories": _list_of(m("categories"), t("categories"), id_description),
        "genres": _list_of(m("genres"), t("genres"), id_description),
        "recommendations": _count_or_zero(m("recommendations"), "total"),
        "achievements_number": _count_or_zero(m("achievements"), "total"),
        "release_date": J.scalar_text("_m_release"),
        "coming_soon": J.as_boolean("_m_coming_soon", "_t_coming_soon"),
    }
    projected = env.selectExpr(
        "request_id", "fetched_at", "body", *[f"{c} AS {n}" for n, c in cols.items()],
        f"{J.reasons(checks)} AS reason", "_kept")
    # Text conversion comes after the fence: queries that never read the text fields
    # prune it, and it runs only on rows that survive later filters.
    return J.fence(projected)


def listing_rows(feed: DataFrame) -> DataFrame:
    """Accepted listings as typed rows with plain-text descriptions."""
    return parse_listings(feed).filter(F.col("reason") == "").select(*ROW_COLUMNS)


def listing_rejects(feed: DataFrame) -> DataFrame:
    """Listings that pass the envelope filter but fail a record rule."""
    return parse_listings(feed).filter(F.col("reason") != "").select(
        "request_id", "fetched_at", "reason")


def response_status(feed: DataFrame) -> DataFrame:
    """Per response with a body, in one pass: 'dropped', 'rejected' or 'accepted'."""
    checked = _validate(_envelope(feed))
    status = (F.when(~F.col("_kept"), F.lit("dropped"))
              .when(F.col("reason") != "", F.lit("rejected")).otherwise(F.lit("accepted")))
    return checked.select("request_id", "fetched_at", status.alias("status"))


def html_field_text(feed: DataFrame) -> DataFrame:
    """Plain text of each HTML field present in the first envelope member's data."""
    with_body = feed.filter(F.col("body").isNotNull() & (F.col("body") != ""))
    parsed = J.parse_envelope(with_body.select("request_id", "fetched_at", "body")).selectExpr(
        "request_id", "fetched_at", f"{J.member('try_element_at(map_values(_env), 1)', 'data')} AS _data")
    fields = ", ".join(f"named_struct('field', '{f}', 'raw', {J.member('_data', f)})"
                       for f in HTML_FIELDS)
    rows = parsed.filter(F.expr(J.startswith(J.json_type("_data"), "OBJECT"))).selectExpr(
        "request_id", "fetched_at", f"explode(filter(array({fields}), x -> x.raw IS NOT NULL)) AS _f")
    raw = rows.selectExpr("request_id", "fetched_at", "_f.field AS field",
                          f"{J.scalar_text('_f.raw')} AS _raw")
    return raw.select("request_id", "fetched_at", "field", html_to_text("_raw").alias("text"))
