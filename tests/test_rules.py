"""Column rules on small hand-made rows, including odd values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.operators.nested import tag_rows


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_owner_bounds(spark):
    df = spark.createDataFrame([("1,000,000 .. 2,000,000",), (None,), ("5",), ("",), ("a .. 7",)],
                               "owners string")
    lower, upper = C.owner_bounds(F.col("owners"))
    assert [tuple(r) for r in df.select(lower, upper).collect()] == [
        (1000000, 2000000), (0, 0), (5, None), (None, None), (None, 7)]


def test_prices_discount_platforms_language_controller(spark):
    assert one_column(spark, [1999, None], "bigint", C.cents_to_dollars) == [19.99, 0.0]
    assert one_column(spark, ["50", None, "n/a"], "string", C.number_or_zero) == [50.0, 0.0, 0.0]
    flags = spark.createDataFrame([((True, True, False),), ((False, False, False),), (None,)],
                                  "p struct<windows:boolean,linux:boolean,mac:boolean>")
    assert [r[0] for r in flags.select(C.platform_list(F.col("p"))).collect()] == [
        "platform__windows platform__linux", "", ""]
    assert one_column(spark, ["ENGLISH, French", "German", None], "string",
                      C.supports_english) == [True, False, False]
    assert one_column(spark, ["full", "Full", "partial", None], "string",
                      C.controller_flag) == [1, 0, 0, 0]


def test_release_dates(spark):
    values = ["9 Jul, 2013", "Aug 21, 2012", "March 2026", "Coming soon", "31 Feb, 2020",
              "Q2 2026", "", "2013-07-09", "2013", "15 April, 2014", "22 Aug 2025",
              "September 29, 2012"]
    got = one_column(spark, values, "string", C.parse_release_date)
    assert got == [datetime(2013, 7, 9), datetime(2012, 8, 21), datetime(2026, 3, 1), None, None,
                   None, None, datetime(2013, 7, 9), datetime(2013, 1, 1), datetime(2014, 4, 15),
                   datetime(2025, 8, 22), datetime(2012, 9, 29)]


def test_description_with_nothing(spark):
    df = spark.createDataFrame([(None, None, None, None, None)],
                               "d string, a string, s string, w string, h string")
    got = df.select(C.listing_description(*[F.col(c) for c in "dasw h".replace(" ", "")])).first()[0]
    assert got == "   Website: Not available Game Image: Not available"


def test_epoch_to_day(spark):
    got = one_column(spark, [1704153599, 1704153600], "bigint", C.day_of_epoch_seconds)
    assert got == [datetime(2024, 1, 1), datetime(2024, 1, 2)]


def test_tag_rows_and_hash(spark):
    stats = spark.createDataFrame(
        [(42, {"Puzzle": 3}), (7, None), (8, {}), (9, {"A": 1, "B": 2})],
        "appid bigint, tags map<string,bigint>")
    rows = sorted(tuple(r) for r in tag_rows(stats).collect())
    assert (42, "Puzzle", 3, "049f8e0ed075fe15c8b2d8e446ad62f4") in rows
    assert [(a, t, n) for a, t, n, _ in rows] == [(7, "UNK", -1), (9, "A", 1), (9, "B", 2),
                                                  (42, "Puzzle", 3)]
