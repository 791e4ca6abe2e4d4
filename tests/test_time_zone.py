"""Results do not depend on the session time zone: all times are UTC without zone."""

from __future__ import annotations

import pytest

from gamepulse import runs
from tests.compare import rows_of_spark

DATE_SENSITIVE = ["chart_payload_rows", "late_chart_pages", "feed_health", "clean_listings",
                  "recent_rows", "stale_ids", "refresh_worklist", "stage_chart"]


@pytest.mark.parametrize("name", DATE_SENSITIVE)
def test_same_result_in_another_time_zone(spark, odd, name):
    fn = getattr(runs, name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = rows_of_spark(fn(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows_of_spark(fn(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
