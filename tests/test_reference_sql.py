"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import pytest

from gamepulse import runs
from gamepulse.sources import chart_feed, stats_feed
from gamepulse.plans import  marts
from tests.conftest import data_dir
from tests.compare import diff

TABLES = ("chart_feed", "stats_feed", "store_feed", "chart_history", "game_stats",
          "store_listings")
AS_OF = datetime(2025, 12, 6)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, connection


def test_ordered_platform_counts(spark, tables):
    folder, con = tables
    rows = [tuple(r) for r in runs.platform_counts(spark, folder).collect()]
    assert rows == con.execute(marts.PLATFORM_COUNTS_SQL).fetchall()
