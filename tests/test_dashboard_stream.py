"""The streamed dashboard equals the one computed from rebuilt tables."""

from gamepulse import runs
from gamepulse.plans import marts
from gamepulse.plans.cleaning import clean_listings
from gamepulse.session import run_dir
from gamepulse.streaming import dashboard
from pyspark.sql import functions as F
from tests.compare import diff, rows_of_spark


def rebuilt(spark, folder):
    """The same dashboard from the batch rebuilds of chart, tag history and listings."""
    listings = runs.store_state_rebuild(spark, folder).withColumns({"_row_id": F.lit(""), "_load_id": F.lit("")})
    return marts.dashboard_summary(
        marts.tag_stats(runs.tag_history_backfill(spark, folder), runs.chart_backfill(spark, folder)),
        marts.platform_counts(clean_listings(listings)))


def test_equals_batch_rebuild(spark, odd):
    want = rows_of_spark(rebuilt(spark, odd))
    got = rows_of_spark(runs.live_dashboard(spark, odd))
    assert got == want, diff(got, want)


def test_many_batches_in_any_order_and_a_restart(spark, odd):
    out = run_dir(spark, "dashboard_test")
    landings = {}
    for name in ("chart", "stats", "store"):
        feed = runs.read_table(spark, odd, f"{name}_feed").coalesce(1)
        for part in range(2):
            feed.filter(F.pmod(F.xxhash64("fetched_at", "body"), F.lit(2)) == part).write.mode("append").parquet(
                f"{out}/landing/{name}")
        feed.limit(3).write.mode("append").parquet(f"{out}/landing/{name}")  # repeated responses
        landings[name] = (f"{out}/landing/{name}", None)
    tables = [runs.read_table(spark, odd, "chart_history"), runs._tag_history_rows(spark, odd),
              runs.read_table(spark, odd, "store_listings")]
    dashboard.start_from(spark, *tables, out)
    dashboard.run_dashboard_stream(spark, landings, out, max_files_per_trigger=1)
    dashboard.start_from(spark, *tables, out)
    dashboard.run_dashboard_stream(spark, landings, out)  # nothing new
    want = rows_of_spark(rebuilt(spark, odd))
    got = rows_of_spark(dashboard.read_dashboard(spark, out))
    assert got == want, diff(got, want)
