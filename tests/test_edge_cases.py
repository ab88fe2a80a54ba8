"""Cases worked out by hand: flat data, other time zones, many short runs, files without records."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tallyloom.operators import alignments, sketches
from tallyloom.operators.logs import log_time


def test_equally_frequent_items_still_fill_the_top_list(spark):
    items = spark.range(5000).selectExpr("concat('t', id) AS token")
    assert sketches.heavy_hitters(items, "token", 100, 0.001).count() == 100


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Auckland"])
def test_log_times_are_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up lines: one shipped just after New Year, one an hour late, one with an impossible time.
        rows = [("12/31 23:50:00  x", "2026-01-01T00:10:00Z"), ("03/08 02:30:00  x", "2026-03-08T03:30:00Z"), ("02/30 10:00:00  x", "2026-03-01T00:00:00Z")]
        log = spark.createDataFrame(rows, "line string, at string").selectExpr("line", "timestamp(at) AS shipped_at")
        found = [r[0] for r in log.select(log_time().cast("double")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [datetime(2025, 12, 31, 23, 50, tzinfo=timezone.utc), datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)]
    assert found == [t.timestamp() for t in expected] + [None]


def test_distinct_names_of_many_short_runs(spark):
    reads = spark.range(1000 * 30).selectExpr("concat('run', id % 1000, '.', id) AS read_name")
    found = alignments.approx_distinct_names(reads)
    assert found.where("abs(n_names_est - 30) > 0.9").count() == 0 and found.count() == 1000
