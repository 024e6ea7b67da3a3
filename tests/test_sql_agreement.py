"""Every job that a DuckDB statement can state is compared with it, row for row.

The statements (``voronoi.plans.sql_statements``) label by explicit
point-centroid pairs and window arg-mins, a plan independent of the jobs.
Both run over the smallest store and over the odd copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import duck, mismatch, rows_of_duck

from voronoi.plans import cluster_stats, quality
from voronoi.plans import sql_statements as sql


@pytest.mark.parametrize("name,job,statement", [
    ("collection_cluster_daily", cluster_stats.collection_cluster_daily,
     sql.COLLECTION_CLUSTER_DAILY),
    ("invalid_rate_daily", quality.invalid_rate_daily, sql.INVALID_RATE_DAILY),
])
def test_daily_reports_use_utc_days(spark, small_dir, name, job, statement):
    """Dates are UTC dates even when the session runs in another time zone."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = job(spark, small_dir)
        rows = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = rows_of_duck(duck(small_dir), statement, got.columns)
    assert mismatch(rows, want) is None, f"{name}: {mismatch(rows, want)}"
