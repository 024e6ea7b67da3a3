"""Physical plans: labelling is a shuffle-free projection, scans read only the
columns a job needs, and filters reach the Parquet reader."""

from __future__ import annotations

from voronoi.plans import labelling, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_has_no_shuffle(spark, small_dir):
    plan = _plan(labelling.labelled_points(spark, small_dir))
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "BatchEvalPython" not in plan


def test_narrow_report_prunes_vectors(spark, small_dir):
    plan = _plan(quality.late_arrivals(spark, small_dir))
    scan = [line for line in plan.splitlines() if "point_vectors" in line]
    assert scan and all("features" not in line for line in scan)


def test_collection_filter_is_pushed_down(spark, small_dir):
    plan = _plan(labelling.assign_nearest_large_codebook(spark, small_dir))
    assert "PushedFilters: [IsNotNull(collection_id), EqualTo(collection_id,catalog-main)]" in plan


def test_nearest_of_pairs_sorts_no_pairs(spark, small_dir):
    plan = _plan(labelling.nearest_from_distances(spark, small_dir))
    # What lies above the pass over the vectors is a plain projection.
    above = plan[:plan.index("MapInArrow")]
    assert "Sort" not in above and "Exchange" not in above and "Aggregate" not in above
