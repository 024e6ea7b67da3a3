"""Approximate and sampled reports, checked against exact answers.

The exact labels come from the DuckDB statement of the batch labels; each
estimate must stay within the error its job promises.
"""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from compare import duck
from conftest import data_dir

from voronoi.plans import cluster_stats, coarse, labelling
from voronoi.plans import sql_statements as sql
from voronoi.sources.tables import Tables


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


def _exact(base: str, table: str):
    return duck(base).execute(sql.BASE + f" SELECT * FROM {table}").df()


def test_quantiles_within_rank_error(spark, mid_dir):
    exact = _exact(mid_dir, "dlabels")
    exact = exact[exact.cluster_id >= 0]
    got = cluster_stats.approx_distance_quantiles(spark, mid_dir).toPandas()
    assert len(got) == exact.groupby(["collection_id", "cluster_id"]).ngroups
    for _, r in got.iterrows():
        vals = np.sort(exact[(exact.collection_id == r.collection_id)
                             & (exact.cluster_id == r.cluster_id)].sq_dist.to_numpy())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size, (r.collection_id, r.cluster_id, q)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_items_within_five_percent(spark, mid_dir):
    exact = _exact(mid_dir, "labels")
    want = exact.groupby(["collection_id", "cluster_id"]).item_key.nunique()
    got = cluster_stats.approx_distinct_items_per_cluster(spark, mid_dir).toPandas() \
        .set_index(["collection_id", "cluster_id"])["items"]
    assert set(got.index) == set(want.index)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_sampled_inertia(spark):
    """Bernoulli 1% samples: about 1% drawn, the same draw every run, and an
    unbiased estimate (the mean over twenty seeds is close to the exact value)."""
    base = data_dir("sf0.1")
    exact = _exact(base, "dlabels")
    exact = exact[exact.cluster_id >= 0]
    per = exact.groupby("collection_id").agg(points=("point_id", "size"),
                                             inertia=("sq_dist", "sum"))
    got = cluster_stats.sampled_inertia_estimate(spark, base).toPandas().set_index("collection_id")
    assert len(got) == Tables(spark, base).collections.count()
    for key, rows in exact.groupby("collection_id"):
        if len(rows) >= 1000:
            assert abs(got.inertia_estimate[key] - rows.sq_dist.sum()) <= \
                5 * math.sqrt(99 * (rows.sq_dist ** 2).sum())
            assert abs(got.sampled[key] - 0.01 * len(rows)) <= 5 * math.sqrt(0.0099 * len(rows))
    expected = 0.01 * per.points.sum()
    assert abs(got.sampled.sum() - expected) < 5 * math.sqrt(expected)
    again = cluster_stats.sampled_inertia_estimate(spark, base).toPandas() \
        .set_index("collection_id")
    assert again.sampled.to_dict() == got.sampled.to_dict()
    seeds = [cluster_stats.sampled_inertia_estimate(spark, base, seed=s).toPandas()
             .set_index("collection_id").inertia_estimate for s in range(20)]
    mean = sum(x.reindex(per.index).fillna(0.0) for x in seeds) / len(seeds)
    for key, r in per.iterrows():
        if r.points >= 5000:
            assert abs(mean[key] - r.inertia) <= 0.15 * r.inertia, key


def test_coarse_groups_need_little_driver_memory(spark):
    ids = np.arange(20_000, dtype=np.int32)
    books = {"a": (1, ids, np.random.default_rng(1).random((len(ids), 8)))}
    tracemalloc.start()
    try:
        centres, fine = coarse.coarse_books(books, rounds=1)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    counts = np.bincount(np.concatenate([b[1] for b in fine.values()]), minlength=len(ids))
    assert len(fine) == len(centres["a"][1]) == 141 and counts.min() == 4
    c = books["a"][2]
    nearest = ((c[:50, None] - centres["a"][2][None]) ** 2).sum(2).argmin(1)
    assert all(i in fine[f"a#{g}"][1] for i, g in enumerate(nearest))


def test_coarse_labels_close_to_exact(spark, mid_dir):
    got = coarse.approx_nearest_centroid_coarse(spark, mid_dir).toPandas()
    exact = labelling.assign_nearest_large_codebook(spark, mid_dir).toPandas()
    exact = exact.drop_duplicates("point_id").set_index("point_id")
    got = got.drop_duplicates("point_id").set_index("point_id")
    assert got.collection_id.nunique() > 1  # small codebooks are labelled too
    got = got[got.collection_id == "catalog-main"]
    assert set(got.index) == set(exact.index)
    both = got.join(exact, rsuffix="_exact")
    labelled = both[both.cluster_id_exact >= 0]
    # Never closer than the exact nearest centroid, and right for most points.
    assert (labelled.sq_dist >= labelled.sq_dist_exact - 1e-9).all()
    assert (labelled.cluster_id == labelled.cluster_id_exact).mean() >= 0.9
    assert ((both.cluster_id_exact == -1) == (both.cluster_id == -1)).all()


def test_collections_without_a_sample_get_zeros(spark, small_dir):
    got = cluster_stats.sampled_inertia_estimate(spark, small_dir).toPandas()
    assert len(got) == 24 and not got.isna().any().any()
    assert ((got.sampled == 0) == (got.inertia_estimate == 0)).all() and (got.sampled == 0).any()
