"""Labelling rules on hand-made cases, for every strategy and both precisions.

Each case is a point, a codebook and the expected label in float and in
double arithmetic. The cases cover exact hits, ties broken to the lower id,
ties made by rounding or underflow, NaN centroids, overflow, and vectors that
cannot be labelled at all.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from voronoi.operators import assign as A
from voronoi.plans.equivalence import disagreements

NAN = float("nan")
INF = float("inf")
B = [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0]]

# (name, point, centroids, label in float32, label in float64)
CASES = [
    ("exact_hit", [4.0, 0.0], B, 1, 1),
    ("ordinary", [1.0, 3.0], B, 2, 2),
    ("negative_values", [-1.0, -1.0], B, 0, 0),
    ("one_centroid", [7.0, 7.0], [[0.0, 0.0]], 0, 0),
    ("rounding_makes_tie", [0.0, 0.0], [[1.0, 2.0 ** -13], [1.0, 0.0]], 0, 1),
    ("underflow_makes_tie", [0.0], [[1e-30], [0.0]], 0, 1),
    ("three_way_tie", [2.0, 2.0], B, 0, 0),
    ("tie_of_1_and_2", [3.0, 3.0], B, 1, 1),
    ("duplicate_centroids", [1.0, 1.0], [[9.0, 9.0], [1.0, 1.0], [1.0, 1.0]], 1, 1),
    ("nan_centroid", [0.0, 0.0], [[NAN, 0.0], [5.0, 5.0]], 1, 1),
    ("large_but_eligible", [1e19, 0.0], [[0.0, 0.0]], 0, 0),
    ("overflow", [2e19, 0.0], B, -1, -1),
    ("nan_point", [NAN, 0.0], B, -1, -1),
    ("infinite_point", [INF, 0.0], B, -1, -1),
    ("no_centroids", [1.0, 1.0], [], -1, -1),
    ("zero_dimensions", [], [[], []], 0, 0),
    ("null_vector", None, B, -1, -1),
    ("null_element", [1.0, None], B, -1, -1),
    ("too_short", [1.0], B, -1, -1),
    ("too_long", [1.0, 1.0, 1.0], B, -1, -1),
]


def _frames(spark):
    points = spark.createDataFrame(
        [(i, name, p) for i, (name, p, _, _, _) in enumerate(CASES)],
        "point_id bigint, collection_id string, features array<float>")
    cents = spark.createDataFrame(
        [(name, 100 + i, k, c) for i, (name, _, cs, _, _) in enumerate(CASES)
         for k, c in enumerate(cs)],
        "collection_id string, codebook_id bigint, cluster_id int, centroid array<float>")
    return points, cents


@pytest.mark.parametrize("strategy", ["unrolled", "arrow", "pairs", "join", "array", "blocks"])
@pytest.mark.parametrize("precision", ["float32", "float64"])
def test_rules(spark, strategy, precision):
    points, cents = _frames(spark)
    out = A.assign_nearest(points, cents, strategy=strategy, precision=precision,
                           id_cols=["point_id"])
    got = {r["collection_id"]: (r["cluster_id"], r["sq_dist"]) for r in out.collect()}
    assert len(got) == len(CASES)
    for name, _, _, want32, want64 in CASES:
        want = want32 if precision == "float32" else want64
        label, dist = got[name]
        assert label == want, f"{name} under {strategy}/{precision}: got {label}, want {want}"
        if want == -1:
            assert dist is None, name
        else:
            assert dist is not None and not math.isnan(dist), name


@pytest.mark.parametrize("strategy", ["unrolled", "arrow", "pairs", "join", "array", "blocks"])
def test_every_row_kept(spark, strategy):
    points, cents = _frames(spark)
    doubled = points.unionByName(points)
    out = A.assign_nearest(doubled, cents, strategy=strategy, id_cols=["point_id"])
    assert out.count() == 2 * len(CASES)
    empty = A.assign_nearest(points.where(F.lit(False)), cents, strategy=strategy,
                             id_cols=["point_id"])
    assert empty.count() == 0


def test_squared_distance_matches_numpy(spark):
    import numpy as np

    from voronoi.functions.vectors import squared_distance
    rng = np.random.default_rng(7)
    a = rng.standard_normal((50, 16)).astype(np.float32)
    b = rng.standard_normal((50, 16)).astype(np.float32)
    df = spark.createDataFrame([(a[i].tolist(), b[i].tolist()) for i in range(50)],
                               "a array<float>, b array<float>")
    got = [r[0] for r in df.select(squared_distance("a", "b")).collect()]
    want = ((a.astype(np.float64) - b.astype(np.float64)) ** 2).sum(axis=1)
    assert np.allclose(got, want, rtol=1e-12, atol=0)
    ragged = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<float>, b array<float>")
    assert ragged.select(squared_distance("a", "b")).first()[0] is None


def test_random_points_against_brute_force(spark):
    """No eligible centroid is closer than the chosen one; ties go to the lower id."""
    import numpy as np
    rng = np.random.default_rng(11)
    # Values on a grid of quarters, so exact ties happen often.
    pts = (rng.integers(-8, 8, size=(400, 3)) / 4).astype(np.float32)
    cs = (rng.integers(-8, 8, size=(9, 3)) / 4).astype(np.float32)
    points = spark.createDataFrame([(i, "g", p.tolist()) for i, p in enumerate(pts)],
                                   "point_id bigint, collection_id string, features array<float>")
    cents = spark.createDataFrame([("g", 1, k, c.tolist()) for k, c in enumerate(cs)],
                                  "collection_id string, codebook_id bigint, cluster_id int, "
                                  "centroid array<float>")
    d = ((pts[:, None, :].astype(np.float64) - cs[None, :, :].astype(np.float64)) ** 2).sum(-1)
    want = d.argmin(axis=1)
    for strategy in ("unrolled", "arrow", "join", "array"):
        got = {r["point_id"]: r["cluster_id"] for r in
               A.assign_nearest(points.repartition(5), cents, strategy=strategy,
                                id_cols=["point_id"]).collect()}
        assert [got[i] for i in range(len(pts))] == want.tolist(), strategy


def test_column_layout_equals_row_layout(spark):
    points, cents = _frames(spark)
    two = points.where(F.size("features") == 2)
    wide = two.select("point_id", "collection_id", F.get("features", 0).alias("f0"),
                      F.get("features", 1).alias("f1"))
    rows = {r["point_id"]: r["cluster_id"] for r in
            A.assign_nearest(two, cents, id_cols=["point_id"]).collect()}
    cols = {r["point_id"]: r["cluster_id"] for r in
            A.assign_nearest_columns(wide, ["f0", "f1"], cents).collect()}
    assert rows == cols


def test_precision_pair_labels_both_ways(spark):
    from voronoi.functions.nearest import arrow_precision_pair_udf
    points, cents = _frames(spark)
    books = A.collect_codebooks(cents)
    pair = arrow_precision_pair_udf(spark.sparkContext.broadcast(books))
    got = {r["collection_id"]: (r["p"]["cluster_float"], r["p"]["cluster_double"]) for r in
           points.select("collection_id", pair("collection_id", "features").alias("p")).collect()}
    assert got == {name: (w32, w64) for name, _, _, w32, w64 in CASES}
    assert got["rounding_makes_tie"] == (0, 1) and got["underflow_makes_tie"] == (0, 1)


def test_codebooks_over_the_broadcast_limit_give_the_same_labels(spark, monkeypatch):
    points, cents = _frames(spark)
    want = A.assign_nearest(points, cents, strategy="arrow").collect()
    # A codebook's centroids fall into different blocks, so labels have to be merged.
    monkeypatch.setattr(A, "MAX_BROADCAST_VALUES", 30)
    assert A.codebook_size(cents)[1] > 60
    got = A.assign_nearest(points, cents).collect()
    columns = ["point_id", "codebook_id", "cluster_id", "sq_dist"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=repr) == \
        sorted((tuple(r[c] for c in columns) for r in want), key=repr)


def test_pairs_keep_unusable_vectors_with_null_distances(spark):
    points, cents = _frames(spark)
    pairs = {}
    for r in A.pairwise_distances(points, cents).collect():
        pairs.setdefault(r["collection_id"], {})[r["cluster_id"]] = r["sq_dist"]
    assert pairs["ordinary"] == {0: 10.0, 1: 18.0, 2: 2.0}
    for name in ("null_vector", "null_element", "too_short", "too_long"):
        assert pairs[name] == {0: None, 1: None, 2: None}, name
    assert math.isnan(pairs["nan_point"][0]) and pairs["infinite_point"][0] == INF
    assert "no_centroids" not in pairs


def test_disagreeing_labels_are_reported(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "point_id bigint")
    one = spark.createDataFrame([(1, 0), (2, 5), (3, -1), (4, 2)], "point_id bigint, a int")
    two = spark.createDataFrame([(1, 0), (2, 6), (3, -1)], "point_id bigint, b int")
    assert sorted(map(tuple, disagreements(ids, [one, two]).collect())) == [(2, 5, 6), (4, 2, None)]
