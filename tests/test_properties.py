"""Property tests: on random inputs every strategy agrees with a NumPy model.

Values come from a coarse grid so that exact ties are common; some vectors
are null, ragged, or hold NaN or a null element. The labels must not depend
on how the rows are partitioned.
"""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from voronoi.operators import assign as A

FLT_MAX = 3.4028234663852886e38
GRID = st.sampled_from([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0])


@st.composite
def cases(draw):
    dim = draw(st.integers(1, 4))
    k = draw(st.integers(0, 5))
    cents = [[draw(GRID) for _ in range(dim)] for _ in range(k)]
    if k and draw(st.booleans()):
        cents[draw(st.integers(0, k - 1))][0] = float("nan")
    vec = st.one_of(
        st.lists(GRID, min_size=dim, max_size=dim),
        st.just(None),
        st.lists(GRID, min_size=dim + 1, max_size=dim + 1),
        st.lists(st.one_of(GRID, st.just(float("nan")), st.none()), min_size=dim, max_size=dim),
    )
    points = draw(st.lists(vec, min_size=1, max_size=30))
    return dim, cents, points


def _model(points, cents):
    out = []
    for p in points:
        label, best = -1, None
        if p is not None and len(p) == (len(cents[0]) if cents else -1) and None not in p:
            for j, c in enumerate(cents):
                d = sum((float(np.float32(a)) - float(np.float32(b))) ** 2 for a, b in zip(p, c))
                if not (d < FLT_MAX):
                    continue
                if best is None or d < best:
                    label, best = j, d
        out.append((label, best))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(case=cases())
def test_strategies_agree_with_model(spark, case):
    dim, cents, points = case
    pdf = spark.createDataFrame([(i, "c", p) for i, p in enumerate(points)],
                                "point_id bigint, collection_id string, features array<float>")
    cdf = spark.createDataFrame([("c", 7, j, c) for j, c in enumerate(cents)],
                                "collection_id string, codebook_id bigint, cluster_id int, "
                                "centroid array<float>")
    want = _model(points, cents)
    for strategy in ("unrolled", "arrow", "join", "array"):
        for parts in (1, 3):
            got = {r["point_id"]: (r["cluster_id"], r["sq_dist"]) for r in
                   A.assign_nearest(pdf.repartition(parts), cdf, strategy=strategy,
                                    id_cols=["point_id"]).collect()}
            assert len(got) == len(points)
            for i, (label, dist) in enumerate(want):
                assert got[i][0] == label, (strategy, points[i], cents)
                if label == -1:
                    assert got[i][1] is None
                else:
                    assert math.isclose(got[i][1], dist, rel_tol=1e-12, abs_tol=0.0)
