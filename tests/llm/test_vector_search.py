"""Vector searches against brute force; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from voronoi.llm import vector_blocks
from voronoi.llm.collision_search import collision_threshold, nearest_vectors
from voronoi.llm.exact_search import highest_scores, inner_products

ODD = [(None, [1.0] * 8), (901, None), (902, [0.0] * 8), (903, [float("nan")] + [1.0] * 7),
       (904, [None] + [1.0] * 7), (905, []), (906, [1.0, 2.0]), (907, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 8)).round(2)
    base[250:] = base[249]  # equal vectors under different ids
    return base


def test_nearest_vectors(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*r, "x") for r in ODD]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 900"), k=5).collect()
    found = total = 0
    for query in range(0, 300, 50):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in mine)
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        found += len({r.vec_id for r in mine} & set(true))
        total += 5
    assert found >= 0.9 * total
    assert {r.vec_id for r in got} <= set(range(300))
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_threshold_is_reached_often_enough():
    assert collision_threshold(32, 0.99) < collision_threshold(32, 0.5) <= 32


def test_highest_scores(spark, vectors):
    whole = np.floor(vectors * 1024).astype(np.int64)
    rows = [(i, v.tolist()) for i, v in enumerate(whole)] + [
        (None, [1] * 8), (901, None), (902, []), (903, [None] * 8), (904, [5, 6])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = table.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    got = highest_scores(table, asked, k=60).collect()
    for query in range(0, 300, 50):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        scores = whole @ whole[query]
        true = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:60]
        assert [(r.vec_id, r.score) for r in mine] == [(i, scores[i]) for i in true]
    few = table.where("vec_id < 4")
    assert highest_scores(few, few.withColumnRenamed("vec_id", "query_id"), k=10).count() == 12
    assert highest_scores(table.limit(0), asked.limit(0)).count() == 0


def test_many_equal_scores_are_cut_by_id(spark, monkeypatch):
    # Small blocks: most rows tie at the k-th score, a few lie above it, in different blocks.
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 20)
    rows = [(i, [5 + (i in (77, 150)), 0]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = table.where("vec_id = 3").withColumnRenamed("vec_id", "query_id")
    got = highest_scores(table, asked, k=6).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(77, 30), (150, 30), (0, 25), (1, 25), (2, 25), (4, 25)]


def test_large_products_are_exact_or_stop_at_the_range():
    big = np.array([[1 << 31, 3], [1 << 62, 1 << 62]])
    assert inner_products(big[:1], big).tolist() == [[(1 << 62) + 9, (1 << 63) - 1]]
