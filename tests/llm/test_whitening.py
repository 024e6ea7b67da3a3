"""Whitening against plain NumPy and Python integers; vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from voronoi.llm.queries import whitened_embeddings
from voronoi.llm.whitening import cross_products, fit_whitening, whiten_vectors


def test_cross_products():
    draw = np.random.default_rng(3)
    for low, high, rows in ((-5, 5, 1), (0, 1, 70), (999_000, 1_001_000, 333),
                            (-2 ** 62, 2 ** 62, 9)):
        x = draw.integers(low, high, (rows, 5))
        wide = np.hstack([np.ones((rows, 1), object), x.astype(object)])
        assert (np.triu(cross_products(x)) == np.triu(wide.T @ wide)).all()


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string") \
        .repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return sorted(whitened_embeddings(spark, str(folder)).collect(),
                  key=lambda r: (r.vec_id, r.component))


def test_whitened_embeddings(spark, tmp_path):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))).astype(np.float32)
    x[:30] = x[30:60]  # copies count once in the fit
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("-inf")] * 20, [1.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])]
    got = embeddings(spark, tmp_path, rows)
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(400) for c in range(1, 17)]

    steps = np.floor(x.astype(float) * 64).astype(np.int64) + 1_000_000
    once = np.unique(steps, axis=0)
    n, total = len(once), once.sum(0)
    centred = once - total / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    white = np.array([r.whitened for r in got]).reshape(400, 16)
    expected = (steps - total / n) @ vectors / np.sqrt(values)
    expected *= np.sign((expected * white).sum(0))
    assert np.allclose(white, expected, atol=1e-9)
    assert [r.deviation for r in got[::16]] == ((n * steps - total) ** 2).sum(1).tolist()
    assert {r.n for r in got} == {n}
    assert np.allclose([r.explained for r in got[:16]], values / np.trace(covariance), rtol=1e-9)
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [2.0, 3.0], "x"), (2, [2.0, 3.0], "x")]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert embeddings(spark, tmp_path, rows) == []


def test_flat_directions_and_huge_entries(spark, tmp_path):
    flat = [(i, [float(i), 2.0 * i, 7.0], "x") for i in range(5)]
    assert {r.component for r in embeddings(spark, tmp_path / "flat", flat)} == {1}
    huge = embeddings(spark, tmp_path / "huge", [(1, [3e38, 1.0], "x"), (2, [-3e38, 2.0], "x")])
    assert {r.deviation for r in huge} == {None}  # over 64 bits
    assert np.allclose(np.abs([r.whitened for r in huge]), 1)


def test_operator_keeps_repeated_and_nameless_rows(spark):
    rows = [(None, [1, 2]), (None, [1, 2]), (3, [5, 1]), (4, None), (5, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    fit = fit_whitening(vectors, components=1)
    assert fit.count == 2
    assert sorted(str(r.vec_id) for r in whiten_vectors(vectors, fit).collect()) == [
        "3", "None", "None"]
