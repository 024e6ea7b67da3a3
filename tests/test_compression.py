"""Compressed vectors: closest codes, small errors, and decoding from the stored entries."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir

from voronoi.operators.compression import decode_vectors, encode_vectors, learn_entries
from voronoi.plans.compression import compress_vectors
from voronoi.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_codes(spark, name):
    base = data_dir(name)
    t = Tables(spark, base)
    dim = {r.collection_id: r.dim for r in t.collections.collect()}
    points = {}
    for r in t.point_vectors.collect():
        if r.features is not None and len(r.features) == dim.get(r.collection_id) \
                and None not in r.features:
            x = np.array(r.features, dtype=np.float64)
            if (x * x).sum() < 3.4028234663852886e38:
                points[r.point_id] = r.collection_id, x
    rows = compress_vectors(spark, base).collect()
    assert sorted(r.point_id for r in rows) == sorted(points)
    groups = defaultdict(list)
    for r in rows:
        collection, x = points[r.point_id]
        assert r.collection_id == collection and len(r.codes) == -(-len(x) // 4)
        groups[collection].append((x, r.codes, np.array(r.decoded), r.sq_error))
    for members in groups.values():
        x, codes, decoded, error = (np.array(c) for c in zip(*members))
        assert np.allclose(((x - decoded) ** 2).sum(1), error, rtol=1e-9)
        assert error.sum() <= 0.1 * ((x - x.mean(0)) ** 2).sum()
        for block in range(codes.shape[1]):
            part = slice(4 * block, 4 * block + 4)
            used, first = np.unique(codes[:, block], return_index=True)
            assert used.min() >= 0 and used.max() < 256
            entries = decoded[first, part]
            assert (entries[np.searchsorted(used, codes[:, block])] == decoded[:, part]).all()
            gaps = ((x[:, None, part] - entries[None]) ** 2).sum(2)
            own = ((x[:, part] - decoded[:, part]) ** 2).sum(1)
            assert (own <= gaps.min(1) * (1 + 1e-9) + 1e-12).all()


def test_decoding_from_entries(spark):
    draw = np.random.default_rng(2)
    rows = [(n, "a/b", draw.normal(size=6).tolist()) for n in range(900)]
    rows += [(n, "c", [2.5]) for n in range(900, 905)]
    points = spark.createDataFrame(rows, "point_id long, collection_id string, features array<float>")
    entries = learn_entries(points, rounds=2)
    coded = encode_vectors(points, entries).cache()
    again = {r.point_id: r.decoded for r in decode_vectors(coded.drop("decoded"), entries).collect()}
    assert again == {r.point_id: r.decoded for r in coded.collect()} and len(again) == len(rows)
    assert again[900] == [2.5]
    assert compress_empty(points) == 0


def compress_empty(points):
    empty = points.limit(0)
    return encode_vectors(empty, learn_entries(empty)).count()
