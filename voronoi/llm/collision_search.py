"""Approximate nearest neighbours by collision counting.

Every vector is projected on a few random lines, and each line keeps the vectors
sorted by their projection. A query opens a window around its own projection on every
line. A vector that lies in enough of the windows at once is compared exactly.
The windows widen step by step, as if all were hashed again with wider buckets,
until the neighbours found are closer than the radius the windows stand for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.vector_blocks import finite, numbers, ranked, search_blocks

# Half a window is this many times the radius; a vector at that radius is inside with
# a chance of 82.6%, one at twice the radius with 50.3%.
_REACH = 1.36


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, found: float, seed: int):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.Generator(np.random.PCG64(seed)).standard_normal(
            (vectors.shape[1], lines))
        projected = (vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, 1)
        self.threshold = collision_threshold(lines, found)

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of about the ``k`` nearest vectors with another id than ``own``."""
        size = len(self.ids)
        centre = query @ self.lines
        low = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre, strict=True)])
        high = low.copy()
        counts = np.zeros(size, np.int64)
        distance = np.full(size, np.inf)
        tested = self.ids == own
        left = size - int(tested.sum())
        radius = self._first_radius(centre, low, k)
        while left:
            new_low = [np.searchsorted(s, c - _REACH * radius)
                       for s, c in zip(self.sorted, centre, strict=True)]
            new_high = [np.searchsorted(s, c + _REACH * radius, side="right")
                        for s, c in zip(self.sorted, centre, strict=True)]
            entered = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True)]
            entered += [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True)]
            counts += np.bincount(np.concatenate(entered), minlength=size)
            low, high = new_low, new_high
            found = np.flatnonzero((counts >= self.threshold) & ~tested)
            distance[found] = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
            tested[found] = True
            left -= len(found)
            if (distance <= radius).sum() >= k:
                break
            radius *= 1.5
        best = np.lexsort((self.ids, distance))[:k]
        best = best[np.isfinite(distance[best])]
        return self.ids[best], distance[best]

    def _first_radius(self, centre: np.ndarray, place: np.ndarray, k: int) -> float:
        """Radius at which the window of a middling line holds about ``k`` vectors."""
        last = self.sorted.shape[1] - 1
        rows = np.arange(len(centre))
        spread = self.sorted[rows, np.minimum(place + k, last)] \
            - self.sorted[rows, np.maximum(place - k, 0)]
        # All projections equal: any positive radius catches them.
        return float(np.median(spread)) or float(np.abs(centre).max()) * 1e-9 or 1e-9


def collision_threshold(lines: int, found: float) -> int:
    """Most collisions that a vector at the radius reaches with a chance of ``found`` or more."""
    inside = math.erf(_REACH / math.sqrt(2))
    tail = 0.0
    for hits in range(lines, 0, -1):
        tail += math.comb(lines, hits) * inside ** hits * (1 - inside) ** (lines - hits)
        if tail >= found:
            return hits
    return 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, lines: int = 32,
                    found: float = 0.99, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``. The score is the Euclidean distance in double
    precision; equal distances go to the smaller id. A neighbour is missed with a chance of about
    1 - ``found``. A query never finds rows with its own id.

    Rows with a null id, and vectors that are null, empty, zero or hold null, NaN or
    infinite values take no part; vectors only meet those of their own length. Repeated rows
    are candidates of their own; a repeated query id is searched once, with its smallest vector.
    """
    def usable(table: DataFrame, name: str) -> DataFrame:
        vector = F.col("embedding")
        return table.where(F.col("vec_id").isNotNull() & finite(vector)
                           & F.exists(vector, lambda x: x != 0)) \
            .select(F.col("vec_id").cast("long").alias(name), vector.cast("array<double>").alias("vector"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if block.num_rows and asked.num_rows:
            index = CollisionIndex(block.column("vec_id").to_numpy(), numbers(block, "vector"),
                                   lines, found, seed)
            for own, query in zip(asked.column("query_id").to_pylist(), numbers(asked, "vector"),
                                  strict=True):
                ids, distances = index.nearest(own, query, k)
                rows.append((np.full(len(ids), own), ids, distances))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["query_id", "vec_id", "score"])

    asked = usable(queries, "query_id").groupBy("query_id").agg(F.min("vector").alias("vector"))
    return ranked(search_blocks(usable(vectors, "vec_id"), asked, search,
                                "query_id long, vec_id long, score double"), F.col("score"), k)
