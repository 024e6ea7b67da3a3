"""Whitening of integer vectors from exact covariances, by a bit-sliced scatter.

The covariance is taken over the distinct vectors. Each task lifts its vectors to
numbers from zero on, dimension by dimension, and packs every bit plane of every
dimension across rows into words. The rows that two planes share are counted by AND and
popcount; weighted by the planes' powers of two, the counts are exact cross-products. They are
summed and centred as integers, and only then turned into the doubles that ``eigh`` reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.storage import stored
from voronoi.llm.vector_blocks import numbers

_ROWS = 1 << 15
# Cross-products travel in parts of 40 bits, so that sums of any number of them are exact.
_PART = 40
_PARTS = ("part0", "part1", "part2", "part3")


@dataclass
class Whitening:
    """The fit: ``total[i] / count`` is the mean and ``directions`` holds one column per component."""

    count: int
    total: list[int]
    eigenvalues: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened vectors, and for each the exact sum of ``(count * x - total) ** 2``."""
        near = np.array([t // self.count for t in self.total], np.int64)
        left = [t % self.count for t in self.total]
        reach = np.abs(vectors.astype(float) - near).max(initial=0)
        # Python's integers only where 64 bits could overflow.
        kind = np.int64 if reach * max(reach, self.count) * (len(near) + 1) < 1 << 62 else object
        rest = vectors.astype(kind) - near.astype(kind)
        squares, products = (rest * rest).sum(1), (rest * np.array(left, kind)).sum(1)
        constant = sum(r * r for r in left)
        deviation = [self.count * (self.count * int(s) - 2 * int(p)) + constant
                     for s, p in zip(squares, products, strict=True)]
        centred = rest.astype(float) - np.array([r / self.count for r in left])
        return centred @ self.directions / np.sqrt(self.eigenvalues), deviation


def cross_products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of ``x[i] * x[j]`` over all rows, with a leading dimension of ones.

    Row and column 0 so hold the number of rows and the sums. The upper half is filled.
    """
    low = vectors.min(0)
    lifted = (vectors - low).view(np.uint64)
    planes, dimension, bit = [np.ones(len(vectors), bool)], [0], [0]
    for d, column in enumerate(lifted.T, 1):
        for b in range(int(column.max()).bit_length()):
            planes.append((column >> np.uint64(b) & np.uint64(1)).astype(bool))
            dimension.append(d)
            bit.append(b)
    packed = np.packbits(np.stack(planes), axis=1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    dimension, bit = np.array(dimension), np.array(bit)
    size = vectors.shape[1] + 1
    counts = np.zeros((2 * int(bit.max()) + 2, size, size), np.int64)
    for p in range(len(packed)):
        shared = np.bitwise_count(packed[p] & packed[p:]).sum(1, dtype=np.int64)
        # Two planes of one dimension meet once here and twice in the square.
        twice = dimension[p:] == dimension[p]
        twice[0] = False
        counts[bit[p] + bit[p:] + twice, dimension[p], dimension[p:]] += shared
    result = np.zeros((size, size), object)
    for weight, count in enumerate(counts):
        result += count.astype(object) << weight
    shift = np.concatenate([[0], low.astype(object)])
    ones = result[0].copy()
    return result + np.outer(shift, ones) + np.outer(ones, shift) + ones[0] * np.outer(shift, shift)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The ``vector`` column in parts of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield numbers(pa.Table.from_batches([batch.slice(at, _ROWS)]), "vector")


def _scatter(distinct: DataFrame) -> np.ndarray:
    """``cross_products`` of the whole table; the driver gets one number per pair of dimensions."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(cross_products, _matrices(batches)), start=np.zeros((1, 1), object))
        i, j = np.triu_indices(len(total))
        values = total[i, j].tolist()
        parts = [[v >> _PART * n & (1 << _PART) - 1 if n < 3 else v >> _PART * n for v in values]
                 for n in range(4)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()) for a in (i, j, *parts)], ["i", "j", *_PARTS])

    rows = distinct.select("vector").mapInArrow(
        products, "i long, j long, " + ", ".join(f"{p} long" for p in _PARTS)) \
        .groupBy("i", "j").agg(*[F.sum(p).alias(p) for p in _PARTS]).collect()
    size = max((r.j for r in rows), default=0) + 1
    total = np.zeros((size, size), object)
    for r in rows:
        total[r.i, r.j] = total[r.j, r.i] = sum(r[p] << _PART * n for n, p in enumerate(_PARTS))
    return total


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Principal directions of the distinct rows of ``vector``; None without any.

    The vectors hold longs, without nulls. If their lengths differ, those of the most frequent
    length count. Directions without any spread, up to rounding, can't be whitened and are
    left out, so there may be fewer than ``components``, or none if all vectors are equal.
    """
    size = F.size("vector")
    length = vectors.where(size > 0).groupBy(size.alias("length")).count() \
        .orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    distinct = stored(vectors.where(size == length["length"]).select("vector").distinct(),
                      "distinct-vectors")
    total = _scatter(distinct)
    count, sums = total[0, 0], total[0, 1:]
    centred = count * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / count ** 2).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components]
    directions = directions[:, kept]
    # Either sign will do; the largest entry is positive, so that reruns agree.
    largest = np.abs(directions).argmax(0)
    directions = directions * np.sign(directions[largest, np.arange(len(kept))])
    fit = Whitening(count, sums.tolist(), values[kept], directions,
                    values[kept] / max(np.trace(covariance), np.finfo(float).tiny))
    fit.identity_error = _identity_error(distinct, fit)
    return fit


def _identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, as measured."""
    size = len(fit.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in _matrices(batches):
            white, _ = fit.apply(part)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())],
                                         ["cell", "total"])

    rows = distinct.mapInArrow(products, "cell long, total double") \
        .groupBy("cell").agg(F.sum("total").alias("total")).collect()
    covariance = np.zeros(size * size)
    for r in rows:
        covariance[r.cell] = r.total / fit.count
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten_vectors(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, whitened, deviation`` of every row with a ``vector`` as long as the fitted ones.

    ``whitened`` has one number per component. ``deviation`` is the exact sum of
    ``(count * x - total) ** 2`` over dimensions, or null if it has over 38 digits. Rows whose
    vector is null or of another length are left out; repeated rows are kept.
    """
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white, deviation = fit.apply(numbers(pa.Table.from_batches([batch]), "vector"))
                edges = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(white.ravel())),
                     pa.array([d if d < 10 ** 38 else None for d in deviation],
                              pa.decimal128(38, 0))], ["vec_id", "whitened", "deviation"])

    same = vectors.select("vec_id", "vector").where(F.size("vector") == len(fit.total))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return same.mapInArrow(whiten, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")
