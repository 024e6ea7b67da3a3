"""Exact top-k search by distributed histogram selection.

All scores are computed, block by block, but only histograms of them are
gathered. Each pass counts scores in ranges, finds the range that holds a query's
k-th highest score, and cuts that range into smaller ones, until it is a single
value. A last pass keeps the scores above that value, which are fewer than k, and fills
up with scores equal to it, smaller ids first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voronoi.llm.storage import stored
from voronoi.llm.vector_blocks import numbers, ranked, search_blocks

_BINS = 2048
_LARGEST = (1 << 63) - 1


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond the 64-bit range they stop at its ends."""
    one, other = queries.astype(np.float64), vectors.astype(np.float64)
    scores = one @ other.T
    size = np.outer(np.sqrt((one ** 2).sum(1)), np.sqrt((other ** 2).sum(1)))
    exact = np.where(size < 2 ** 52, scores, 0).astype(np.int64)
    # Floating point is exact below 2**53; the rare larger ones are summed as Python integers.
    for q, v in zip(*np.nonzero(size >= 2 ** 52), strict=True):
        total = sum(a * b for a, b in zip(queries[q].tolist(), vectors[v].tolist(), strict=True))
        exact[q, v] = max(-_LARGEST, min(_LARGEST, total))
    return exact


def highest_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, exactly.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``; both have ``vector``, an array of
    64-bit integers. Ties go to the smaller id. A query does not meet rows with its own id.
    Null ids, null or empty vectors and vectors with nulls take no part, and vectors only meet those of their
    own length. Repeated rows are candidates of their own; a repeated query id is
    searched once, with its smallest vector.
    """
    def usable(table: DataFrame, key: str) -> DataFrame:
        whole = F.coalesce(F.size("vector") > 0, F.lit(False)) & F.forall(
            "vector", lambda x: x.isNotNull())
        return table.where(F.col(key).isNotNull() & whole).select(F.col(key).cast("long").alias(key), "vector")

    vectors = stored(usable(vectors, "vec_id"), "vectors")
    asked = stored(usable(queries, "query_id").groupBy("query_id").agg(
        F.min("vector").alias("vector")), "queries")
    # No inner product exceeds the largest squared length.
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    largest = vectors.unionByName(asked.select(F.col("query_id").alias("vec_id"), "vector")) \
        .agg(F.max(square)).first()[0] or 0.0
    bound = int(min(largest * (1 + 1e-9) + 1, _LARGEST))
    width = 2 * bound + 1
    state = asked.select("query_id", F.lit(-bound).cast("long").alias("low"),
                         F.lit(0).cast("long").alias("above"))
    while width > 1:
        span, width = width, -(-width // _BINS)
        counts = _histograms(vectors, asked.join(state, "query_id"), span, width, k)
        state = stored(_narrowed(counts, state, width, k), "score-ranges")

    def keep(block: pa.Table, part: pa.Table) -> pa.Table:
        rows = []
        for own, kth, above, ids, scores in _scored(block, part):
            equal = np.flatnonzero(scores == kth)
            equal = equal[np.argsort(ids[equal], kind="stable")[:k - above]]
            taken = np.concatenate([np.flatnonzero(scores > kth), equal])
            rows.append((own, ids[taken], scores[taken]))
        return _table(rows, ("query_id", "vec_id", "score"))

    found = search_blocks(vectors, asked.join(state, "query_id"), keep,
                          "query_id long, vec_id long, score long")
    return ranked(found, F.desc("score"), k)


def _scored(block: pa.Table, part: pa.Table):
    """(query id, low, above, other ids, their scores) for each query of a block."""
    if not block.num_rows or not part.num_rows:
        return
    ids = block.column("vec_id").to_numpy()
    every, queries = numbers(block, "vector"), numbers(part, "vector")
    keys = zip(*(part.column(c).to_pylist() for c in ("query_id", "low", "above")), strict=True)
    for at, (own, low, above) in enumerate(keys):
        if at % 256 == 0:
            scores = inner_products(queries[at:at + 256], every)
        other = ids != own
        yield own, low, above, ids[other], scores[at % 256][other]


def _table(rows: list[tuple[int, np.ndarray, np.ndarray]], names: tuple[str, ...]) -> pa.Table:
    columns = [np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]),
               np.concatenate([r[1] for r in rows]), np.concatenate([r[2] for r in rows])] \
        if rows else [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=list(names))


def _histograms(vectors: DataFrame, queries: DataFrame, span: int, width: int, k: int) -> DataFrame:
    """``query_id, bin, n``: scores of each query's current range by bins of ``width``.

    A block counts all its scores in the range. It leaves out bins below its own k-th score, as
    the k-th of all blocks cannot lie there.
    """
    def count(block: pa.Table, part: pa.Table) -> pa.Table:
        rows = []
        for own, low, above, _, scores in _scored(block, part):
            near = scores[(scores >= low) & (scores <= min(low + span - 1, _LARGEST))]
            # Differences may pass the signed range; unsigned ones do not.
            offset = near.astype(np.uint64) - np.int64(low).astype(np.uint64)
            n = np.bincount((offset // np.uint64(width)).astype(np.int64), minlength=1)
            higher = np.cumsum(n[::-1])[::-1] - n
            bins = np.flatnonzero((n > 0) & (higher < k - above))
            rows.append((own, bins, n[bins]))
        return _table(rows, ("query_id", "bin", "n"))

    return search_blocks(vectors, queries, count, "query_id long, bin long, n long") \
        .groupBy("query_id", "bin").agg(F.sum("n").alias("n"))


def _narrowed(counts: DataFrame, state: DataFrame, width: int, k: int) -> DataFrame:
    """Each query's range cut down to the bin with its k-th score, or its lowest if it has fewer."""
    downward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    reached = counts.join(state, "query_id").withColumn(
        "upto", F.col("above") + F.sum("n").over(downward))
    # The first bin from above with k scores; without one, the last bin there is.
    chosen = reached.groupBy("query_id").agg(F.coalesce(
        F.max(F.when(F.col("upto") >= k, F.struct("bin", "low", (F.col("upto") - F.col("n")).alias("above")))),
        F.min(F.struct("bin", "low", (F.col("upto") - F.col("n")).alias("above")))).alias("c"))
    return chosen.select("query_id", (F.col("c.low") + F.col("c.bin") * width).alias("low"),
                         F.col("c.above").alias("above"))
