"""Searches of a set of queries against all vectors, in blocks of bounded size.

Vectors and queries are dealt into blocks by a hash of their ids. Every block of
queries meets every block of vectors in one task, which returns few rows for each
query. No task holds more than one block of either, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096


def finite(vector: Column) -> Column:
    """The vector is not null or empty and holds neither nulls nor NaN or infinite values."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def numbers(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix."""
    values = table.column(column).combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 0)


def search_blocks(vectors: DataFrame, queries: DataFrame,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Rows of ``search(block of vectors, block of queries)`` for all pairs of blocks.

    Both tables have ``vector``; ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``.
    Only vectors of equal length meet.
    """
    rows = -(-max(vectors.count(), 1) // VECTORS_PER_BLOCK)
    columns = -(-max(queries.count(), 1) // QUERIES_PER_BLOCK)
    number = {"block": (vectors, "vec_id", rows), "turn": (queries, "query_id", columns)}
    dealt = []
    for own, other in (("block", "turn"), ("turn", "block")):
        table, key, parts = number[own]
        dealt.append(table.withColumns({
            "length": F.size("vector"), own: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(number[other][2] - 1)))})
            .groupBy("length", "block", "turn"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right)

    return dealt[0].cogroup(dealt[1]).applyInArrow(meet, schema)


def ranked(found: DataFrame, score: Column, k: int) -> DataFrame:
    """The first ``k`` rows of each query by ``score``, then smaller ``vec_id``: adds ``rank``."""
    order = Window.partitionBy("query_id").orderBy(score, F.col("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
