"""Contiguous balanced chunks and the row <-> column transpose of a chunk.

``balanced_chunks`` numbers the rows of each group in key order and cuts the
group into C contiguous chunks: with n rows each chunk has n div C rows and
the first n mod C chunks one more (empty chunks have no rows).

A global ``row_number()`` would sort each group inside one task. Instead the
table is partitioned by ranges of (group, key), sorted within its partitions and
written once. A row's position is its place in its partition plus the rows that
its group has in earlier partitions, so a hot group spreads over many tasks.

The transpose keeps chunks in column layout as bounded blocks: one row per
(chunk, block, dimension) holding the block's values of that dimension in
position order; the block's point ids ride on its dimension-0 row. Blocks are cut
where the ordered rows lie, so vectors are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from voronoi.sources.storage import kept_table

DEFAULT_BLOCK = 4096
# Rows that one task orders; the number of partitions follows the table, not the cluster.
ROWS_PER_RANGE = 250_000


def in_order(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` in range partitions by ``order``, sorted, with ``_row``: a number that rises along it.

    The upper bits of ``_row`` are the partition, the lower 33 the place in it.
    """
    if ranges is None:
        ranges = max(1, -(-df.count() // ROWS_PER_RANGE))
    return (df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .withColumn("_row", F.monotonically_increasing_id()))


def dense_positions(df: DataFrame, group_cols: list[str], order_col: str, *,
                    tiebreak: list[str] | None = None, ranges: int | None = None,
                    pos_col: str = "pos", size_col: str = "group_rows") -> DataFrame:
    """Add the 0-based position of every row within its group in ``order_col``
    (then ``tiebreak``) order, and the group's row count. Rows equal in every
    order column get adjacent positions; a null group is a group.

    The offsets hold one row per group and partition that the group touches. They
    are written before the join, so Spark knows their size and broadcasts them only if small.
    """
    placed = kept_table(in_order(df, [*group_cols, order_col, *(tiebreak or [])], ranges),
                        "ordered-rows").withColumn("_part", F.shiftright("_row", 33))
    whole = Window.partitionBy(*group_cols)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*group_cols, "_part").agg(F.min("_row").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    offsets = kept_table(runs.select(
        *[F.col(c).alias(f"_of_{c}") for c in group_cols], F.col("_part").alias("_of_part"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias(size_col)), "run-offsets")
    same = F.col("_part") == F.col("_of_part")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return placed.join(offsets, same).select(
        *df.columns, size_col, (F.col("_row") + F.col("_shift")).alias(pos_col))


def chunk_of(pos, n, c):
    """Chunk id and position in chunk for position ``pos`` of ``n`` rows in ``c`` chunks."""
    b = F.floor(n / c)
    r = n - b * c
    big = r * (b + 1)
    chunk = F.when(pos < big, F.floor(pos / (b + 1))).otherwise(
        r + F.floor((pos - big) / F.greatest(b, F.lit(1))))
    start = F.when(chunk < r, chunk * (b + 1)).otherwise(big + (chunk - r) * b)
    return chunk.cast("int"), (pos - start).cast("bigint")


def balanced_chunks(df: DataFrame, group_cols: list[str], order_col: str,
                    chunks, *, ranges: int | None = None) -> DataFrame:
    """Add ``chunk_id`` and ``chunk_pos`` (both 0-based) to every row.

    ``chunks`` is a column (for example each collection's ``chunk_count``) or
    an int.
    """
    c = F.lit(chunks) if isinstance(chunks, int) else (
        F.col(chunks) if isinstance(chunks, str) else chunks)
    pos = dense_positions(df, group_cols, order_col, ranges=ranges)
    chunk, chunk_pos = chunk_of(F.col("pos"), F.col("group_rows"), c)
    return pos.withColumn("chunk_id", chunk).withColumn("chunk_pos", chunk_pos).drop(
        "pos", "group_rows")


def _cut_blocks(batch: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """One row per run of adjacent positions with the same ``_block``."""
    order = np.lexsort((batch.column("chunk_pos").to_numpy(), batch.column("_block").to_numpy()))
    batch = batch.take(pa.array(order))
    pos, block = batch.column("chunk_pos").to_numpy(), batch.column("_block").to_numpy()
    first = np.flatnonzero(np.r_[True, (np.diff(pos) != 1) | (block[1:] != block[:-1])])
    edges = np.r_[first, len(pos)]
    vectors = batch.column("_v")
    length = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = vectors.offsets.to_numpy()[:-1]
    cells, absent, dims = [], [], []
    for s, e in zip(edges[:-1], edges[1:], strict=True):
        dim = np.arange(max(length[s:e].max(), 1))[:, None]
        cells.append((at[s:e] + dim).ravel())
        absent.append((dim >= length[s:e]).ravel())
        dims.append(len(dim))
    taken = vectors.values.take(pa.array(np.concatenate(cells), mask=np.concatenate(absent)))
    inner = np.r_[0, np.cumsum(np.repeat(np.diff(edges), dims))].astype(np.int32)
    columns = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(dims)].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(inner), taken))
    ids = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), batch.column("_id"))
    return pa.RecordBatch.from_arrays(
        [*[batch.column(k).take(pa.array(first)) for k in keys], pa.array(pos[first]), ids, columns],
        [*keys, "first_pos", "ids", "columns"])


def column_blocks(df: DataFrame, group_cols: list[str], *, features: str = "features",
                  id_col: str = "point_id", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Column layout of every chunk, one row per block of at most ``block`` positions.

    ``df`` has ``group_cols, chunk_id, chunk_pos, id_col, features``; the
    vectors of a chunk share one length D >= 1. ``columns`` holds one value list per dimension
    and ``ids`` the points, both in position order from ``first_pos`` on. Missing elements are null.

    Blocks are cut from the rows as they lie, without a shuffle. They are long if ``df``
    is in order, as ``balanced_chunks`` leaves it, and right in any order.
    """
    keys = [*group_cols, "chunk_id"]
    rows = df.select(*keys, F.col("chunk_pos").cast("bigint").alias("chunk_pos"),
                     F.col(id_col).alias("_id"), F.col(features).alias("_v"),
                     F.xxhash64(*keys, F.floor(F.col("chunk_pos") / block)).alias("_block"))
    schema = StructType([rows.schema[k] for k in keys] + [
        StructField("first_pos", LongType()),
        StructField("ids", ArrayType(rows.schema["_id"].dataType)),
        StructField("columns", ArrayType(rows.schema["_v"].dataType))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _cut_blocks(batch, keys)

    return rows.mapInArrow(cut, schema)


def transpose_blocks(df: DataFrame, group_cols: list[str], *, features: str = "features",
                     id_col: str = "point_id", block: int = DEFAULT_BLOCK) -> DataFrame:
    """``column_blocks`` with one row per (chunk, block, dim).

    ``values`` holds that dimension of the block's points (element i sits at
    ``chunk_pos = first_pos + i``), and the dimension-0 row also carries the block's ``ids``.
    """
    blocks = column_blocks(df, group_cols, features=features, id_col=id_col, block=block)
    return (blocks.select(*group_cols, "chunk_id", "first_pos", F.col("ids").alias("_ids"),
                          F.posexplode("columns").alias("dim", "values"))
            .withColumn("ids", F.when(F.col("dim") == 0, F.col("_ids"))).drop("_ids"))


def exploded_transpose(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group_cols, chunk_id, dim, chunk_pos, value)``: one row per transposed cell."""
    return values.select(*group_cols, "chunk_id", "dim", "first_pos",
                         F.posexplode("values").alias("i", "value")).select(
        *group_cols, "chunk_id", "dim", (F.col("first_pos") + F.col("i")).alias("chunk_pos"),
        "value")


def gathered_blocks(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per block: ``columns`` (one value list per dimension), ``ids`` and ``first_pos``."""
    keys = [*group_cols, "chunk_id", "first_pos"]
    dims = values.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct("dim", "values", "ids"))).alias("_d"))
    return dims.select(*keys, F.col("_d")[0]["ids"].alias("ids"), F.col("_d.values").alias("columns"))


def untranspose_blocks(values: DataFrame, group_cols: list[str], *, id_col: str = "point_id",
                       features: str = "features") -> DataFrame:
    """Rows back from column blocks: ``group_cols, chunk_id, chunk_pos, id_col, features``.

    The D dimension rows of a block are gathered again (compact arrays, one
    shuffle) and every position's vector is read across them in dimension
    order.
    """
    rows = F.transform("ids", lambda pid, i: F.struct(
        pid.alias("_id"), (F.col("first_pos") + i).alias("_pos"),
        F.transform("columns", lambda col: F.get(col, i)).alias("_v")))
    return (gathered_blocks(values, group_cols)
            .select(*group_cols, "chunk_id", F.explode(rows).alias("_r"))
            .select(*group_cols, "chunk_id", F.col("_r._pos").alias("chunk_pos"),
                    F.col("_r._id").alias(id_col), F.col("_r._v").alias(features)))
