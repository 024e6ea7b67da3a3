"""Comparing every row with the one before it in its group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voronoi.operators.chunks import in_order
from voronoi.sources.storage import kept_table

# What a pair of rows stands for: neighbours, or the first or last row of a partition alone.
_PAIR, _FIRST, _LAST = 0, 1, 2


def _as_before(table: pa.Table, column: str, nulls: bool) -> np.ndarray:
    """For every row but the first: its value equals the one before; ``nulls`` says if two nulls do."""
    now, before = table.column(column)[1:], table.column(column)[:-1]
    both = pc.and_(pc.and_(pc.is_null(now), pc.is_null(before)), nulls)
    return pc.coalesce(pc.equal(now, before), both).to_numpy()


def _structs(table: pa.Table) -> pa.Array:
    return table.to_struct_array().combine_chunks()


def compare_neighbours(df: DataFrame, group: str, order: list[str],
                       compare: Callable[[Column, Column], Column], *,
                       ranges: int | None = None) -> DataFrame:
    """The fields of ``compare(row, before)`` for every row that has one before it in its group.

    Rows are ordered by ``order`` within ``group``; rows equal in all these columns count
    once. Null groups have no neighbours. Each task walks along one range of the ordered table;
    the rows at the ends of the ranges, two for each range, are compared afterwards.
    """
    rows = in_order(df, [group, *order], ranges)
    schema = StructType([StructField("row", rows.schema), StructField("before", rows.schema),
                         StructField("kind", IntegerType())])

    def batch_of(row: pa.Table, before: pa.Table | None, kind: int) -> pa.RecordBatch:
        one = _structs(row)
        other = pa.nulls(len(one), one.type) if before is None else _structs(before)
        return pa.RecordBatch.from_arrays([one, other, pa.array(np.full(len(one), kind, np.int32))],
                                          ["row", "before", "kind"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if last is None:
                yield batch_of(table[:1], None, _FIRST)
            else:
                table = pa.concat_tables([last, table])
            repeated = np.logical_and.reduce([_as_before(table, c, True) for c in (group, *order)])
            table = table.filter(pa.array(np.r_[True, ~repeated]))
            paired = pa.array(_as_before(table, group, False))
            yield batch_of(table[1:].filter(paired), table[:-1].filter(paired), _PAIR)
            last = table[-1:]
        if last is not None:
            yield batch_of(last, None, _LAST)

    found = kept_table(rows.mapInArrow(walk, schema).select(
        "kind", F.when(F.col("kind") == _PAIR, compare(F.col("row"), F.col("before"))).alias("result"),
        F.when(F.col("kind") != _PAIR, F.col("row")).alias("end")), "neighbours")
    along = Window.orderBy("end._row", "kind")
    ends = found.where(F.col("kind") != _PAIR).withColumn("before", F.lag("end").over(along)) \
        .where((F.col("kind") == _FIRST) & (F.col(f"end.{group}") == F.col(f"before.{group}"))) \
        .select(compare(F.col("end"), F.col("before")).alias("result"))
    return found.where(F.col("kind") == _PAIR).select("result").unionByName(ends).select("result.*")
