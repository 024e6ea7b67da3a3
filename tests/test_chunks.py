"""Balanced contiguous chunks and the row/column transpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voronoi.operators.chunks import dense_positions
from voronoi.operators import chunks as CH
from voronoi.operators.neighbours import compare_neighbours


def _expected_chunks(n: int, c: int) -> list[tuple[int, int]]:
    b, r = divmod(n, c)
    out = []
    for chunk in range(c):
        size = b + (1 if chunk < r else 0)
        out.extend((chunk, pos) for pos in range(size))
    return out


@pytest.mark.parametrize("n,c", [(0, 4), (3, 4), (8, 4), (10, 4), (10, 7), (97, 7), (1000, 3)])
def test_chunk_sizes(spark, n, c):
    df = spark.range(n).select((F.col("id") * 3 + 5).alias("key"), F.lit("g").alias("grp"))
    got = (CH.balanced_chunks(df, ["grp"], "key", c, ranges=5)
           .orderBy("key").select("chunk_id", "chunk_pos").collect())
    assert [(r[0], r[1]) for r in got] == _expected_chunks(n, c)


def test_chunks_per_group_with_repeats_and_skew(spark):
    # One group holds most rows; repeated keys must take adjacent positions.
    rows = [("hot", k) for k in range(500)] + [("hot", 7), ("hot", 7)] + \
        [("cold", k) for k in range(13)]
    df = spark.createDataFrame(rows, "grp string, key bigint").repartition(6)
    out = CH.balanced_chunks(df, ["grp"], "key", 4, ranges=16).collect()
    for grp, n in (("hot", 502), ("cold", 13)):
        mine = sorted(((r["key"], r["chunk_id"], r["chunk_pos"]) for r in out if r["grp"] == grp))
        assert [(c, p) for _, c, p in mine] == _expected_chunks(n, 4)


def test_transpose_example(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0]), (2, [5.0, 6.0])],
                               "point_id bigint, features array<float>") \
        .withColumn("grp", F.lit("g"))
    chunked = CH.balanced_chunks(df, ["grp"], "point_id", 2)
    values = CH.transpose_blocks(chunked, ["grp"])
    cells = CH.exploded_transpose(values, ["grp"])
    got = sorted((r["chunk_id"], r["dim"], r["chunk_pos"], r["value"]) for r in cells.collect())
    assert got == [(0, 0, 0, 1.0), (0, 0, 1, 3.0), (0, 1, 0, 2.0), (0, 1, 1, 4.0),
                   (1, 0, 0, 5.0), (1, 1, 0, 6.0)]
    lists = sorted((r["chunk_id"], r["dim"], list(r["values"])) for r in values.collect())
    assert lists == [(0, 0, [1.0, 3.0]), (0, 1, [2.0, 4.0]), (1, 0, [5.0]), (1, 1, [6.0])]


def test_round_trip_with_nulls_and_nan(spark):
    nan = float("nan")
    rows = [(i, [float(i), None if i % 5 == 0 else -float(i), nan if i % 7 == 0 else 0.5])
            for i in range(40)]
    df = spark.createDataFrame(rows, "point_id bigint, features array<float>") \
        .withColumn("grp", F.lit("g"))
    chunked = CH.balanced_chunks(df, ["grp"], "point_id", 3)
    values = CH.transpose_blocks(chunked, ["grp"], block=4)
    back = CH.untranspose_blocks(values, ["grp"]).select("point_id", "features")

    def canon(v):
        return tuple("nan" if x is not None and x != x else x for x in v)
    assert sorted((r[0], canon(r[1])) for r in back.collect()) == \
        sorted((i, canon(v)) for i, v in rows)


def test_positions_for_many_groups_and_one_hot_group(spark):
    # A hot item with many versions beside many small items; ties on the order
    # column are broken by the second key.
    rows = [("hot", t // 3, t) for t in range(600)] + \
        [(f"item-{i}", (i * 7) % 50, i) for i in range(300)] + \
        [(f"item-{i}", 1000 + i, 10_000 + i) for i in range(0, 300, 4)]
    df = spark.createDataFrame(rows, "item string, t bigint, id bigint").repartition(7)
    out = CH.dense_positions(df, ["item"], "t", tiebreak=["id"], ranges=16).collect()
    by_item: dict = {}
    for item, t, i in rows:
        by_item.setdefault(item, []).append((t, i))
    want = {}
    for item, vs in by_item.items():
        for pos, (t, i) in enumerate(sorted(vs)):
            want[(item, i)] = (pos, len(vs))
    got = {(r["item"], r["id"]): (r["pos"], r["group_rows"]) for r in out}
    assert got == want


def test_position_plan_does_not_grow_with_ranges(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS g")
    plans = []
    for ranges in (8, 2000):
        got = dense_positions(df, ["g"], "id", ranges=ranges)
        plans.append(len(got._jdf.queryExecution().optimizedPlan().toString()))
        assert got.where("pos <> id div 3").count() == 0
    assert plans[1] < 1.2 * plans[0]


def test_blocks_are_right_in_any_order_of_rows(spark):
    rows = [(g, i, [float(i), -float(i)]) for g in "ab" for i in range(50)]
    df = spark.createDataFrame(rows, "grp string, point_id bigint, features array<float>")
    chunked = CH.balanced_chunks(df, ["grp"], "point_id", 3, ranges=4).repartition(5)
    cells = CH.exploded_transpose(CH.transpose_blocks(chunked, ["grp"], block=8), ["grp"])
    want = {(g, c, d, p, (1 - 2 * d) * float(i)) for g in "ab"
            for i, (c, p) in enumerate(_expected_chunks(50, 3)) for d in (0, 1)}
    got = [tuple(r) for r in cells.select("grp", "chunk_id", "dim", "chunk_pos", "value").collect()]
    assert set(got) == want and len(got) == len(want)


def test_a_null_group_is_numbered_too(spark):
    df = spark.createDataFrame([(None, 3), ("a", 1), (None, 2)], "grp string, key bigint")
    got = dense_positions(df, ["grp"], "key").collect()
    assert {(r["grp"], r["key"], r["pos"], r["group_rows"]) for r in got} == \
        {(None, 2, 0, 2), (None, 3, 1, 2), ("a", 1, 0, 1)}


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_neighbours_across_range_ends(spark, ranges):
    # A hot group over many ranges, repeated rows, null times and rows without a group.
    rows = [("hot", t // 2, t) for t in range(200)] + [("hot", 5, 10)] * 3 + \
        [("one", 4, 900), ("two", None, 901), ("two", None, 901), ("two", 1, 902)] + \
        [(None, 1, 903), (None, 2, 904)]
    df = spark.createDataFrame(rows, "item string, t bigint, id bigint").repartition(6)
    got = compare_neighbours(df, "item", ["t", "id"], lambda row, before: F.struct(
        row["id"].alias("id"), before["id"].alias("before")), ranges=ranges)
    assert sorted(map(tuple, got.collect())) == [(i, i - 1) for i in range(1, 200)] + [(902, 901)]


def test_neighbours_of_an_empty_table(spark):
    df = spark.createDataFrame([], "item string, t bigint")
    assert compare_neighbours(df, "item", ["t"], lambda a, b: F.struct(a["t"])).count() == 0
