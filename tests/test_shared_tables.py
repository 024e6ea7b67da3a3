"""The labelling operator on two shared tables, with known cluster sizes.

``embeddings``: 64-dimensional unit vectors labelled against the rows with
``vec_id < 10``. ``lineitem``: (quantity, discount x 100, tax x 100) against
four fixed centroids, where about one row in twenty ties exactly.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voronoi.operators import assign as A

STRATEGIES = ["unrolled", "arrow", "join", "array"]


def _sizes(df, k):
    got = dict(df.groupBy("cluster_id").count().collect())
    return [got.get(i, 0) for i in range(k)]


@pytest.mark.parametrize("strategy", ["arrow", "join", "array"])
def test_embeddings(spark, small_dir, strategy):
    emb = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    points = emb.select(F.col("vec_id").alias("point_id"), F.lit("e").alias("collection_id"),
                        F.col("embedding").cast("array<float>").alias("features"))
    cents = emb.where("vec_id < 10").select(
        F.lit("e").alias("collection_id"), F.lit(1).cast("bigint").alias("codebook_id"),
        F.col("vec_id").cast("int").alias("cluster_id"),
        F.col("embedding").cast("array<float>").alias("centroid"))
    out = A.assign_nearest(points, cents, strategy=strategy, id_cols=["point_id"])
    assert _sizes(out, 10) == [55, 43, 51, 58, 52, 50, 44, 46, 49, 52]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_lineitem_ties(spark, small_dir, strategy):
    li = spark.read.parquet(f"{small_dir}/lineitem.parquet")
    # lineitem has no unique row key, so one is made for the join strategy.
    points = li.select(F.monotonically_increasing_id().alias("point_id"),
                       F.lit("l").alias("collection_id"),
                       F.array(F.col("l_quantity").cast("float"),
                               (F.col("l_discount") * 100).cast("float"),
                               (F.col("l_tax") * 100).cast("float")).alias("features"))
    cents = spark.createDataFrame(
        [("l", 1, k, [float(v) for v in c])
         for k, c in enumerate([[10, 2, 2], [10, 8, 6], [40, 2, 6], [40, 8, 2]])],
        "collection_id string, codebook_id bigint, cluster_id int, centroid array<float>")
    out = A.assign_nearest(points, cents, strategy=strategy, id_cols=["point_id"])
    assert _sizes(out, 4) == [1522, 1441, 1548, 1489]
