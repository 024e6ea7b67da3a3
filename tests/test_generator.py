"""The seeded uniform generator: known values, engine independence, and labels."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from voronoi.operators import assign as A
from voronoi.sources.generator import UNIT, uniform_vectors


def test_known_first_values(spark):
    points = uniform_vectors(spark, 1, 8, seed=42, tag="points").first()["features"]
    cents = uniform_vectors(spark, 1, 8, seed=42, tag="centroids").first()["features"]
    assert [round(v * UNIT) for v in points[:3]] == [2626215, 14851397, 14091207]
    assert [round(v * UNIT) for v in cents[:3]] == [1827653, 6243399, 4697264]


def test_same_values_in_duckdb_and_any_partitioning(spark):
    got = {r["point_id"]: list(r["features"]) for r in
           uniform_vectors(spark, 50, 4, seed=7, tag="t", partitions=3).collect()}
    again = {r["point_id"]: list(r["features"]) for r in
             uniform_vectors(spark, 50, 4, seed=7, tag="t", partitions=11).collect()}
    assert got == again
    want = duckdb.sql("""
        SELECT i, list(('0x' || substr(md5('7:t:' || i || ':' || d), 1, 6))::BIGINT
                       / 16777216.0 ORDER BY d)
        FROM range(50) a(i), range(4) b(d) GROUP BY i""").fetchall()
    assert {i: [float(v) for v in vs] for i, vs in want} == got


def test_cluster_sizes_of_generated_workload(spark):
    points = uniform_vectors(spark, 10_000, 8, seed=42, tag="points").withColumn(
        "collection_id", F.lit("g"))
    cents = uniform_vectors(spark, 10, 8, seed=42, tag="centroids", id_col="cluster_id",
                            features="centroid").select(
        F.lit("g").alias("collection_id"), F.lit(1).cast("bigint").alias("codebook_id"),
        F.col("cluster_id").cast("int"), "centroid")
    want = [701, 830, 935, 1557, 827, 1074, 1845, 235, 620, 1376]
    for precision in ("float64", "float32"):
        sizes = dict(A.assign_nearest(points, cents, precision=precision)
                     .groupBy("cluster_id").count().collect())
        assert [sizes.get(k, 0) for k in range(10)] == want, precision
