"""Two-level labelling against very large codebooks.

The centroids of a large codebook are grouped by k-means on the centroids
themselves (about sqrt(K) groups). A point is first labelled with its nearest
group centre and then with the nearest centroid inside that group only, so
each point meets a few times sqrt(K) centroids instead of K. Centroids near a
group border belong to several groups and each point probes its two nearest
groups, which keeps most labels exact; the result is still approximate, never
closer than the exact nearest centroid.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.nearest import arrow_profile_udf
from voronoi.operators import kmeans as KM
from voronoi.operators.assign import PROFILE_TYPE, assign_with_books, collect_codebooks
from voronoi.operators.codebooks import codebook_centroids, validate_codebooks
from voronoi.sources.tables import Tables

# Smaller codebooks are one group, so their labels are exact.
LARGE_K = 256


def _vector_table(key: str, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """``key, cid, features`` with one row per vector."""
    ends = np.arange(len(ids) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.table({"key": pa.array([key] * len(ids), pa.string()),
                     "cid": pa.array(ids.astype(np.int32)),
                     "features": pa.ListArray.from_arrays(
                         pa.array(ends), pa.array(vectors.astype(np.float32).ravel()))})


def coarse_books(books: dict, groups: int | None = None, rounds: int = 10, spill: int = 4):
    """Group centres per key, and the member centroids of every (key, group).

    The grouping runs k-means over the centroids on Spark. A centroid joins
    the ``spill`` groups whose centres are nearest to it, not just the
    nearest one, so a point near a group border still meets its nearest
    centroid; every group also holds the centroid nearest to its centre. Spark
    works out the membership too: it takes K times sqrt(K) distances, and only
    the members' ids come back to the driver.
    """
    from pyspark.sql import SparkSession as _S
    spark = _S.getActiveSession()
    tables = []
    starts = {}
    for key, (book_id, ids, cents) in books.items():
        g = groups or (math.isqrt(len(ids)) if len(ids) >= LARGE_K else 1)
        order = np.argsort(ids)
        starts[key] = (book_id, np.arange(g, dtype=np.int32),
                       cents[order[np.linspace(0, len(ids) - 1, g).astype(int)]])
        tables.append(_vector_table(key, ids, cents))
    if not tables:
        return {}, {}
    cdf = spark.createDataFrame(pa.concat_tables(tables))
    centres, _, _, _ = KM.lloyd(cdf, starts, rounds, key="key")
    gdf = spark.createDataFrame(pa.concat_tables(
        [_vector_table(key, centres[key][1], centres[key][2]) for key in books]))

    def nearest(vectors: DataFrame, among: dict, top: int) -> DataFrame:
        profile = arrow_profile_udf(spark.sparkContext.broadcast(among), top, "float64",
                                    PROFILE_TYPE, float("inf"))
        return vectors.select("key", "cid", F.explode(
            profile("key", "features")["nearest"]["k"]).alias("near"))

    members = nearest(cdf, centres, spill).select("key", F.col("near").alias("grp"), "cid") \
        .union(nearest(gdf, books, 1).select("key", F.col("cid").alias("grp"), "near")) \
        .groupBy("key", "grp").agg(F.sort_array(F.collect_set("cid")).alias("cids")).toArrow()
    fine = {}
    for key, grp, cids in zip(members.column("key").to_pylist(), members.column("grp").to_pylist(),
                              members.column("cids"), strict=True):
        book_id, ids, cents = books[key]
        idx = np.searchsorted(ids, cids.values.to_numpy())
        fine[f"{key}#{grp}"] = (book_id, ids[idx].astype(np.int32), cents[idx])
    return centres, fine


def assign_coarse(points: DataFrame, books: dict, *, key: str = "collection_id",
                  features: str = "features", probes: int = 2) -> DataFrame:
    """Approximate nearest-centroid labels through coarse centroid groups.

    Each point is labelled within each of its ``probes`` nearest groups and
    keeps the best result (smallest distance, then lower cluster id). Adds
    ``codebook_id``, ``coarse_group`` (the group that gave the label),
    ``cluster_id`` and ``sq_dist``.
    """
    spark = points.sparkSession
    centres, fine = coarse_books(books)
    nearest_groups = arrow_profile_udf(spark.sparkContext.broadcast(centres), probes, "float64",
                                       PROFILE_TYPE)
    tmp = points.withColumn("_groups", nearest_groups(F.col(key), F.col(features))["nearest"])
    far = F.lit(float("inf"))
    for r in range(probes):
        group = F.get(F.col("_groups"), r)["k"]
        probe_key = F.when(group.isNotNull(), F.concat_ws("#", F.col(key), group.cast("string")))
        tmp = (assign_with_books(tmp.withColumn("_gkey", probe_key), fine, key="_gkey",
                                 features=features)
               .withColumn(f"_p{r}", F.struct(F.coalesce(F.col("sq_dist"), far).alias("d"),
                                              F.col("cluster_id").alias("k"),
                                              group.alias("g")))
               .drop("_gkey", "codebook_id", "cluster_id", "sq_dist"))
    best = F.least(*[F.col(f"_p{r}") for r in range(probes)]) if probes > 1 else F.col("_p0")
    ids = spark.createDataFrame([(k, int(b[0])) for k, b in books.items()],
                                f"{key} string, codebook_id bigint")
    found = F.col("_best.k") >= 0
    return (tmp.withColumn("_best", best)
            .join(F.broadcast(ids), key, "left")
            .withColumn("coarse_group", F.when(found, F.col("_best.g")))
            .withColumn("cluster_id", F.col("_best.k"))
            .withColumn("sq_dist", F.when(found, F.col("_best.d")))
            .drop("_groups", "_best", *[f"_p{r}" for r in range(probes)]))


def approx_nearest_centroid_coarse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points labelled through coarse groups against their collection's largest usable codebook."""
    t = Tables(spark, base_dir)
    big = validate_codebooks(t.codebooks, t.collections).where("usable")
    from pyspark.sql import Window
    w = Window.partitionBy("collection_id").orderBy(F.desc("k"), F.desc("codebook_id"))
    chosen = big.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    books = collect_codebooks(codebook_centroids(t.codebooks, chosen))
    points = t.point_vectors.where(F.col("collection_id").isin(list(books))).select(
        "point_id", "collection_id", "features")
    return assign_coarse(points, books).select("point_id", "collection_id", "codebook_id",
                                               "coarse_group", "cluster_id", "sq_dist")
