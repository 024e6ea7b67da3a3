"""How well each codebook of a collection fits the same points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.nearest import codebook_score_batches
from voronoi.operators.assign import collect_codebooks
from voronoi.operators.codebooks import codebook_centroids, select_active_codebooks, validate_codebooks
from voronoi.sources.tables import Tables


def cluster_scores(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``codebook_id, cluster_id, n, total``: every codebook's clusters over its collection's points.

    The points are read once: each task labels its vectors with all codebooks of their
    collection and passes on only counts and sums. Points without a cluster are counted under -1.
    """
    collection = {r.codebook_id: r.collection_id
                  for r in centroids.select("codebook_id", "collection_id").distinct().collect()}
    by_collection: dict[str, list] = {}
    for book_id, book in collect_codebooks(centroids.withColumn("book", F.col("codebook_id")),
                                           key="book").items():
        by_collection.setdefault(collection[book_id], []).append(book)
    shared = points.sparkSession.sparkContext.broadcast(by_collection)

    def score(batches):
        return codebook_score_batches(batches, shared.value, "collection_id", "features")

    return points.select("collection_id", "features").mapInArrow(
        score, "codebook_id long, cluster_id int, n long, total double") \
        .groupBy("codebook_id", "cluster_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def compare_codebooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable codebook: labelled points, empty clusters, and closeness beside the active one."""
    t = Tables(spark, base_dir)
    usable = validate_codebooks(t.codebooks, t.collections).where("usable") \
        .select("codebook_id", "collection_id", "version", "k")
    points = t.point_vectors.select("point_id", "collection_id", "features").dropDuplicates(["point_id"])
    has_cluster = F.col("cluster_id") >= 0
    scores = cluster_scores(points, codebook_centroids(t.codebooks, usable)).groupBy("codebook_id").agg(
        F.sum(F.when(has_cluster, F.col("n"))).alias("labelled"),
        F.sum(F.when(~has_cluster, F.col("n"))).alias("unlabelled"),
        F.count_if(has_cluster & (F.col("n") > 0)).alias("used"),
        F.sum(F.when(has_cluster, F.col("total"))).alias("total"))
    zero = F.lit(0).cast("bigint")
    rows = usable.join(scores, "codebook_id", "left").select(
        "codebook_id", "collection_id", "version", "k", F.coalesce("labelled", zero).alias("labelled"),
        F.coalesce("unlabelled", zero).alias("unlabelled"),
        (F.col("k") - F.coalesce("used", zero)).cast("int").alias("empty_clusters"),
        F.when(F.col("labelled") > 0, F.col("total") / F.col("labelled")).alias("mean_sq_dist"))
    active = select_active_codebooks(t.codebooks, t.collections).where("usable") \
        .select("codebook_id").join(rows, "codebook_id") \
        .select("collection_id", F.nullif("mean_sq_dist", F.lit(0.0)).alias("active_mean"))
    return rows.join(active, "collection_id", "left").withColumn(
        "ratio_to_active", F.col("mean_sq_dist") / F.col("active_mean")).select(
        *rows.columns, "ratio_to_active")
