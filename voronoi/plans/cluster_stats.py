"""Reports over the current labels: cluster sizes, spread, ties, drift and quality.

All of them start from the labels of ``labelling.labelled_points`` (every
ingested row against its collection's active codebook). Aggregations use
partial (map-side) aggregation, so a hot collection or cluster is reduced
inside each task before anything is shuffled. Where a report needs one row
per point, the copies of repeated deliveries are dropped after labelling, on
the narrow label columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voronoi.functions.timestamps import utc_date
from voronoi.functions.vectors import squared_distance
from voronoi.operators import assign as A
from voronoi.operators.codebooks import (
    active_centroids, codebook_centroids, select_active_codebooks, validate_codebooks,
    version_one_codebooks,
)
from voronoi.operators.topk import top_n_per_group
from voronoi.plans.labelling import distinct_labels, label_points, labelled_points
from voronoi.sources.tables import Tables

def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per cluster of each active codebook, empty clusters and -1 included.

    The labels are counted once; a full outer join with the (small) list of
    active centroids adds the empty clusters, and the only counted cluster
    outside that list is -1.
    """
    t = Tables(spark, base_dir)
    counts = (labelled_points(spark, base_dir)
              .groupBy("collection_id", "cluster_id").agg(F.count(F.lit(1)).alias("points")))
    active = select_active_codebooks(t.codebooks, t.collections)
    cents = codebook_centroids(t.codebooks, active).select("collection_id", "cluster_id")
    books = active.select("collection_id",
                          F.when(F.col("usable"), F.col("codebook_id")).alias("codebook_id"))
    return (cents.join(counts, ["collection_id", "cluster_id"], "full_outer")
            .join(F.broadcast(books), "collection_id", "left")
            .select("collection_id", "codebook_id", "cluster_id",
                    F.coalesce(F.col("points"), F.lit(0)).alias("points")))


def encoder_cluster_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster mix per collection and encoder model, to spot an encoder that shifts it.

    Every row counts (repeated rows too); a null encoder is its own group.
    ``share`` is the cluster's part of the (collection, encoder) rows, so the
    shares of two encoders of one collection can be set side by side.
    """
    counts = (labelled_points(spark, base_dir)
              .groupBy("collection_id", "encoder", "cluster_id")
              .agg(F.count(F.lit(1)).alias("points")))
    group = Window.partitionBy("collection_id", "encoder")
    return counts.withColumn("share", F.col("points") / F.sum("points").over(group))


def cluster_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means objective per cluster: points, sum of sq_dist and its mean."""
    return (distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0)
            .groupBy("collection_id", "cluster_id")
            .agg(F.count(F.lit(1)).alias("points"), F.sum("sq_dist").alias("inertia"))
            .withColumn("mean_sq_dist", F.col("inertia") / F.col("points")))


def codebook_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each collection's rows that its active codebook cannot label."""
    t = Tables(spark, base_dir)
    counts = (labelled_points(spark, base_dir).groupBy("collection_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(F.when(F.col("cluster_id") == -1, 1).otherwise(0)).alias("unlabelled")))
    out = t.collections.select("collection_id").join(counts, "collection_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    unl = F.coalesce(F.col("unlabelled"), F.lit(0))
    return out.select("collection_id", rows.cast("bigint").alias("rows"),
                      unl.cast("bigint").alias("unlabelled"),
                      F.when(rows > 0, unl / rows).alias("unlabelled_share"))


def collection_cluster_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily label counts per collection and cluster, by UTC event date."""
    daily = (labelled_points(spark, base_dir)
             .withColumn("event_date", utc_date("event_time"))
             .groupBy("collection_id", "event_date", "cluster_id")
             .agg(F.count(F.lit(1)).alias("points")))
    day = Window.partitionBy("collection_id", "event_date")
    return daily.withColumn("share", F.col("points") / F.sum("points").over(day))


def cluster_representatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member closest to its centroid in every cluster (ties to the lower point_id)."""
    best = (distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0)
            .groupBy("collection_id", "cluster_id")
            .agg(F.min(F.struct("sq_dist", "point_id", "item_key")).alias("_b")))
    return best.select("collection_id", "cluster_id", F.col("_b.point_id").alias("point_id"),
                       F.col("_b.item_key").alias("item_key"),
                       F.col("_b.sq_dist").alias("sq_dist"))


def distance_outliers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` members farthest from their centroid in every cluster."""
    members = distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0)
    top = top_n_per_group(members, ["collection_id", "cluster_id"],
                          [F.desc("sq_dist"), F.asc("point_id")], n, salt_col="point_id")
    return top.select("collection_id", "cluster_id", "rank", "point_id", "sq_dist")


def distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members per power-of-ten bucket of sq_dist; -999 holds exact zeros."""
    bucket = F.when(F.col("sq_dist") == 0, F.lit(-999)).otherwise(
        F.floor(F.log10(F.col("sq_dist")))).cast("int")
    return (distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0)
            .groupBy("collection_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("points")))


def approx_distance_quantiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90 and p99 of sq_dist per cluster (rank error 1/accuracy)."""
    q = F.percentile_approx("sq_dist", [0.5, 0.9, 0.99], accuracy)
    return (distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0)
            .groupBy("collection_id", "cluster_id").agg(q.alias("_q"))
            .select("collection_id", "cluster_id", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_items_per_cluster(spark: SparkSession, base_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct item keys per cluster, -1 included."""
    return (labelled_points(spark, base_dir)
            .groupBy("collection_id", "cluster_id")
            .agg(F.approx_count_distinct("item_key", rsd).alias("items")))


def sampled_inertia_estimate(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Horvitz-Thompson estimate of each collection's inertia from a Bernoulli sample.

    Each point is drawn independently with probability ``fraction`` from a hash
    of its id and the seed, so the sample does not depend on partitioning or
    on re-execution after a lost task. A collection without drawn points gets zeros.
    """
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("point_id"), F.lit(seed)), F.lit(scale)) / F.lit(scale)
    t = Tables(spark, base_dir)
    # Draw first: only the sample is labelled.
    drawn = (t.point_vectors.select("point_id", "collection_id", "features")
             .where(u < fraction).dropDuplicates(["point_id"]))
    sample = label_points(drawn, t.codebooks, t.collections).where(F.col("cluster_id") >= 0)
    totals = sample.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("_n"), (F.sum("sq_dist") / F.lit(fraction)).alias("_sum"))
    return (t.collections.select("collection_id").join(totals, "collection_id", "left")
            .select("collection_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("sampled"),
                    F.coalesce("_sum", F.lit(0.0)).alias("inertia_estimate")))


def _profiles(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """Up to ``top`` nearest eligible centroids of every distinct point, and ties.

    The ranking runs on the vectors as they are read; only the short result
    (``dists``, nearest first, and ``tied``) is shuffled to drop repeated rows.
    Repeated rows are identical copies, so ``distinct`` (a hash aggregate)
    keeps one per point.
    """
    t = Tables(spark, base_dir)
    prof = A.nearest_centroids(t.point_vectors.select("point_id", "collection_id", "features"),
                               active_centroids(t.codebooks, t.collections), top)
    return prof.select("point_id", "collection_id", F.col("nearest").alias("dists"),
                       "tied").distinct()


def tied_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose smallest distance is reached by two or more centroids."""
    best = F.col("dists")[0]
    return (_profiles(spark, base_dir, top=1).where(F.col("tied") >= 2)
            .select("point_id", "collection_id", best["k"].alias("cluster_id"),
                    F.col("tied").cast("int").alias("tied"), best["d"].alias("sq_dist")))


def top_k_nearest_centroids(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest eligible centroids of every point, nearest first."""
    prof = _profiles(spark, base_dir, top=k)
    return (prof.select("point_id", F.posexplode("dists").alias("pos", "s"))
            .select("point_id", (F.col("pos") + 1).alias("rank"),
                    F.col("s.k").alias("cluster_id"), F.col("s.d").alias("sq_dist")))


def second_nearest_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap between the nearest and second-nearest eligible centroid distances."""
    prof = _profiles(spark, base_dir, top=2).where(F.size("dists") >= 2)
    first, second = F.col("dists")[0], F.col("dists")[1]
    return prof.select("point_id", first["k"].alias("cluster_id"),
                       second["k"].alias("second_cluster_id"),
                       (second["d"] - first["d"]).alias("margin"))


def simplified_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean simplified silhouette per collection, from centroid distances only.

    a is the distance to the own (nearest) centroid and b to the nearest other
    eligible centroid; points without a second eligible centroid have no b
    and are left out.
    """
    t = Tables(spark, base_dir)
    active = select_active_codebooks(t.codebooks, t.collections).where(
        F.col("usable") & (F.col("k") >= 2)).select("collection_id")
    prof = _profiles(spark, base_dir, top=2).join(F.broadcast(active), "collection_id").where(
        F.size("dists") >= 2)
    a = F.sqrt(F.col("dists")[0]["d"])
    b = F.sqrt(F.col("dists")[1]["d"])
    s = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return (prof.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("points"), F.avg(s).alias("silhouette")))


def centroid_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared distances between all centroid pairs of every usable codebook.

    The codebook table is fixed in size, so the pairs are bounded by K^2 per
    codebook; the join is an equi-join on the codebook id.
    """
    t = Tables(spark, base_dir)
    usable = validate_codebooks(t.codebooks, t.collections).where("usable").select("codebook_id")
    cents = t.codebooks.join(F.broadcast(usable), "codebook_id").select(
        "codebook_id", "cluster_id", "centroid")
    a = cents.select("codebook_id", F.col("cluster_id").alias("cluster_a"),
                     F.col("centroid").alias("ca"))
    b = cents.select("codebook_id", F.col("cluster_id").alias("cluster_b"),
                     F.col("centroid").alias("cb"))
    return (a.join(b, "codebook_id").where(F.col("cluster_a") < F.col("cluster_b"))
            .select("codebook_id", "cluster_a", "cluster_b",
                    squared_distance("ca", "cb").alias("sq_dist")))


def codebook_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each active centroid, the nearest version 1 centroid and how far it moved.

    The active centroids are labelled as points against the version 1
    codebook, so the same eligibility and tie rules apply (NaN never wins).
    """
    t = Tables(spark, base_dir)
    active = select_active_codebooks(t.codebooks, t.collections).where(F.col("version") != 1)
    moved = codebook_centroids(t.codebooks, active).select(
        "collection_id", F.col("cluster_id").alias("active_cluster"),
        F.col("centroid").alias("features"))
    old = codebook_centroids(t.codebooks, version_one_codebooks(t.codebooks, t.collections))
    labelled = A.assign_nearest(moved, old, id_cols=["collection_id", "active_cluster"])
    return labelled.select(
        "collection_id", F.col("active_cluster").alias("cluster_id"),
        F.when(F.col("cluster_id") >= 0, F.col("cluster_id")).alias("old_cluster"),
        F.col("sq_dist").alias("shift"))


def _two_version_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct points of collections whose active codebook is not version 1,
    labelled under both the version 1 and the active codebook."""
    t = Tables(spark, base_dir)
    active = select_active_codebooks(t.codebooks, t.collections)
    v1 = version_one_codebooks(t.codebooks, t.collections)
    moving = (active.join(v1.select("collection_id", F.col("codebook_id").alias("_v1")),
                          "collection_id", "left")
              .where(F.col("codebook_id").isNotNull()
                     & (F.col("_v1").isNull() | (F.col("codebook_id") != F.col("_v1"))))
              .select("collection_id"))
    points = t.point_vectors.join(F.broadcast(moving), "collection_id").select(
        "point_id", "collection_id", "features")
    old = (A.assign_nearest(points, codebook_centroids(t.codebooks, v1), id_cols=["point_id"])
           .withColumnRenamed("cluster_id", "old_cluster").drop("codebook_id", "sq_dist"))
    new = A.assign_nearest(old, codebook_centroids(t.codebooks, active), id_cols=["point_id"])
    return (new.select("point_id", "collection_id", "old_cluster",
                       F.col("cluster_id").alias("new_cluster"))
            .dropDuplicates(["point_id"]))


def label_changes_between_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose cluster under the active codebook differs from version 1."""
    return _two_version_labels(spark, base_dir).where(
        F.col("old_cluster") != F.col("new_cluster"))


def cluster_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per (version 1 cluster, active cluster) pair and collection."""
    return (_two_version_labels(spark, base_dir)
            .groupBy("collection_id", "old_cluster", "new_cluster")
            .agg(F.count(F.lit(1)).alias("points")))
