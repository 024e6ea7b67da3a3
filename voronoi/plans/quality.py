"""Data-quality jobs for ingested vectors and codebooks.

Vectors are checked against their collection's dimension (the collections
table is fixed in size and broadcast). The checks, first failure named:
``null_vector``, ``wrong_length``, ``null_element``, ``not_finite``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.timestamps import utc_date
from voronoi.functions.vectors import squared_distance, vector_problem
from voronoi.operators import codebooks as CB
from voronoi.operators.neighbours import compare_neighbours
from voronoi.sources.storage import fresh_dir
from voronoi.sources.tables import Tables


def with_problem(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Add ``dim`` and ``reason`` (null for a clean vector) to point rows."""
    dims = F.broadcast(collections.select("collection_id", "dim"))
    return (points.join(dims, "collection_id", "left")
            .withColumn("reason", vector_problem("features", "dim")))


def vector_length(col: str = "features"):
    return F.when(F.col(col).isNotNull(), F.size(col)).cast("int")


def validate_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ingested row whose vector cannot be labelled, with the first failing check."""
    t = Tables(spark, base_dir)
    return (with_problem(t.point_vectors, t.collections).where(F.col("reason").isNotNull())
            .select("point_id", "collection_id", "item_key", vector_length().alias("length"),
                    "reason"))


def split_clean_and_quarantine(points: DataFrame, collections: DataFrame, path: str) -> DataFrame:
    """Write valid rows to ``path/side=clean`` and invalid rows, with a reason, to
    ``path/side=quarantine`` in a single pass over the input; returns the written table."""
    checked = with_problem(points, collections).withColumn(
        "side", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")).drop("dim")
    checked.write.mode("errorifexists").partitionBy("side").parquet(path)
    return points.sparkSession.read.parquet(path)


def quarantine_invalid_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split vectors into clean and quarantine tables and count both sides per collection."""
    t = Tables(spark, base_dir)
    written = split_clean_and_quarantine(t.point_vectors, t.collections,
                                         fresh_dir(spark, "quarantine"))
    counts = written.groupBy("collection_id").agg(
        F.sum(F.when(F.col("side") == "clean", 1).otherwise(0)).alias("valid_rows"),
        F.sum(F.when(F.col("side") == "quarantine", 1).otherwise(0)).alias("quarantined_rows"))
    out = t.collections.select("collection_id").join(counts, "collection_id", "left")
    return out.select("collection_id",
                      F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
                      F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias(
                          "quarantined_rows"))


def invalid_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of unusable vectors per collection, by UTC ingestion date."""
    t = Tables(spark, base_dir)
    return (with_problem(t.point_vectors, t.collections)
            .groupBy("collection_id", utc_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint")
                 .alias("invalid_rows"))
            .withColumn("invalid_share", F.col("invalid_rows") / F.col("rows")))


def dimension_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vector lengths per collection against the expected dimension, per distinct point."""
    t = Tables(spark, base_dir)
    lengths = (t.point_vectors.select("point_id", "collection_id", vector_length().alias("length"))
               .dropDuplicates(["point_id"])
               .groupBy("collection_id", "length").agg(F.count(F.lit(1)).alias("points")))
    dims = F.broadcast(t.collections.select("collection_id", F.col("dim").alias("expected")))
    return (lengths.join(dims, "collection_id", "left")
            .withColumn("matches", F.coalesce(F.col("length") == F.col("expected"), F.lit(False))))


def late_arrivals(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Points ingested more than an hour after their event time, or stamped before it."""
    t = Tables(spark, base_dir)
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    lateness = (micros / F.lit(1_000_000)).cast("bigint")  # truncates toward zero
    return (t.point_vectors.select("point_id", "collection_id", lateness.alias("lateness_seconds"))
            .where((F.col("lateness_seconds") > late_after_seconds)
                   | (F.col("lateness_seconds") < 0))
            .dropDuplicates(["point_id"])  # repeated deliveries are identical copies
            .withColumn("kind", F.when(F.col("lateness_seconds") > 0, "late").otherwise("early")))


def dedupe_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ingestion: repeated deliveries of a point_id are identical copies."""
    return Tables(spark, base_dir).point_vectors.dropDuplicates(["point_id"])


def wide_points_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per exported point of the column-layout table."""
    return Tables(spark, base_dir).wide_points.dropDuplicates(["point_id"])


def latest_point_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently ingested version of every item, with its version count."""
    t = Tables(spark, base_dir)
    latest = t.point_vectors.groupBy("item_key").agg(
        F.max(F.struct("ingested_at", "point_id", "collection_id", "features")).alias("_l"),
        F.countDistinct("point_id").alias("versions"))
    return latest.select("item_key", F.col("_l.point_id").alias("point_id"),
                         F.col("_l.collection_id").alias("collection_id"),
                         F.col("_l.features").alias("features"),
                         F.col("_l.ingested_at").alias("ingested_at"), "versions")


def squared_distance_to_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each re-ingested item moved: distance to its previous version's vector.

    All rows are put in (item_key, ingested_at, point_id) order by range partitions, so an
    item with a huge number of versions is spread over many tasks, and each is compared with
    the row before it. Vectors are shuffled once; repeated deliveries count once.
    """
    points = Tables(spark, base_dir).point_vectors.select(
        "item_key", "ingested_at", "point_id", "features")
    return compare_neighbours(points, "item_key", ["ingested_at", "point_id"], lambda row, before: F.struct(
        row["point_id"].alias("point_id"), before["point_id"].alias("prev_point_id"),
        squared_distance(row["features"], before["features"]).alias("sq_dist")))


def validate_codebooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every codebook with its size, whether it can be used, and the first problem."""
    t = Tables(spark, base_dir)
    return CB.validate_codebooks(t.codebooks, t.collections)


def select_active_codebooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The codebook each collection labels with (nulls when it has none)."""
    t = Tables(spark, base_dir)
    return CB.select_active_codebooks(t.codebooks, t.collections).select(
        "collection_id", "codebook_id", "version", "k")
