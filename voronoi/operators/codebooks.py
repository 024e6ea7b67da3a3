"""Codebook checks and selection.

A codebook is a set of centroids sharing one ``codebook_id``. Before any
labelling the codebook is checked; a collection labels with its *active*
codebook (status ``active`` after trimming and lower-casing; the highest
version wins, then the higher ``codebook_id``). An active codebook that fails
a check labels nothing: its rows get -1, which ``codebook_coverage`` surfaces.

The codebook table is small and fixed in size (one row per centroid), so these
aggregations are cheap; they still run as ordinary Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voronoi.functions.vectors import has_null_element

PROBLEM_ORDER = (
    "null_centroid",
    "null_element",
    "wrong_length",
    "duplicate_cluster_id",
    "negative_cluster_id",
)


def validate_codebooks(codebooks: DataFrame, collections: DataFrame) -> DataFrame:
    """One row per codebook: ``codebook_id, collection_id, version, status, k, usable, problem``.

    ``problem`` names the first failed check in ``PROBLEM_ORDER``; NaN or
    infinite coordinates and identical centroids are allowed.
    """
    dims = collections.select("collection_id", "dim")
    c = codebooks.join(F.broadcast(dims), "collection_id", "left")
    checked = c.groupBy("codebook_id").agg(
        F.min("collection_id").alias("collection_id"),
        F.min("version").alias("version"),
        F.min(F.lower(F.trim("status"))).alias("status"),
        F.count(F.lit(1)).cast("int").alias("k"),
        F.max(F.col("centroid").isNull()).alias("null_centroid"),
        F.max(F.coalesce(has_null_element("centroid"), F.lit(False))).alias("null_element"),
        F.max(F.coalesce(F.col("dim").isNull() | (F.size("centroid") != F.col("dim")),
                         F.lit(False))).alias("wrong_length"),
        (F.count(F.lit(1)) > F.countDistinct("cluster_id")).alias("duplicate_cluster_id"),
        (F.min("cluster_id") < 0).alias("negative_cluster_id"),
    )
    problem = F.lit(None).cast("string")
    for name in reversed(PROBLEM_ORDER):
        problem = F.when(F.col(name), F.lit(name)).otherwise(problem)
    return checked.select(
        "codebook_id", "collection_id", "version", "status", "k",
        problem.isNull().alias("usable"), problem.alias("problem"),
    )


def select_active_codebooks(codebooks: DataFrame, collections: DataFrame) -> DataFrame:
    """The codebook each collection labels with: ``collection_id, codebook_id, version, k, usable``.

    One row per collection; the codebook columns are null when the collection
    has no active codebook.
    """
    checked = validate_codebooks(codebooks, collections).where(F.col("status") == "active")
    w = Window.partitionBy("collection_id").orderBy(F.desc("version"), F.desc("codebook_id"))
    best = (checked.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("collection_id", "codebook_id", "version", "k", "usable"))
    return collections.select("collection_id").join(best, "collection_id", "left")


def codebook_centroids(codebooks: DataFrame, chosen: DataFrame) -> DataFrame:
    """Centroid rows of the chosen usable codebooks.

    ``chosen`` has ``collection_id, codebook_id`` and optionally ``usable``;
    returns ``collection_id, codebook_id, cluster_id, centroid``.
    """
    if "usable" in chosen.columns:
        chosen = chosen.where(F.col("usable"))
    keys = chosen.where(F.col("codebook_id").isNotNull()).select("collection_id", "codebook_id")
    return (codebooks.select("codebook_id", "cluster_id", "centroid")
            .join(F.broadcast(keys), "codebook_id")
            .select("collection_id", "codebook_id", "cluster_id", "centroid"))


def active_centroids(codebooks: DataFrame, collections: DataFrame) -> DataFrame:
    """Centroids of every collection's active codebook, when that codebook is usable."""
    return codebook_centroids(codebooks, select_active_codebooks(codebooks, collections))


def version_one_codebooks(codebooks: DataFrame, collections: DataFrame) -> DataFrame:
    """Each collection's version 1 codebook (the higher id if there are two)."""
    checked = validate_codebooks(codebooks, collections).where(F.col("version") == 1)
    w = Window.partitionBy("collection_id").orderBy(F.desc("codebook_id"))
    return (checked.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("collection_id", "codebook_id", "version", "k", "usable"))
