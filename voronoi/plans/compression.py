"""Storing vectors in a fraction of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.vectors import FLT_MAX, usable_vector
from voronoi.operators.compression import encode_vectors, learn_entries
from voronoi.sources.storage import kept_table
from voronoi.sources.tables import Tables


def measurable_points(points: DataFrame, collections: DataFrame) -> DataFrame:
    """``point_id, collection_id, features`` of distinct points whose squared length is a float."""
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    dims = F.broadcast(collections.select("collection_id", "dim"))
    return (points.join(dims, "collection_id").where(usable_vector("features", "dim"))
            .where(length < FLT_MAX).select("point_id", "collection_id", "features")
            .dropDuplicates(["point_id"]))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector as one code per four dimensions, what it decodes to, and the error.

    The learned entries are written to the folder ``vector-entries-...`` beside the job's other
    tables; ``decode_vectors`` turns stored codes back into vectors with them.
    """
    t = Tables(spark, base_dir)
    points = kept_table(measurable_points(t.point_vectors, t.collections), "measurable-points")
    entries = kept_table(learn_entries(points), "vector-entries")
    return encode_vectors(points, entries)
