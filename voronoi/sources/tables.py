"""Explicit schemas and readers for the vector-store tables.

Every table is read with a declared schema, so a job never pays for schema
inference and a drifting file fails loudly instead of silently changing types.
Paths always come from the caller: ``base_dir`` is the folder that holds one
``<table>.parquet`` file or directory per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VECTOR = T.ArrayType(T.FloatType(), containsNull=True)

SCHEMAS: dict[str, T.StructType] = {
    "collections": T.StructType([
        T.StructField("collection_id", T.StringType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("owner", T.StringType()),
        T.StructField("chunk_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "codebooks": T.StructType([
        T.StructField("codebook_id", T.LongType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centroid", VECTOR),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "point_vectors": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("features", VECTOR),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("encoder", T.StringType()),
    ]),
    "wide_points": T.StructType(
        [T.StructField("point_id", T.LongType()), T.StructField("collection_id", T.StringType())]
        + [T.StructField(f"f{d}", T.FloatType()) for d in range(8)]
        + [T.StructField("captured_at", T.TimestampType()),
           T.StructField("export_file", T.StringType())]
    ),
    "vector_feed": T.StructType([
        T.StructField("feed_seq", T.LongType()),
        T.StructField("item_key", T.StringType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("features", VECTOR),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "point_classes": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("class_label", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    "label_store": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("codebook_id", T.LongType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the store with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
