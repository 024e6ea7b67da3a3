"""Row and column layouts of vectors, balanced chunks and chunked labelling.

Row layout keeps one ``ARRAY<FLOAT>`` per point; column layout keeps one FLOAT
column per dimension (the export format of ``wide_points``). Chunked labelling
cuts each collection into contiguous chunks, stores each chunk transposed (one
value list per dimension, in bounded blocks) and labels it from that form; the
labels equal the plain batch job, because chunks share only the codebook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.vectors import as_vector, usable_vector, vector_columns
from voronoi.operators import assign as A
from voronoi.operators import chunks as CH
from voronoi.operators.codebooks import active_centroids
from voronoi.sources.sinks import route_by_position
from voronoi.sources.storage import fresh_dir
from voronoi.sources.tables import Tables

WIDE_DIM = 8
COLUMN_NAMES = [f"f{d}" for d in range(WIDE_DIM)]


def as_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-layout export rows as vectors ``[f0 .. f7]``; nulls stay null elements."""
    wide = Tables(spark, base_dir).wide_points
    return wide.select("point_id", "collection_id", as_vector(*COLUMN_NAMES).alias("features"))


def vectors_to_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """8-dimensional collections' vectors as one FLOAT column per dimension."""
    t = Tables(spark, base_dir)
    eight = F.broadcast(t.collections.where(F.col("dim") == WIDE_DIM).select("collection_id"))
    points = t.point_vectors.join(eight, "collection_id")
    length = F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    return points.select("point_id", length.alias("length"),
                         *vector_columns("features", WIDE_DIM))


def assign_nearest_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label column-layout rows with the nearest centroid of their active codebook."""
    t = Tables(spark, base_dir)
    labelled = A.assign_nearest_columns(t.wide_points, COLUMN_NAMES,
                                        active_centroids(t.codebooks, t.collections),
                                        id_cols=["point_id"])
    return labelled.select("point_id", "collection_id", "cluster_id", "sq_dist")


def balanced_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each collection cut into its ``chunk_count`` contiguous chunks in point_id order."""
    t = Tables(spark, base_dir)
    counts = F.broadcast(t.collections.select("collection_id", "chunk_count"))
    points = t.point_vectors.select("point_id", "collection_id").join(counts, "collection_id")
    return (CH.balanced_chunks(points, ["collection_id"], "point_id", "chunk_count")
            .select("point_id", "collection_id", "chunk_id", "chunk_pos"))


HOT_COLLECTION = "catalog-main"


def _hot_rows(t: Tables, collection_id: str) -> DataFrame:
    return (t.point_vectors.where((F.col("collection_id") == collection_id)
                                  & (F.size("features") == WIDE_DIM))
            .select("point_id", "collection_id", "features").dropDuplicates(["point_id"]))


# Chunks the hot collection's transposed layout is cut into.
HOT_CHUNKS = 4


def transposed_hot_chunks(spark: SparkSession, base_dir: str,
                          collection_id: str = HOT_COLLECTION, chunks: int = HOT_CHUNKS):
    """The collection's distinct 8-element vectors cut into ``chunks`` contiguous
    chunks in point_id order and transposed into column blocks."""
    t = Tables(spark, base_dir)
    rows = CH.balanced_chunks(_hot_rows(t, collection_id), ["collection_id"], "point_id", chunks)
    return CH.transpose_blocks(rows, ["collection_id"])


def transpose_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot collection's chunks in column layout, one row per transposed cell."""
    values = transposed_hot_chunks(spark, base_dir)
    return (CH.exploded_transpose(values, ["collection_id"])
            .select("chunk_id", "dim", F.col("chunk_pos").cast("int").alias("chunk_pos"),
                    "value"))


def untranspose_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-layout vectors rebuilt from the transposed chunks (a round trip)."""
    values = transposed_hot_chunks(spark, base_dir)
    return CH.untranspose_blocks(values, ["collection_id"]).select("point_id", "features")


def chunked_labels(t: Tables) -> DataFrame:
    """Labels computed from contiguous chunks stored in column layout.

    Every row travels through the transpose, so block positions stay
    contiguous. A vector that cannot be laid out in D columns (null, ragged or
    holding a null element) is laid out as D nulls, which labels as -1 just as
    the original does.
    """
    cols = t.collections.select("collection_id", "dim", "chunk_count")
    points = t.point_vectors.select("point_id", "collection_id", "features").join(
        F.broadcast(cols), "collection_id", "left")
    chunked = CH.balanced_chunks(points, ["collection_id"], "point_id",
                                 F.coalesce(F.col("chunk_count"), F.lit(1)))
    blank = F.array_repeat(F.lit(None).cast("float"), F.coalesce(F.col("dim"), F.lit(0)))
    laid_out = chunked.withColumn(
        "features", F.when(usable_vector("features", "dim"), F.col("features")).otherwise(blank))
    blocks = A.assign_blocks(CH.column_blocks(laid_out, ["collection_id"]),
                             active_centroids(t.codebooks, t.collections))
    return (blocks.select("collection_id", "chunk_id", "first_pos",
                          F.posexplode(F.arrays_zip("ids", "labels")).alias("i", "row"))
            .select(F.col("row.ids").alias("point_id"), "collection_id", "chunk_id",
                    (F.col("first_pos") + F.col("i")).alias("chunk_pos"),
                    F.col("row.labels.cluster_id").alias("cluster_id"),
                    F.col("row.labels.sq_dist").alias("sq_dist")))


def label_points_chunked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label vectors chunk by chunk from column layout and store all chunks in one table."""
    path = fresh_dir(spark, "chunked_labels")
    labels = route_by_position(chunked_labels(Tables(spark, base_dir)),
                               ["collection_id", "chunk_id"], "chunk_pos")
    labels.write.mode("errorifexists").partitionBy("collection_id", "chunk_id").parquet(path)
    return spark.read.parquet(path).select(
        "point_id", "collection_id", F.col("chunk_id").cast("int").alias("chunk_id"),
        "chunk_pos", "cluster_id", "sq_dist")
