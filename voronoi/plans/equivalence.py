"""Cross-check of the labelling paths: they must agree label for label.

Labels of every 8-element vector are computed five ways: the row-layout batch
job, explicit point-centroid pairs with an arg-min, contiguous chunks in
column layout, the streaming job, and the column-layout (one column per
dimension) form. The report lists the points where any two differ; a correct
build returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.functions.vectors import vector_columns
from voronoi.operators import assign as A
from voronoi.operators.codebooks import active_centroids
from voronoi.plans.layout import COLUMN_NAMES, WIDE_DIM, chunked_labels
from voronoi.plans.labelling import labelled_points
from voronoi.sources.storage import fresh_dir
from voronoi.sources.tables import Tables, table_path
from voronoi.streaming.jobs import run_assign_stream


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.select("point_id", F.col("cluster_id").alias(name)).dropDuplicates(["point_id"])


def disagreements(ids: DataFrame, labels: list[DataFrame]) -> DataFrame:
    """The points that any two of the label tables (``point_id`` and one label column) differ on.

    A point that a table lacks has a null label there, which differs from any other.
    """
    every = ids
    for part in labels:
        every = every.join(part, "point_id", "left")
    first, *others = every.columns[1:]
    differ = F.lit(False)
    for other in others:
        differ = differ | ~F.col(first).eqNullSafe(F.col(other))
    return every.where(differ)


def layout_equivalence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose label differs between the five labelling paths."""
    t = Tables(spark, base_dir)
    cents = active_centroids(t.codebooks, t.collections)
    eight = t.point_vectors.where(F.size("features") == WIDE_DIM).select(
        "point_id", "collection_id", "features")
    ids = eight.select("point_id").distinct()

    row = _one(labelled_points(spark, base_dir), "row_label")
    join = _one(A.assign_nearest(eight.dropDuplicates(["point_id"]), cents, strategy="join",
                                 id_cols=["point_id"]), "join_label")
    chunk = _one(chunked_labels(t), "chunk_label")
    root = fresh_dir(spark, "equivalence_stream")
    stream = _one(run_assign_stream(spark, base_dir, table_path(base_dir, "point_vectors"),
                                    f"{root}/out", f"{root}/checkpoint"), "stream_label")
    wide = eight.select("point_id", "collection_id", *vector_columns("features", WIDE_DIM))
    column = _one(A.assign_nearest_columns(wide, COLUMN_NAMES, cents), "column_label")

    return disagreements(ids, [row, join, chunk, stream, column])
