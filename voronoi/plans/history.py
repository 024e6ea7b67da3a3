"""Which cluster every item was in, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voronoi.operators.assign import assign_nearest
from voronoi.operators.codebooks import active_centroids
from voronoi.plans.feed import KNOWN_OPS, normalised_op
from voronoi.sources.tables import Tables


def item_changes(points: DataFrame, feed: DataFrame) -> DataFrame:
    """Both sources of changes as ``item_key, event_time, source, number, gone, collection_id, features``.

    ``(source, number)`` orders changes of the same moment: feed rows come after points.
    """
    ingested = points.select("item_key", "event_time", F.lit(0).alias("source"),
                             F.col("point_id").alias("number"), F.lit(False).alias("gone"),
                             "collection_id", "features")
    fed = feed.where(normalised_op().isin(*KNOWN_OPS)).select(
        "item_key", "event_time", F.lit(1), "feed_seq", normalised_op() == "delete",
        "collection_id", "features")
    return ingested.union(fed)


def stretches(changes: DataFrame) -> DataFrame:
    """The longest unbroken stretches of each item in one collection and cluster.

    ``changes`` has ``item_key, event_time, source, number, gone, collection_id, cluster_id``. Of
    several changes at one time the last counts, so repeated rows change nothing. Rows are shuffled once, by item, and
    only after their vectors are gone.
    """
    state = F.struct("gone", F.when(~F.col("gone"), F.col("collection_id")).alias("collection_id"),
                     F.when(~F.col("gone"), F.col("cluster_id")).alias("cluster_id"))
    counted = changes.select("item_key", "event_time", "source", "number", state.alias("state")) \
        .repartition("item_key").groupBy("item_key", "event_time") \
        .agg(F.max_by("state", F.struct("source", "number")).alias("state"))
    item = Window.partitionBy("item_key").orderBy("event_time")
    starts = counted.withColumns({
        "place": F.row_number().over(item), "before": F.lag("state").over(item),
        "last": F.count("*").over(Window.partitionBy("item_key"))}) \
        .where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.withColumns({
        "valid_to": F.lead("event_time").over(item),
        "changes": F.coalesce(F.lead("place").over(item), F.col("last") + 1) - F.col("place")}) \
        .where(~F.col("state.gone")).select(
            "item_key", F.col("event_time").alias("valid_from"), "valid_to", "state.collection_id",
            "state.cluster_id", F.col("changes").cast("bigint").alias("changes"))


def item_cluster_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item's stretches in one collection and cluster, from ingested vectors and the feed.

    Vectors are labelled with the active codebooks. A stretch ends when the item
    moves or is deleted; ``valid_to`` is null while it lasts.
    """
    t = Tables(spark, base_dir)
    labelled = assign_nearest(item_changes(t.point_vectors, t.vector_feed),
                              active_centroids(t.codebooks, t.collections),
                              id_cols=["source", "number"])
    return stretches(labelled)
