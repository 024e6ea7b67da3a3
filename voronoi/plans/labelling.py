"""Batch labelling jobs over the vector store.

The central job labels every ingested vector with the nearest centroid of its
collection's active codebook and stores the labels as a Parquet table
partitioned by collection. The other jobs here label the same data another
way (float arithmetic, column layout, explicit pairs, a large draft codebook)
or keep an existing label table up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voronoi.operators import assign as A
from voronoi.operators.codebooks import active_centroids, codebook_centroids, validate_codebooks
from voronoi.sources.sinks import route_by_size
from voronoi.sources.storage import fresh_dir
from voronoi.sources.tables import Tables

LABEL_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("codebook_id", T.LongType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("sq_dist", T.DoubleType()),
    T.StructField("collection_id", T.StringType()),
])

def label_points(points: DataFrame, codebooks: DataFrame, collections: DataFrame, *,
                 precision: str = "float64", strategy: str = "auto") -> DataFrame:
    """``points`` plus ``codebook_id, cluster_id, sq_dist`` from the active codebooks."""
    return A.assign_nearest(points, active_centroids(codebooks, collections),
                            precision=precision, strategy=strategy, id_cols=["point_id"])


def labelled_points(spark: SparkSession, base_dir: str, *, precision: str = "float64",
                    strategy: str = "auto") -> DataFrame:
    """Every ``point_vectors`` row with its label, repeated rows kept."""
    t = Tables(spark, base_dir)
    return label_points(t.point_vectors, t.codebooks, t.collections,
                        precision=precision, strategy=strategy)


def distinct_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row per distinct ``point_id`` (repeated rows are copies).

    The labels are computed first and only the narrow label columns are
    shuffled to drop the copies, so the vectors never cross the network.
    Copies are identical rows with identical labels, so ``distinct`` (a hash
    aggregate on the narrow columns) keeps one per point.
    """
    return (labelled_points(spark, base_dir)
            .select("point_id", "collection_id", "item_key", "event_time", "codebook_id",
                    "cluster_id", "sq_dist")
            .distinct())


def write_labels(labels: DataFrame, path: str, sizes: DataFrame | None = None) -> DataFrame:
    """Store labels as Parquet partitioned by collection and read them back.

    ``sizes`` (``collection_id, rows``) lets the write route each collection
    to a number of tasks that follows its size, so the table holds a few large
    files per collection instead of one per task and collection.
    """
    out = labels.select("point_id", "codebook_id", "cluster_id", "sq_dist", "collection_id")
    if sizes is not None:
        out = route_by_size(out, sizes, ["collection_id"], "point_id")
    out.write.mode("errorifexists").partitionBy("collection_id").parquet(path)
    spark = labels.sparkSession
    return spark.read.schema(LABEL_SCHEMA).parquet(path)


def collection_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per collection of ``point_vectors``: a scan of one column."""
    return (Tables(spark, base_dir).point_vectors.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def label_points_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every ingested vector and store the labels partitioned by collection.

    Returns what was stored: ``point_id, collection_id, codebook_id, cluster_id, sq_dist``.
    """
    stored = write_labels(labelled_points(spark, base_dir), fresh_dir(spark, "labels"),
                          collection_sizes(spark, base_dir))
    return stored.select("point_id", "collection_id", "codebook_id", "cluster_id", "sq_dist")


def write_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write labels to a new folder partitioned by collection and read them back."""
    stored = write_labels(labelled_points(spark, base_dir), fresh_dir(spark, "assignments"),
                          collection_sizes(spark, base_dir))
    return stored.select("point_id", "collection_id", "cluster_id")


def assign_nearest_float32(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels computed in float arithmetic at every step, to set beside the double-precision labels."""
    return (labelled_points(spark, base_dir, precision="float32")
            .select("point_id", "cluster_id", "sq_dist"))


HOT_COLLECTION = "catalog-main"
DRAFT_VERSION = 9


def assign_nearest_large_codebook(spark: SparkSession, base_dir: str,
                                  collection_id: str = HOT_COLLECTION,
                                  version: int = DRAFT_VERSION) -> DataFrame:
    """Label one collection against one codebook version, whatever its status.

    Used to try a large draft codebook (1,024 centroids) on the hot
    collection; the Arrow strategy keeps the plan small at that K.
    """
    t = Tables(spark, base_dir)
    checked = validate_codebooks(t.codebooks, t.collections).where(
        (F.col("collection_id") == collection_id) & (F.col("version") == version))
    cents = codebook_centroids(t.codebooks, checked)
    points = t.point_vectors.where(F.col("collection_id") == collection_id)
    return (A.assign_nearest(points, cents, id_cols=["point_id"])
            .select("point_id", "cluster_id", "sq_dist"))


def pairwise_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct point with every centroid of its collection's active codebook."""
    t = Tables(spark, base_dir)
    points = t.point_vectors.select("point_id", "collection_id", "features").dropDuplicates(
        ["point_id"])
    pairs = A.pairwise_distances(points, active_centroids(t.codebooks, t.collections))
    return pairs.select("point_id", "cluster_id", "sq_dist")


def nearest_from_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest centroid of every distinct point, picked from its distances to all of them."""
    t = Tables(spark, base_dir)
    points = t.point_vectors.select("point_id", "collection_id", "features").dropDuplicates(
        ["point_id"])
    labelled = A.assign_nearest(points, active_centroids(t.codebooks, t.collections),
                                strategy="pairs", id_cols=["point_id"])
    return labelled.select("point_id", "cluster_id", "sq_dist")


def precision_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose float-arithmetic label differs from the double-arithmetic one.

    One Arrow pass labels every vector in both precisions (the vectors cross
    to Python once); only the disagreeing rows' narrow columns are shuffled to
    drop repeated deliveries.
    """
    from voronoi.functions.nearest import arrow_precision_pair_udf
    t = Tables(spark, base_dir)
    books = A.collect_codebooks(active_centroids(t.codebooks, t.collections))
    pair = arrow_precision_pair_udf(spark.sparkContext.broadcast(books))
    both = t.point_vectors.select(
        "point_id", "collection_id", pair(F.col("collection_id"), F.col("features")).alias("_p"))
    return (both.where(F.col("_p.cluster_float") != F.col("_p.cluster_double"))
            .select("point_id", "collection_id", F.col("_p.cluster_float").alias("cluster_float"),
                    F.col("_p.cluster_double").alias("cluster_double"))
            .distinct())


# -- incremental labelling ----------------------------------------------------

INCREMENTAL_CUTOFF = "2026-04-01 00:00:00"


def _marks(spark: SparkSession, state_dir: str):
    """(last run number, its high-water mark) from the committed marks, or (0, None)."""
    from voronoi.streaming.state import read_version
    marks = read_version(spark, f"{state_dir}/marks")
    if marks is None:
        return 0, None
    row = marks.orderBy(F.desc("run")).first()
    return int(row["run"]), row["mark_micros"]


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a ``YYYY-MM-DD HH:MM:SS`` time read as UTC."""
    import datetime
    moment = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def label_new_points(spark: SparkSession, store_dir: str, state_dir: str,
                     upto: str | None = None) -> int:
    """Label the rows ingested after the last high-water mark (and before ``upto``).

    The run's labels go to ``state_dir/labels/run=N`` (overwritten if the run
    is repeated) and only then is the new mark committed to
    ``state_dir/marks``, so a failed run is simply run again.
    Returns the run number.
    """
    from voronoi.streaming.state import write_version
    last_run, mark = _marks(spark, state_dir)
    run = last_run + 1
    points = Tables(spark, store_dir).point_vectors
    # Marks and cutoffs are UTC epoch microseconds, so neither the session time zone nor
    # a change of it between runs moves them. As timestamp literals they reach the scan.
    if mark is not None:
        points = points.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    if upto is not None:
        points = points.where(F.col("ingested_at") < F.timestamp_micros(F.lit(utc_micros(upto))))
    labels = labelled_points_of(spark, store_dir, points).select(
        "point_id", "collection_id", "codebook_id", "cluster_id", "sq_dist", "ingested_at")
    labels.write.mode("overwrite").parquet(f"{state_dir}/labels/run={run}")
    written = spark.read.parquet(f"{state_dir}/labels/run={run}")
    new_mark = written.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    mark_row = spark.createDataFrame([(run, new_mark if new_mark is not None else mark)],
                                     "run int, mark_micros bigint")
    write_version(mark_row, f"{state_dir}/marks", run)
    return run


def labelled_points_of(spark: SparkSession, store_dir: str, points: DataFrame) -> DataFrame:
    t = Tables(spark, store_dir)
    return label_points(points, t.codebooks, t.collections)


def label_points_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two incremental runs split at a cutoff; together they label every row once."""
    state_dir = fresh_dir(spark, "incremental")
    label_new_points(spark, base_dir, state_dir, upto=INCREMENTAL_CUTOFF)
    label_new_points(spark, base_dir, state_dir)
    return spark.read.parquet(f"{state_dir}/labels").select(
        "point_id", "cluster_id", "sq_dist", F.col("run").cast("int").alias("run"))


# -- merging into a label store -------------------------------------------------

def merge_label_store(new_labels: DataFrame, store_path: str, run_time) -> DataFrame:
    """Upsert ``point_id, codebook_id, cluster_id`` labels into a versioned label store.

    Returns the merged store with ``action``: ``inserted`` (new point),
    ``updated`` (codebook or cluster changed), ``unchanged`` or ``kept``
    (stored point without a new label). Inserted and updated rows get
    ``assigned_at = run_time``. The merge is written as the store's next
    version, so readers see either the old or the new store.
    """
    from voronoi.streaming.state import committed_versions, read_version, write_version
    spark = new_labels.sparkSession
    stored = read_version(spark, store_path)
    versions = committed_versions(spark, store_path)
    old = stored.select("point_id", F.col("codebook_id").alias("_ob"),
                        F.col("cluster_id").alias("_oc"), F.col("assigned_at").alias("_oa"))
    new = new_labels.select("point_id", F.col("codebook_id").alias("_nb"),
                            F.col("cluster_id").alias("_nc"))
    j = old.join(new, "point_id", "full_outer")
    action = (F.when(F.col("_ob").isNull() & F.col("_oc").isNull(), "inserted")
              .when(F.col("_nc").isNull(), "kept")
              .when(F.col("_ob").eqNullSafe(F.col("_nb")) & (F.col("_oc") == F.col("_nc")),
                    "unchanged")
              .otherwise("updated"))
    ts = F.lit(run_time).cast("timestamp")
    merged = j.withColumn("action", action).select(
        "point_id",
        F.when(F.col("action").isin("inserted", "updated"), F.col("_nb")).otherwise(
            F.col("_ob")).alias("codebook_id"),
        F.when(F.col("action").isin("inserted", "updated"), F.col("_nc")).otherwise(
            F.col("_oc")).alias("cluster_id"),
        F.when(F.col("action").isin("inserted", "updated"), ts).otherwise(
            F.col("_oa")).alias("assigned_at"),
        "action")
    nxt = (versions[-1] + 1) if versions else 0
    write_version(merged, store_path, nxt)
    return spark.read.parquet(f"{store_path}/v={nxt}")


def relabel_into_store(spark: SparkSession, base_dir: str, store_path: str,
                       run_time=None) -> DataFrame:
    """Merge the current label of every distinct point into the label store at
    ``store_path`` (a versioned table, see ``merge_label_store``).

    Returns the merged store with each row's ``action``. ``run_time`` (default
    now; give a time-zone-aware datetime) stamps the inserted and updated rows.
    """
    import datetime
    if run_time is None:
        run_time = datetime.datetime.now(datetime.timezone.utc)
    new = distinct_labels(spark, base_dir).select("point_id", "codebook_id", "cluster_id")
    return merge_label_store(new, store_path, run_time)


def label_store_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the stored labels have drifted from the current ones, per collection.

    Every ``label_store`` row whose point is still in ``point_vectors`` is
    compared with the point's current label (active codebook, distinct
    point). ``stale_rows`` counts rows whose stored codebook or cluster
    differs; a high ``stale_share`` says a relabel merge is due.
    """
    t = Tables(spark, base_dir)
    current = distinct_labels(spark, base_dir).select(
        "point_id", "collection_id", F.col("codebook_id").alias("_book"),
        F.col("cluster_id").alias("_cluster"))
    stale = ~(F.col("codebook_id").eqNullSafe(F.col("_book"))
              & (F.col("cluster_id") == F.col("_cluster")))
    return (t.label_store.join(current, "point_id")
            .groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("stored_rows"),
                 F.sum(F.when(stale, 1).otherwise(0)).cast("bigint").alias("stale_rows"))
            .withColumn("stale_share", F.col("stale_rows") / F.col("stored_rows")))
