"""Structured Streaming jobs over the ingested-vector stream and the change feed.

Sources are file streams with the declared table schema; every query keeps a
checkpoint, so a stopped query restarts where it left off. Codebooks are read
and validated once, when the query starts. Labelling is a stateless
projection; counts and item states live in the streaming state store, and
each micro-batch appends what it changed to a change log keyed by batch id
(``state.py``), which makes a replayed batch harmless.

Each ``run_*`` function takes its source, sink and checkpoint paths, runs the
query until the available input is consumed (``availableNow``) and returns the
sink read back as a batch DataFrame. The two-argument functions run one job
over a store folder with fresh sink and checkpoint folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.operators import assign as A
from voronoi.operators.codebooks import active_centroids
from voronoi.plans.feed import KNOWN_OPS, latest_item_rows, normalised_op
from voronoi.plans.quality import with_problem
from voronoi.sources.storage import fresh_dir, kept_table
from voronoi.sources.tables import SCHEMAS, Tables, table_path
from voronoi.streaming import state


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one store table, read with its declared schema.

    ``path`` is a folder that new Parquet files arrive in, or a single file
    (then the stream watches its folder for files of that name only).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if state.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _finish(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _jobs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


# -- labelling streams -------------------------------------------------------

def _append_labels(points: DataFrame, store: Tables, columns: list[str], sink: str,
                   checkpoint: str) -> DataFrame:
    """Label a stream and append ``columns`` to Parquet files under ``sink``.

    Codebooks that fit the broadcast budget label the stream in place. Larger ones are searched
    block by block within each micro-batch, which then writes a folder of its own; a replayed
    batch overwrites it. Both kinds of files are read back, so codebooks may outgrow the
    budget between two runs.
    """
    spark = points.sparkSession
    centroids = active_centroids(store.codebooks, store.collections)
    if A.codebook_size(centroids)[1] <= A.MAX_BROADCAST_VALUES:
        labelled = A.assign_nearest(points, centroids, strategy="arrow").select(*columns)
        _finish(labelled.writeStream.format("parquet").option("path", sink).outputMode("append"),
                checkpoint)
    else:
        fixed = kept_table(centroids, "stream-centroids")

        def save(batch: DataFrame, batch_id: int) -> None:
            labelled = A.assign_nearest(batch, fixed, strategy="blocks")
            state.write_batch(labelled.select(*columns), sink, batch_id)

        _finish(points.writeStream.foreachBatch(save), checkpoint)
    by_batch = state.read_batches(spark, sink)
    if not state.exists(spark, f"{sink}/_spark_metadata"):
        if by_batch is None:  # nothing has arrived yet
            return spark.createDataFrame([], A.assign_nearest(
                points, centroids.limit(0), strategy="arrow").select(*columns).schema)
        return by_batch.select(*columns)
    in_place = spark.read.parquet(sink)
    return in_place if by_batch is None else in_place.unionByName(by_batch.select(*columns))


def run_assign_stream(spark: SparkSession, store_dir: str, source: str, sink: str,
                      checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Label a stream of point rows; appends ``point_id, collection_id, cluster_id,
    sq_dist`` to a Parquet sink."""
    t = Tables(spark, store_dir)
    points = read_stream(spark, source, "point_vectors", files_per_trigger)
    return _append_labels(points, t, ["point_id", "collection_id", "cluster_id", "sq_dist"],
                          sink, checkpoint)


def assign_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested vectors labelled as a stream against codebooks fixed at start."""
    sink, ckpt = _jobs(spark, "assign_stream")
    return run_assign_stream(spark, base_dir, table_path(base_dir, "point_vectors"), sink, ckpt)


def run_label_feed_stream(spark: SparkSession, store_dir: str, source: str, sink: str,
                          checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Label the upserts of a change-feed stream by the row's own collection."""
    t = Tables(spark, store_dir)
    feed = read_stream(spark, source, "vector_feed", files_per_trigger)
    upserts = feed.where(normalised_op() == "upsert")
    return _append_labels(upserts, t, ["feed_seq", "item_key", "collection_id", "cluster_id",
                                       "sq_dist"], sink, checkpoint)


def label_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed upserts labelled as a stream, restartable from its checkpoint."""
    sink, ckpt = _jobs(spark, "label_feed_stream")
    return run_label_feed_stream(spark, base_dir, table_path(base_dir, "vector_feed"), sink,
                                 ckpt)


# -- counts ------------------------------------------------------------------

SIZE_KEYS = ["collection_id", "cluster_id"]


def run_stream_cluster_sizes(spark: SparkSession, store_dir: str, source: str, sink: str,
                             checkpoint: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Running label counts per (collection, cluster), kept in the state store.

    Each micro-batch appends the counts it changed (update mode) to a change
    log, which readers fold to the latest count per key.
    """
    t = Tables(spark, store_dir)
    points = read_stream(spark, source, "point_vectors", files_per_trigger)
    counts = (A.assign_nearest(points, active_centroids(t.codebooks, t.collections),
                               strategy="arrow")
              .groupBy(*SIZE_KEYS).agg(F.count(F.lit(1)).alias("points")))

    def save(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, sink, batch_id)

    _finish(counts.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return latest_counts(spark, sink, SIZE_KEYS)


def latest_counts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame | None:
    """Fold a change log of running counts: each key's count from its latest batch."""
    log = state.read_batches(spark, sink)
    if log is None:
        return None
    best = log.groupBy(*keys).agg(F.max(F.struct("batch", "points")).alias("_b"))
    return best.select(*keys, F.col("_b.points").alias("points"))


def stream_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of labels per collection and cluster over the vector stream."""
    sink, ckpt = _jobs(spark, "stream_cluster_sizes")
    return run_stream_cluster_sizes(spark, base_dir, table_path(base_dir, "point_vectors"),
                                    sink, ckpt)


HOURLY_KEYS = ["collection_id", "hour", "cluster_id"]


def run_stream_cluster_counts_hourly(spark: SparkSession, store_dir: str, source: str,
                                     sink: str, checkpoint: str, late_hours: int = 6,
                                     files_per_trigger: int | None = None) -> DataFrame:
    """Counts per (collection, event hour, cluster) with a ``late_hours`` watermark.

    A row counts when it was ingested at most ``late_hours`` after its event
    time; the watermark lets the state of closed hours be dropped. Each
    micro-batch appends the counts it changed (update mode) to a change log.
    """
    t = Tables(spark, store_dir)
    points = read_stream(spark, source, "point_vectors", files_per_trigger)
    timely = points.where(F.col("ingested_at") <= F.col("event_time")
                          + F.expr(f"INTERVAL {late_hours} HOURS"))
    labelled = A.assign_nearest(timely, active_centroids(t.codebooks, t.collections),
                                strategy="arrow")
    counts = (labelled.withWatermark("event_time", f"{late_hours} hours")
              .groupBy(F.window("event_time", "1 hour").alias("w"), "collection_id",
                       "cluster_id")
              .agg(F.count(F.lit(1)).alias("points"))
              .select("collection_id", F.col("w.start").alias("hour"), "cluster_id", "points"))

    def save(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, sink, batch_id)

    _finish(counts.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return latest_hourly_counts(spark, sink)


def latest_hourly_counts(spark: SparkSession, sink: str) -> DataFrame | None:
    """Fold the hourly-count change log: each key's count from its latest batch."""
    return latest_counts(spark, sink, HOURLY_KEYS)


def stream_cluster_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming hourly label counts, rows later than six hours left out."""
    sink, ckpt = _jobs(spark, "stream_cluster_counts_hourly")
    return run_stream_cluster_counts_hourly(spark, base_dir,
                                            table_path(base_dir, "point_vectors"), sink, ckpt)


# -- cleaning ----------------------------------------------------------------

def run_stream_dedupe_points(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             repeat_within: str = "6 hours",
                             files_per_trigger: int | None = None) -> DataFrame:
    """Drop repeated deliveries of a point id; state is bounded by the watermark."""
    points = read_stream(spark, source, "point_vectors", files_per_trigger)
    unique = (points.withWatermark("ingested_at", repeat_within)
              .dropDuplicatesWithinWatermark(["point_id"]))
    _finish(unique.writeStream.format("parquet").option("path", sink).outputMode("append"),
            checkpoint)
    return spark.read.parquet(sink)


def stream_dedupe_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vector stream without repeated deliveries."""
    sink, ckpt = _jobs(spark, "stream_dedupe_points")
    return run_stream_dedupe_points(spark, table_path(base_dir, "point_vectors"), sink, ckpt)


def run_stream_quarantine_invalid(spark: SparkSession, store_dir: str, source: str, sink: str,
                                  checkpoint: str,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Validate a vector stream: clean rows to ``sink/clean``, failing rows with
    their reason to ``sink/quarantine``; each batch writes its own partition."""
    t = Tables(spark, store_dir)
    points = read_stream(spark, source, "point_vectors", files_per_trigger)
    checked = with_problem(points, t.collections).drop("dim")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{sink}/clean/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{sink}/quarantine/batch={batch_id}")
        batch.unpersist()

    _finish(checked.writeStream.foreachBatch(split), checkpoint)
    return spark.read.parquet(f"{sink}/quarantine")


def stream_quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows of the vector stream with the first failing check."""
    sink, ckpt = _jobs(spark, "stream_quarantine_invalid")
    return run_stream_quarantine_invalid(spark, base_dir, table_path(base_dir, "point_vectors"),
                                         sink, ckpt).select("point_id", "collection_id",
                                                            "reason")


# -- change feed state -------------------------------------------------------

def _latest_change(changes: DataFrame) -> DataFrame:
    """Per item the change with the greatest feed_seq."""
    best = changes.groupBy("item_key").agg(
        F.max(F.struct("feed_seq", "op", "collection_id", "features")).alias("_c"))
    return best.select("item_key", "_c.feed_seq", "_c.op", "_c.collection_id", "_c.features")


def run_stream_feed_latest_state(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest state per item touched by the feed.

    The state table is the query's state store: a streaming aggregate keeps,
    per item, the change with the greatest feed_seq and is upserted by every
    micro-batch (update mode). Each micro-batch appends the items it changed
    to a change log; reading folds the log, so arrival order never matters
    and a batch's cost does not grow with the number of items.
    """
    feed = read_stream(spark, source, "vector_feed", files_per_trigger)
    changes = (feed.withColumn("op", normalised_op()).where(F.col("op").isin(*KNOWN_OPS))
               .withColumn("features", F.when(F.col("op") == "upsert", F.col("features")))
               .select("item_key", "feed_seq", "op", "collection_id", "features"))
    latest = _latest_change(changes)

    def save(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, sink, batch_id)

    _finish(latest.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return latest_feed_state(spark, sink)


def latest_feed_state(spark: SparkSession, sink: str) -> DataFrame | None:
    """Fold the change log of item states: per item the change with the greatest feed_seq."""
    log = state.read_batches(spark, sink)
    return None if log is None else _latest_change(log.drop("batch"))


def stream_feed_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of every item touched by the change feed, later feed_seq winning."""
    sink, ckpt = _jobs(spark, "stream_feed_latest_state")
    return run_stream_feed_latest_state(spark, table_path(base_dir, "vector_feed"), sink, ckpt)


# Hash buckets of item_key that the stored item labels are partitioned by.
ITEM_BUCKETS = 256


def item_bucket(col: str = "item_key"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(ITEM_BUCKETS)).cast("int")


def run_stream_label_change_alerts(spark: SparkSession, store_dir: str, source: str, sink: str,
                                   checkpoint: str,
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Alert on feed upserts whose label or collection differs from the item's
    latest stored version.

    The stored versions are labelled once, when the query first starts, and
    kept beside the sink, partitioned by a hash bucket of ``item_key``. Each
    micro-batch reads only the buckets its items fall in and joins on (bucket,
    item_key); its alerts are appended to a change log and repeated
    deliveries of a feed_seq are counted once when read.
    """
    t = Tables(spark, store_dir)
    cents = active_centroids(t.codebooks, t.collections)
    stored_path = f"{sink}/stored_labels"
    if not state.is_committed(spark, stored_path):
        current = latest_item_rows(t.point_vectors)
        (A.assign_nearest(current, cents, strategy="arrow")
         .select("item_key", F.col("collection_id").alias("old_collection"),
                 F.col("cluster_id").alias("old_cluster"), item_bucket().alias("bucket"))
         .repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(stored_path))
    feed = read_stream(spark, source, "vector_feed", files_per_trigger)
    upserts = feed.where(normalised_op() == "upsert")
    fresh = (A.assign_nearest(upserts, cents, strategy="arrow")
             .select("feed_seq", "item_key", "collection_id",
                     F.col("cluster_id").alias("new_cluster"), item_bucket().alias("bucket")))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # At most ITEM_BUCKETS small integers: the partitions this batch needs.
        buckets = [r[0] for r in batch.select("bucket").distinct().collect()]
        stored = (batch.sparkSession.read.parquet(stored_path)
                  .where(F.col("bucket").isin(buckets)))
        alerts = (batch.join(stored, ["bucket", "item_key"])
                  .where((F.col("old_cluster") != F.col("new_cluster"))
                         | (F.col("old_collection") != F.col("collection_id")))
                  .select("feed_seq", "item_key", "old_cluster", "new_cluster"))
        state.write_batch(alerts, f"{sink}/alerts", batch_id)
        batch.unpersist()

    _finish(fresh.writeStream.foreachBatch(save), checkpoint)
    log = state.read_batches(spark, f"{sink}/alerts")
    return None if log is None else log.drop("batch").dropDuplicates(["feed_seq"])


def stream_label_change_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed upserts that move an existing item to another cluster or collection."""
    sink, ckpt = _jobs(spark, "stream_label_change_alerts")
    return run_stream_label_change_alerts(spark, base_dir, table_path(base_dir, "vector_feed"),
                                          sink, ckpt)



# -- mini-batch k-means ----------------------------------------------------------

def run_mini_batch_kmeans(spark: SparkSession, store_dir: str, source: str, sink: str,
                          checkpoint: str, steps_per_batch: int = 10, seed: int = 42,
                          repeat_within: str = "6 hours",
                          files_per_trigger: int | None = None) -> DataFrame:
    """Fit centroids per collection by mini-batch k-means over a vector stream.

    Starts from the active codebooks. Repeated deliveries of a point (within
    ``repeat_within``) are dropped first, so every point is taken once. Every micro-batch is split by a seeded
    hash into ``steps_per_batch`` mini-batches; each one labels its points and
    moves every centroid toward its members' mean with rate n_batch / n_seen
    (so each centroid is the running mean of all points it has taken). The
    centroids and counts are stored per micro-batch in a versioned table.
    """
    import numpy as np

    from voronoi.functions.vectors import finite_vector
    from voronoi.operators import kmeans as KM
    t = Tables(spark, store_dir)
    start = A.collect_codebooks(active_centroids(t.codebooks, t.collections))
    dims = F.broadcast(t.collections.select("collection_id", "dim"))
    points = (read_stream(spark, source, "point_vectors", files_per_trigger)
              .withWatermark("ingested_at", repeat_within)
              .dropDuplicatesWithinWatermark(["point_id"])
              .join(dims, "collection_id").where(finite_vector("features", "dim"))
              .where(F.col("collection_id").isin(list(start)))
              .select("point_id", "collection_id", "features"))

    def load(batch_spark, batch_id):
        prev = state.read_version(batch_spark, sink, before=batch_id)
        books = {k: (b, ids, c.copy()) for k, (b, ids, c) in start.items()}
        seen = {}
        if prev is not None:
            for r in prev.collect():
                b, ids, c = books[r["collection_id"]]
                i = int(np.nonzero(ids == r["cluster_id"])[0][0])
                c[i] = np.array(r["centroid"], dtype=np.float64)
                seen[(r["collection_id"], r["cluster_id"])] = r["members"]
        return books, seen

    def step(batch: DataFrame, batch_id: int) -> None:
        books, seen = load(batch.sparkSession, batch_id)
        part = F.floor(KM.uniform01(seed, F.lit(batch_id), F.col("point_id"))
                       * F.lit(steps_per_batch))
        staged = batch.withColumn("_step", part).persist()
        for s in range(steps_per_batch):
            means = KM.cluster_means_pass(staged.where(F.col("_step") == s), books)
            for (k, cid), (n, mean) in means.items():
                b, ids, c = books[k]
                i = int(np.nonzero(ids == cid)[0][0])
                total = seen.get((k, cid), 0) + n
                if mean.shape[0] == c.shape[1]:
                    c[i] = c[i] + (n / total) * (mean - c[i])
                seen[(k, cid)] = total
        staged.unpersist()
        rows = [dict(r, members=int(seen.get((r["collection_id"], r["cluster_id"]), 0)))
                for r in KM.books_to_rows(books, "collection_id")]
        out = batch.sparkSession.createDataFrame(
            rows, "collection_id string, cluster_id int, centroid array<double>, members bigint")
        state.write_version(out, sink, batch_id)

    _finish(points.writeStream.foreachBatch(step), checkpoint)
    return state.read_version(spark, sink)


def mini_batch_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids per collection fitted by mini-batch k-means over the vector stream."""
    sink, ckpt = _jobs(spark, "mini_batch_kmeans")
    return run_mini_batch_kmeans(spark, base_dir, table_path(base_dir, "point_vectors"), sink,
                                 ckpt)
