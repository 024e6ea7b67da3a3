"""Fitting jobs: k-means refinement of codebooks and a nearest-centroid classifier.

Training points are the distinct points whose vector has the collection's
dimension and only finite elements. They are prepared once (dropping the
copies of repeated deliveries costs a shuffle) and checkpointed into the
shared checkpoint folder, so every k-means round rereads a short lineage and a
lost executor does not replay the dedupe.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voronoi.functions.vectors import finite_vector, squared_distance
from voronoi.operators import kmeans as KM
from voronoi.operators.assign import MAX_BROADCAST_VALUES, assign_with_books, collect_codebooks
from voronoi.operators.codebooks import active_centroids
from voronoi.plans.labelling import distinct_labels
from voronoi.sources.storage import ensure_checkpoint_dir
from voronoi.sources.tables import Tables

CENTROID_ROW = T.StructType([
    T.StructField("collection_id", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
])


def training_points(t: Tables, collection_ids: list[str] | None = None) -> DataFrame:
    """Distinct points with a finite vector of their collection's dimension."""
    dims = F.broadcast(t.collections.select("collection_id", "dim"))
    pts = t.point_vectors.select("point_id", "collection_id", "features")
    if collection_ids is not None:
        pts = pts.where(F.col("collection_id").isin(collection_ids))
    return (pts.join(dims, "collection_id").where(finite_vector("features", "dim"))
            .drop("dim").dropDuplicates(["point_id"]))


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _centroid_frame(spark: SparkSession, rows: list[dict], extra: T.StructType | None = None):
    schema = CENTROID_ROW if extra is None else T.StructType(CENTROID_ROW.fields + extra.fields)
    return spark.createDataFrame(rows, schema)


def kmeans_update_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One centroid update from the current labels: each centroid moves to its members' mean."""
    t = Tables(spark, base_dir)
    cents = active_centroids(t.codebooks, t.collections)
    books = collect_codebooks(cents)
    means = KM.cluster_means_pass(training_points(t), books)
    new, members, shifts = KM.update_books(books, means)
    rows = [dict(r, members=members[(r["collection_id"], r["cluster_id"])],
                 shift=shifts[(r["collection_id"], r["cluster_id"])])
            for r in KM.books_to_rows(new, "collection_id")]
    extra = T.StructType([T.StructField("members", T.LongType()),
                          T.StructField("shift", T.DoubleType())])
    return _centroid_frame(spark, rows, extra)


def kmeans_lloyd_fit(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Refine every active codebook by ``rounds`` rounds of k-means on its valid points."""
    t = Tables(spark, base_dir)
    books = collect_codebooks(active_centroids(t.codebooks, t.collections))
    points = _checkpointed(training_points(t, list(books)))
    final, members, _, _ = KM.lloyd(points, books, rounds)
    rows = [dict(r, members=members.get((r["collection_id"], r["cluster_id"]), 0))
            for r in KM.books_to_rows(final, "collection_id")]
    return _centroid_frame(spark, rows, T.StructType([T.StructField("members", T.LongType())]))


def kmeans_until_converged(spark: SparkSession, base_dir: str, max_rounds: int = 50,
                           tol: float = 1e-10) -> DataFrame:
    """k-means from the active codebooks until no centroid moves by ``tol`` or more."""
    t = Tables(spark, base_dir)
    books = collect_codebooks(active_centroids(t.codebooks, t.collections))
    points = _checkpointed(training_points(t, list(books)))
    final, _, rounds_run, last_used = KM.lloyd(points, books, max_rounds, tol=tol)
    cents = _centroid_frame(spark, list(KM.books_to_rows(final, "collection_id")))
    cents = cents.withColumnRenamed("centroid", "_final")
    # Members come from each collection's last labelling (made with the
    # centroids before the final update); distances are to the final centroids.
    last = assign_with_books(points, last_used).where(F.col("cluster_id") >= 0)
    inertia = (last.join(F.broadcast(cents), ["collection_id", "cluster_id"])
               .groupBy("collection_id", "cluster_id")
               .agg(F.sum(squared_distance("features", "_final")).alias("inertia")))
    rr = spark.createDataFrame([(k, int(v)) for k, v in rounds_run.items()],
                               "collection_id string, rounds int")
    return (cents.join(inertia, ["collection_id", "cluster_id"], "left")
            .join(F.broadcast(rr), "collection_id")
            .select("collection_id", "cluster_id", F.col("_final").alias("centroid"), "rounds",
                    F.coalesce("inertia", F.lit(0.0)).alias("inertia")))


HOT_COLLECTION = "catalog-main"


def kmeans_elbow_sweep(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 12,
                       rounds: int = 20, collection_id: str = HOT_COLLECTION,
                       dim: int = 8) -> DataFrame:
    """Inertia of k-means on one collection for every k in ``k_min..k_max``.

    Each k starts from the vectors of the k lowest point ids; with fewer points than
    k, every point is a cluster. Points count however large their coordinates are. All k
    run in the same passes over the points, keyed by k.
    """
    t = Tables(spark, base_dir)
    pts = (t.point_vectors.where(F.col("collection_id") == collection_id)
           .where(finite_vector("features", dim)).select("point_id", "features")
           .dropDuplicates(["point_id"]))
    pts = _checkpointed(pts)
    seeds = [np.array(r["features"], dtype=np.float64)
             for r in pts.orderBy("point_id").limit(k_max).collect()]
    ks = range(k_min, k_max + 1)
    if not seeds:
        return spark.createDataFrame([(k, 0.0) for k in ks], "k int, inertia double")
    books = {k: (k, np.arange(min(k, len(seeds)), dtype=np.int32), np.vstack(seeds[:k]))
             for k in ks}
    swept = pts.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    final, _, _, _ = KM.lloyd(swept, books, rounds, key="k", bound=float("inf"))
    inertia = KM.inertia_by_key(swept, final, key="k", bound=float("inf"))
    return spark.createDataFrame([(k, float(inertia.get(k) or 0.0)) for k in ks],
                                 "k int, inertia double")


def kmeans_plus_plus_init(spark: SparkSession, base_dir: str, seed: int = 42,
                          default_k: int = 8) -> DataFrame:
    """Seeded k-means++ starting centroids for every collection.

    k is the size of the collection's active codebook (``default_k`` without
    one), so the result can replace that codebook as a starting point.
    """
    t = Tables(spark, base_dir)
    sizes = {r["collection_id"]: r["k"] for r in active_centroids(t.codebooks, t.collections)
             .groupBy("collection_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    ks = {r["collection_id"]: sizes.get(r["collection_id"], default_k)
          for r in t.collections.select("collection_id").collect()}
    points = _checkpointed(training_points(t))
    books = KM.kmeans_plus_plus(points, ks, seed=seed)
    return _centroid_frame(spark, list(KM.books_to_rows(books, "collection_id")))


def _normalise(labels: pd.Series) -> pd.Series:
    """Trim white space, NFC-normalise and lower-case a class label; empty gives null."""
    def one(s):
        if s is None:
            return None
        v = unicodedata.normalize("NFC", s.strip()).lower()
        return v or None
    return labels.map(one)


# Run once per row: a deterministic UDF would be copied into the not-null
# filter pushed below it and run twice.
normalise_label = F.pandas_udf(_normalise, T.StringType()).asNondeterministic()


def normalised_labels(point_classes: DataFrame) -> DataFrame:
    """``point_id, annotator, label`` with normalised, non-empty labels."""
    return (point_classes.select("point_id", "annotator",
                                 normalise_label("class_label").alias("label"))
            .where(F.col("label").isNotNull()))


def clean_labels(point_classes: DataFrame) -> DataFrame:
    """One agreed label per point: ``point_id, class_label, annotators``."""
    return (normalised_labels(point_classes).groupBy("point_id")
            .agg(F.min("label").alias("class_label"), F.max("label").alias("_max"),
                 F.countDistinct("annotator").cast("int").alias("annotators"))
            .where(F.col("class_label") == F.col("_max")).drop("_max"))


def clean_class_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised human labels, one per point where the annotators agree."""
    return clean_labels(Tables(spark, base_dir).point_classes)


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points whose annotators disagree after normalisation, with the labels given."""
    return (normalised_labels(Tables(spark, base_dir).point_classes).groupBy("point_id")
            .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                 F.countDistinct("annotator").cast("int").alias("annotators"))
            .where(F.size("labels") >= 2))


def labelled_training_points(t: Tables) -> DataFrame:
    """Training points joined to their clean class label."""
    return training_points(t).join(clean_labels(t.point_classes), "point_id")


def fit_class_centroids(labelled: DataFrame, max_dim: int) -> DataFrame:
    """Per collection and class: the element-wise mean vector and the member count."""
    return (labelled.groupBy("collection_id", "class_label")
            .agg(F.count(F.lit(1)).alias("members"), F.min(F.size("features")).alias("_dim"),
                 *KM.mean_columns("features", max_dim))
            .select("collection_id", "class_label",
                    KM.mean_vector(F.col("_dim"), max_dim).alias("centroid"), "members"))


def _max_dim(t: Tables) -> int:
    return int(t.collections.agg(F.max("dim")).first()[0] or 0)


def class_centroids_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-centroid classifier: mean vector of every class in every collection."""
    t = Tables(spark, base_dir)
    return fit_class_centroids(labelled_training_points(t), _max_dim(t))


def class_books(centroids: DataFrame) -> tuple[dict, dict]:
    """Class centroids as codebooks (class index in code-point order) and the index.

    One row per (collection, class); the size is checked before the rows are
    brought to the driver and broadcast.
    """
    values = centroids.agg(F.coalesce(F.sum(F.size("centroid")), F.lit(0))).first()[0]
    if values > MAX_BROADCAST_VALUES:
        raise ValueError(f"class centroids hold {values} values, over the broadcast limit")
    rows = centroids.orderBy("collection_id", "class_label").collect()
    books, names = {}, {}
    for r in rows:
        names.setdefault(r["collection_id"], []).append(r["class_label"])
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r["collection_id"], []).append(r["centroid"])
    for k, cents in by_key.items():
        labels = names[k]
        order = sorted(range(len(labels)), key=lambda i: labels[i])
        names[k] = [labels[i] for i in order]
        books[k] = (0, np.arange(len(order), dtype=np.int32),
                    np.array([cents[i] for i in order], dtype=np.float64))
    return books, names


def predict_classes(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest class centroid (double distances, ties to the first class name)."""
    books, names = class_books(centroids)
    spark = points.sparkSession
    index = spark.createDataFrame(
        [(k, i, n) for k, ns in names.items() for i, n in enumerate(ns)],
        "collection_id string, cluster_id int, predicted string")
    labelled = assign_with_books(points.where(F.col("collection_id").isin(list(books))), books,
                                 bound=float("inf"))
    return labelled.join(F.broadcast(index), ["collection_id", "cluster_id"])


def class_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class of every valid point without a clean human label."""
    t = Tables(spark, base_dir)
    cents = fit_class_centroids(labelled_training_points(t), _max_dim(t))
    unlabelled = training_points(t).join(clean_labels(t.point_classes), "point_id", "left_anti")
    return predict_classes(unlabelled, cents).select("point_id", "collection_id", "predicted",
                                                     "sq_dist")


def class_holdout_accuracy(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Held-out accuracy per collection: points with ``point_id mod folds = 0`` are tested."""
    t = Tables(spark, base_dir)
    labelled = labelled_training_points(t)
    test = labelled.where(F.pmod("point_id", F.lit(folds)) == 0)
    train = labelled.where(F.pmod("point_id", F.lit(folds)) != 0)
    cents = fit_class_centroids(train, _max_dim(t))
    predicted = predict_classes(test.select("point_id", "collection_id", "features"), cents)
    scored = test.select("point_id", "collection_id", "class_label").join(
        predicted.select("point_id", "predicted"), "point_id", "left")
    return (scored.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("tested"),
                 F.sum(F.when(F.col("predicted") == F.col("class_label"), 1).otherwise(0))
                 .cast("bigint").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("tested")))


def cluster_purity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority human class and its share in every cluster."""
    t = Tables(spark, base_dir)
    labels = distinct_labels(spark, base_dir).where(F.col("cluster_id") >= 0).select(
        "point_id", "collection_id", "cluster_id")
    joined = labels.join(clean_labels(t.point_classes), "point_id")
    per_class = joined.groupBy("collection_id", "cluster_id", "class_label").agg(
        F.count(F.lit(1)).alias("_n"))
    best = per_class.groupBy("collection_id", "cluster_id").agg(
        F.sum("_n").alias("labelled"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("class_label"))).alias("_b"))
    return best.select("collection_id", "cluster_id", "labelled",
                       F.col("_b.class_label").alias("majority_class"),
                       (-F.col("_b.neg") / F.col("labelled")).alias("purity"))
