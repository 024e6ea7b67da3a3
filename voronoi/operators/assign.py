"""Nearest-centroid labelling: the assignment step of k-means.

Every point is labelled with the nearest centroid of the codebook for its key
(normally its collection), by squared Euclidean distance:

* the distance sums (p_i - c_i)^2 over dimensions in ascending order, in double
  from the float values by default, or in float at every step (``float32``);
* only distances strictly below FLT_MAX are eligible, so NaN, infinite and
  overflowing distances never win; the smallest wins, ties to the lower id;
* a vector that is null, of the wrong length or holds a null element, a key
  without a codebook, or no eligible centroid gives ``cluster_id`` -1 and a
  null ``sq_dist``; every input row gives one output row.

Strategies, all with the same result:

``unrolled``
    One projection of plain arithmetic over literal centroids, compiled by
    whole-stage codegen. No shuffle and no Python. Best for modest K x D.
``arrow``
    An Arrow-batched NumPy kernel; the codebooks travel as a broadcast
    variable. No shuffle. Best for large K x D, where unrolling bloats the plan.
``array``
    Higher-order functions over the key's codebook: the plain statement of
    the rule, interpreted rather than compiled; for small inputs.
``pairs``
    Each point's full list of distances from one Arrow pass, then its smallest
    eligible entry. For jobs that need the distances themselves too.
``join``
    Explicit pairs (``pairwise_distances``) and an arg-min aggregate
    (``nearest_from_distances``), one row for every pair.
``blocks``
    The ``arrow`` kernel over one block of centroids after the other. Each pass
    keeps the better of a point's label so far and the block's, so codebooks
    of any size are searched with bounded memory and without a shuffle.

``auto`` measures the codebooks first (a small aggregate over the centroid
table) and picks ``arrow`` while they fit the broadcast budget, ``blocks``
beyond it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voronoi.functions.nearest import (
    arrow_block_label_udf,
    arrow_label_udf,
    arrow_profile_udf,
    distance_list_batches,
)
from voronoi.functions.vectors import FLT_MAX, PRECISIONS, squared_distance
from voronoi.sources.storage import kept_table

# Centroid values above this count are not copied into plans or broadcasts.
MAX_BROADCAST_VALUES = 8_000_000
# Salt buckets used by the join strategy when the centroids are not broadcast.
JOIN_SALTS = 64

DISTANCES_TYPE = "array<struct<sq_dist:double,cluster_id:int>>"
LABEL_TYPE = "struct<codebook_id:bigint,cluster_id:int,sq_dist:double>"


def _check_precision(precision: str) -> None:
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}")


def codebook_size(centroids: DataFrame) -> tuple[int, int]:
    """Number of centroids and of centroid values; one small aggregate."""
    row = centroids.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum(F.size("centroid")), F.lit(0)).alias("v")).first()
    return int(row["n"]), int(row["v"])


def collect_codebooks(centroids: DataFrame, key: str = "collection_id",
                      limit: int = MAX_BROADCAST_VALUES, values: int | None = None) -> dict:
    """Codebooks as NumPy arrays, keyed by ``key``; refuses oversized inputs.

    Returns ``{key: (codebook_id, cluster_ids, centroids)}`` with cluster ids
    ascending. The centroid table is checked for size before it is read
    (``values``, when the caller has just counted them, skips the count).
    Centroids are kept in double: float centroids widen exactly, and fitted
    (double) centroids keep their precision.
    """
    if values is None:
        _, values = codebook_size(centroids)
    if values > limit:
        raise ValueError(f"codebooks hold {values} values, over the broadcast limit {limit}")
    rows = (centroids.select(key, "codebook_id", "cluster_id", "centroid")
            .orderBy(key, "cluster_id").collect())
    grouped: dict = {}
    for r in rows:
        grouped.setdefault(r[key], (r["codebook_id"], [], []))
        grouped[r[key]][1].append(r["cluster_id"])
        grouped[r[key]][2].append(r["centroid"])
    books = {}
    for k, (book_id, ids, cents) in grouped.items():
        dim = len(cents[0]) if cents else 0
        mat = np.array([[np.nan if v is None else v for v in c] for c in cents],
                       dtype=np.float64).reshape(len(cents), dim)
        books[k] = (int(book_id), np.array(ids, dtype=np.int32), mat)
    return books


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(v: float, t: str) -> str:
    if v is None or math.isnan(v):
        text = "CAST('NaN' AS DOUBLE)"
    elif math.isinf(v):
        text = f"CAST('{'' if v > 0 else '-'}Infinity' AS DOUBLE)"
    else:
        text = f"{repr(float(v))}D"
    return text if t == "double" else f"CAST({text} AS FLOAT)"


def _least_sql(ids, cents, precision: str, coords: list[str]) -> str:
    """``least`` over ``(d, k)`` structs: one per centroid plus the ``(FLT_MAX, -1)``
    sentinel, which also makes a single centroid a legal ``least``.

    ``coords[d]`` names a column already holding element ``d`` of the vector in
    the working precision. A null distance (short vector, null element) is
    replaced by infinity, so it is never eligible.
    """
    t = "double" if precision == "float64" else "float"
    structs = [f"named_struct('d', {_sql_num(FLT_MAX, t)}, 'k', -1)"]
    far = f"CAST('Infinity' AS {t.upper()})"
    for cid, c in zip(ids.tolist(), cents.tolist()):
        terms = [f"(({coords[d]} - {_sql_num(c[d], t)}) * ({coords[d]} - {_sql_num(c[d], t)}))"
                 for d in range(cents.shape[1])]
        dist = " + ".join(terms) if terms else f"CAST(0 AS {t.upper()})"
        structs.append(f"named_struct('d', coalesce({dist}, {far}), 'k', {int(cid)})")
    return f"least({', '.join(structs)})"


def _assign_unrolled(points: DataFrame, books: dict, key: str, features: str,
                     precision: str) -> DataFrame:
    """Three projections of plain arithmetic, all inside whole-stage codegen.

    The first reads every coordinate once into its own column; the second
    takes, for each codebook, the ``least`` distance struct over its
    centroids, unconditionally; the third picks the row's codebook. Putting a
    ``least`` inside a CASE or IF, or reading the array in every term, makes
    the generated code several times slower, so neither is done. The work per
    row is the total centroid values of all codebooks, which ``auto`` keeps
    small.
    """
    t = "DOUBLE" if precision == "float64" else "FLOAT"
    keys = sorted(books)
    dim = max((books[k][2].shape[1] for k in keys), default=0)
    coords = [f"_x{d}" for d in range(dim)]
    labs = [f"_l{i}" for i in range(len(keys))]
    read = points.select("*", *[F.expr(f"CAST(get({features}, {d}) AS {t})").alias(coords[d])
                                for d in range(dim)])
    ok = " ".join(f"WHEN {_sql_str(k)} THEN size({features}) = {books[k][2].shape[1]}"
                  for k in keys)
    ok_sql = f"coalesce(CASE {key} {ok} END, false)" if keys else "false"
    least = [F.expr(_least_sql(books[k][1], books[k][2], precision, coords)).alias(labs[i])
             for i, k in enumerate(keys)]
    scored = read.select("*", F.expr(ok_sql).alias("_ok"), *least).drop(*coords)
    label = " ".join(f"WHEN {key} = {_sql_str(k)} THEN {labs[i]}.k" for i, k in enumerate(keys))
    dist = " ".join(f"WHEN {key} = {_sql_str(k)} AND {labs[i]}.k >= 0 THEN "
                    f"CAST({labs[i]}.d AS DOUBLE)" for i, k in enumerate(keys))
    book = " ".join(f"WHEN {key} = {_sql_str(k)} THEN {int(books[k][0])}L" for k in keys)
    cluster_sql = f"CAST(CASE WHEN _ok THEN CASE {label} END ELSE -1 END AS INT)" if keys \
        else "-1"
    dist_sql = f"CASE WHEN _ok THEN CASE {dist} END END" if keys else "CAST(NULL AS DOUBLE)"
    book_sql = f"CASE {book} END" if keys else "CAST(NULL AS BIGINT)"
    return (scored.withColumn("codebook_id", F.expr(book_sql))
            .withColumn("cluster_id", F.expr(cluster_sql))
            .withColumn("sq_dist", F.expr(dist_sql))
            .drop("_ok", *labs))


def _assign_arrow(points: DataFrame, books: dict, key: str, features: str,
                  precision: str, bound: float = FLT_MAX) -> DataFrame:
    shared = points.sparkSession.sparkContext.broadcast(books)
    label = arrow_label_udf(shared, precision, LABEL_TYPE, bound)
    tmp = points.withColumn("_lab", label(F.col(key), F.col(features)))
    return (tmp.withColumn("codebook_id", F.col("_lab.codebook_id"))
            .withColumn("cluster_id", F.col("_lab.cluster_id"))
            .withColumn("sq_dist", F.col("_lab.sq_dist"))
            .drop("_lab"))


def distance_lists(points: DataFrame, centroids: DataFrame, *, key: str = "collection_id",
                   features: str = "features", precision: str = "float64",
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) with ``codebook_id`` and ``distances``.

    ``distances`` lists ``(sq_dist, cluster_id)`` for every centroid of the row's
    codebook. One Arrow pass over the points; the codebooks are size checked and broadcast.
    """
    _check_precision(precision)
    keep = keep or points.columns
    shared = points.sparkSession.sparkContext.broadcast(collect_codebooks(centroids, key))
    added = StructType.fromDDL(f"codebook_id bigint, distances {DISTANCES_TYPE}")
    schema = StructType([points.schema[c] for c in keep] + added.fields)

    def lists(batches):
        return distance_list_batches(batches, shared.value, key, features, keep, precision)

    return points.mapInArrow(lists, schema)


def _assign_pairs(points: DataFrame, centroids: DataFrame, key: str, features: str,
                  precision: str) -> DataFrame:
    eligible = F.filter("distances", lambda p: p["sq_dist"] < F.lit(FLT_MAX))
    return (distance_lists(points, centroids, key=key, features=features, precision=precision)
            .withColumn("_best", F.array_min(eligible))
            .select(*points.columns, "codebook_id",
                    F.coalesce("_best.cluster_id", F.lit(-1)).alias("cluster_id"),
                    F.col("_best.sq_dist").alias("sq_dist")))


def assign_blocks(blocks: DataFrame, centroids: DataFrame, *,
                  key: str = "collection_id") -> DataFrame:
    """Add ``labels``, a list of ``(cluster_id, sq_dist)`` by position, to column blocks.

    ``blocks`` has ``key`` and ``columns``: one value list per dimension.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(collect_codebooks(centroids, key))
    return blocks.withColumn("labels", arrow_block_label_udf(shared)(F.col(key), F.col("columns")))


def pairwise_distances(points: DataFrame, centroids: DataFrame, *, key: str = "collection_id",
                       features: str = "features", precision: str = "float64",
                       broadcast_centroids: bool | None = None) -> DataFrame:
    """Every point paired with every centroid of its key's codebook.

    Returns the points' columns without ``features``, with ``codebook_id,
    cluster_id, sq_dist`` (one row per pair). ``sq_dist``
    is null when the vector is null, holds a null element or differs in length
    from the centroid; NaN and infinities propagate. Keys without centroids
    give no rows. The centroids are broadcast while they fit the budget;
    beyond it the join salts the key so one hot key spreads over many tasks.
    """
    _check_precision(precision)
    others = [c for c in points.columns if c != features]
    if broadcast_centroids is None:
        broadcast_centroids = codebook_size(centroids)[1] <= MAX_BROADCAST_VALUES
    if broadcast_centroids:
        lists = distance_lists(points, centroids, key=key, features=features,
                               precision=precision, keep=others)
        return lists.select(*others, "codebook_id", F.inline("distances")).select(
            *others, "codebook_id", "cluster_id", "sq_dist")
    cents = centroids.select(F.col(key), "codebook_id", "cluster_id",
                             F.col("centroid").alias("_centroid"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))).alias("_salt")
    salted = points.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(JOIN_SALTS)))
    return (salted.join(cents.select("*", salts), [key, "_salt"])
            .withColumn("sq_dist", squared_distance(features, "_centroid", precision))
            .select(*others, "codebook_id", "cluster_id", "sq_dist"))


def nearest_from_distances(pairs: DataFrame, points: DataFrame, id_cols: list[str]) -> DataFrame:
    """Arg-min per point over point-centroid pairs, with the tie and no-match rules.

    ``pairs`` has ``id_cols, codebook_id, cluster_id, sq_dist``; ``points`` has
    ``id_cols`` and is returned with ``codebook_id, cluster_id, sq_dist`` added.
    The eligibility filter sits inside the aggregate and the result is
    left-joined back, so points without any pair are kept with -1.
    """
    eligible = F.col("sq_dist") < F.lit(FLT_MAX)
    best = pairs.groupBy(*id_cols).agg(
        F.min(F.when(eligible, F.struct(F.col("sq_dist").alias("d"),
                                        F.col("cluster_id").alias("k")))).alias("_best"),
        F.min("codebook_id").alias("_book"),
    )
    out = points.join(best, id_cols, "left")
    return (out.withColumn("codebook_id", F.col("_book"))
            .withColumn("cluster_id", F.coalesce(F.col("_best.k"), F.lit(-1)).cast("int"))
            .withColumn("sq_dist", F.col("_best.d"))
            .drop("_best", "_book"))


def _assign_join(points: DataFrame, centroids: DataFrame, key: str, features: str,
                 precision: str, id_cols: list[str] | None) -> DataFrame:
    if not id_cols:
        raise ValueError("the join strategy needs id_cols that identify a point")
    dim = centroids.groupBy(key).agg(F.min(F.size("centroid")).alias("_dim"))
    usable = points.join(F.broadcast(dim), key).where(F.size(features) == F.col("_dim"))
    pairs = pairwise_distances(usable.drop("_dim"), centroids, key=key, features=features,
                               precision=precision).select(*id_cols, "codebook_id",
                                                            "cluster_id", "sq_dist")
    books = centroids.select(key, "codebook_id").distinct()
    out = nearest_from_distances(pairs, points, id_cols)
    return (out.drop("codebook_id").join(F.broadcast(books), key, "left")
            .select(*points.columns, "codebook_id", "cluster_id", "sq_dist"))


def _assign_in_blocks(points: DataFrame, centroids: DataFrame, key: str, features: str,
                      precision: str, values: int) -> DataFrame:
    """One pass over the points for every block of about half the broadcast budget.

    Centroids are dealt to blocks by hash. The points are written to the shared folder between
    passes: passes left in one plan would run in one worker, which would then hold all blocks.
    """
    blocks = max(1, math.ceil(2 * values / MAX_BROADCAST_VALUES))
    number = F.pmod(F.xxhash64(key, "cluster_id"), F.lit(blocks))
    label = F.struct(F.col("sq_dist").alias("d"), F.col("cluster_id").alias("k"))
    out = points.withColumns({"_best": F.lit(None).cast("struct<d:double,k:int>"),
                              "_book": F.lit(None).cast("bigint")})
    for block in range(blocks):
        if block:
            out = kept_table(out, "labelled-by-block")
        books = collect_codebooks(centroids.where(number == block), key,
                                  values=values // blocks)
        # Structs compare by distance, then by cluster id, and least() skips nulls.
        out = _assign_arrow(out, books, key, features, precision).withColumns({
            "_best": F.least("_best", F.when(F.col("cluster_id") >= 0, label)),
            "_book": F.coalesce("_book", "codebook_id")}).select(*points.columns, "_best", "_book")
    return out.select(*points.columns, F.col("_book").alias("codebook_id"),
                      F.coalesce("_best.k", F.lit(-1)).alias("cluster_id"),
                      F.col("_best.d").alias("sq_dist"))


def assign_nearest(points: DataFrame, centroids: DataFrame, *, key: str = "collection_id",
                   features: str = "features", precision: str = "float64",
                   strategy: str = "auto", id_cols: list[str] | None = None) -> DataFrame:
    """Label every row of ``points`` with its nearest centroid.

    ``centroids`` has ``key, codebook_id, cluster_id, centroid`` (usable
    codebooks only, at most one per key). Returns the input columns plus
    ``codebook_id`` (null for keys without a codebook), ``cluster_id`` and
    ``sq_dist``. ``id_cols`` is needed only by the ``join`` strategy.
    """
    _check_precision(precision)
    if strategy not in ("auto", "unrolled", "arrow", "pairs", "join", "array", "blocks"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "join":
        return _assign_join(points, centroids, key, features, precision, id_cols)
    if strategy == "array":
        return _assign_array(points, centroids, key, features, precision)
    values = None
    if strategy in ("auto", "pairs", "blocks"):
        _, values = codebook_size(centroids)
        large = values > MAX_BROADCAST_VALUES and not points.isStreaming
        if large or strategy == "blocks":
            return _assign_in_blocks(points, centroids, key, features, precision, values)
    if strategy == "pairs":
        return _assign_pairs(points, centroids, key, features, precision)
    books = collect_codebooks(centroids, key, values=values)
    if strategy == "unrolled":
        return _assign_unrolled(points, books, key, features, precision)
    return _assign_arrow(points, books, key, features, precision)


def _assign_array(points: DataFrame, centroids: DataFrame, key: str, features: str,
                  precision: str) -> DataFrame:
    """Higher-order functions over each key's codebook, joined in as one row per key.

    ``array_min`` over the eligible ``(d, k)`` structs gives the smallest
    distance and, on ties, the lower id. Spark interprets higher-order
    functions rather than generating code for them, so this is the plain
    statement of the rule, for small inputs and cross-checks.
    """
    values = codebook_size(centroids)[1]
    if values > MAX_BROADCAST_VALUES:
        raise ValueError(f"codebooks hold {values} values, over the broadcast limit")
    books = centroids.groupBy(key).agg(
        F.min("codebook_id").alias("_book"),
        F.sort_array(F.collect_list(F.struct(F.col("cluster_id").alias("k"),
                                             F.col("centroid").alias("c")))).alias("_cents"))
    f = F.col(features)
    scored = F.transform("_cents", lambda c: F.struct(
        squared_distance(f, c["c"], precision).alias("d"), c["k"].alias("k")))
    best = F.array_min(F.filter(scored, lambda x: x["d"] < F.lit(FLT_MAX)))
    joined = points.join(F.broadcast(books), key, "left").withColumn("_best", best)
    return joined.select(*points.columns, F.col("_book").alias("codebook_id"),
                         F.coalesce(F.col("_best.k"), F.lit(-1)).cast("int").alias("cluster_id"),
                         F.col("_best.d").alias("sq_dist"))


def assign_nearest_columns(df: DataFrame, feature_cols: list[str], centroids: DataFrame, *,
                           key: str = "collection_id", precision: str = "float64",
                           strategy: str = "auto",
                           id_cols: list[str] | None = None) -> DataFrame:
    """Nearest-centroid labels for column-layout rows, one column per dimension.

    The columns, in the given order, are the vector; a null in any of them
    makes the row unusable (-1). Returns ``df`` plus ``codebook_id``,
    ``cluster_id`` and ``sq_dist``.
    """
    tmp = df.withColumn("_vector", F.array(*[F.col(c).cast("float") for c in feature_cols]))
    return assign_nearest(tmp, centroids, key=key, features="_vector", precision=precision,
                          strategy=strategy, id_cols=id_cols).drop("_vector")


def assign_with_books(points: DataFrame, books: dict, *, key: str = "collection_id",
                      features: str = "features", precision: str = "float64",
                      bound: float = FLT_MAX) -> DataFrame:
    """Label against codebooks already held on the driver (see ``collect_codebooks``).

    Iterative jobs (k-means rounds) keep their small, changing centroid sets
    here and broadcast each round's copy. ``bound`` is the eligibility limit.
    """
    _check_precision(precision)
    return _assign_arrow(points, books, key, features, precision, bound)


PROFILE_TYPE = ("struct<codebook_id:bigint,nearest:array<struct<d:double,k:int>>,"
                "tied:int>")


def nearest_centroids(points: DataFrame, centroids: DataFrame, top: int, *,
                      key: str = "collection_id", features: str = "features",
                      precision: str = "float64") -> DataFrame:
    """Add ``codebook_id``, ``nearest`` (up to ``top`` eligible ``(d, k)`` structs,
    nearest first, ties to the lower id) and ``tied`` (centroids sharing the
    smallest distance) to every row.

    The codebooks (size checked) are broadcast and each Arrow batch is ranked
    with NumPy, so no row meets a shuffle and the list stays ``top`` long
    however large K is. Unusable vectors get an empty list and ``tied`` 0.
    """
    _check_precision(precision)
    books = collect_codebooks(centroids, key)
    shared = points.sparkSession.sparkContext.broadcast(books)
    profile = arrow_profile_udf(shared, top, precision, PROFILE_TYPE)
    tmp = points.withColumn("_prof", profile(F.col(key), F.col(features)))
    return (tmp.withColumn("codebook_id", F.col("_prof.codebook_id"))
            .withColumn("nearest", F.col("_prof.nearest"))
            .withColumn("tied", F.col("_prof.tied"))
            .drop("_prof"))
