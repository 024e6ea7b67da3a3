"""Lloyd's k-means, k-means++ seeding and centroid means, as Spark jobs.

The points stay distributed; only the centroid sets (bounded by the number of
keys x K x D) live on the driver between rounds. One round is one pass in
which every task labels its points with NumPy (that round's centroids
broadcast) and emits only per-cluster counts and sums, which Spark adds up. Several
independent fits (one per collection, or one per k) run in the same passes,
told apart by a key column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voronoi.functions.vectors import FLT_MAX
from voronoi.operators.assign import assign_with_books

Books = dict  # key -> (codebook_id, cluster_ids int32[K], centroids float64[K, D])


def mean_columns(features: str, max_dim: int) -> list[Column]:
    """Per-dimension means in double, for vectors of up to ``max_dim`` elements."""
    return [F.avg(F.get(F.col(features), d).cast("double")).alias(f"_m{d}")
            for d in range(max_dim)]


def mean_vector(dim: Column, max_dim: int) -> Column:
    """The first ``dim`` of the ``mean_columns`` as one ``ARRAY<DOUBLE>``."""
    return F.slice(F.array(*[F.col(f"_m{d}") for d in range(max_dim)]), F.lit(1), dim)


def max_dim(books: Books) -> int:
    return max((c.shape[1] for _, _, c in books.values()), default=0)


def cluster_means_pass(points: DataFrame, books: Books, *, key: str = "collection_id",
                       features: str = "features", bound: float = FLT_MAX) -> dict:
    """``{(key, cluster_id): (members, mean)}`` in one pass over ``points``.

    Each task labels its vectors against the broadcast codebooks with NumPy
    and emits only per-cluster counts and coordinate sums; Spark adds those up
    per (key, cluster, dimension), so the shuffle is a few rows per cluster
    and task, not a row per point.
    """
    from voronoi.functions.nearest import cluster_sums_batches

    # Keys travel as strings, whatever their type (collection ids, or k values).
    original = {str(k): k for k in books}
    shared = points.sparkSession.sparkContext.broadcast({str(k): b for k, b in books.items()})

    def partial(batches):
        return cluster_sums_batches(batches, shared.value, key, features, "float64", bound)

    parts = points.select(F.col(key).cast("string").alias(key), features).mapInArrow(
        partial, "key string, cluster_id int, n bigint, sums array<double>")
    cells = parts.select("key", "cluster_id", "n", F.posexplode("sums").alias("d", "s"))
    rows = (cells.groupBy("key", "cluster_id", "d")
            .agg(F.sum(F.when(F.col("d") == 0, F.col("n"))).alias("n"), F.sum("s").alias("s"))
            .toArrow().sort_by([(c, "ascending") for c in ("key", "cluster_id", "d")]))
    # Every cluster's sums stand together, beginning with dimension 0.
    first = np.flatnonzero(rows.column("d").to_numpy() == 0)
    heads = rows.take(first)
    sums = np.split(rows.column("s").to_numpy(), first[1:])
    return {(original[k], cid): (n, total / n) for k, cid, n, total in zip(
        heads.column("key").to_pylist(), heads.column("cluster_id").to_pylist(),
        heads.column("n").to_pylist(), sums, strict=False)}


def update_books(books: Books, means: dict) -> tuple[Books, dict, dict]:
    """New centroids (members' means; an empty cluster keeps its centroid).

    Returns ``(books, members, shifts)`` with ``members`` and ``shifts`` keyed
    by ``(key, cluster_id)``; a shift is the squared distance moved.
    """
    new_books, members, shifts = {}, {}, {}
    for key, (book_id, ids, cents) in books.items():
        nxt = cents.copy()
        for i, cid in enumerate(ids.tolist()):
            n, mean = means.get((key, cid), (0, None))
            members[(key, cid)] = n
            if n and mean is not None and mean.shape[0] == cents.shape[1]:
                nxt[i] = mean
            diff = nxt[i] - cents[i]
            shifts[(key, cid)] = float(np.sum(diff * diff)) if cents.shape[1] else 0.0
        new_books[key] = (book_id, ids, nxt)
    return new_books, members, shifts


def lloyd(points: DataFrame, books: Books, rounds: int, *, key: str = "collection_id",
          features: str = "features", tol: float | None = None, bound: float = FLT_MAX):
    """Run up to ``rounds`` Lloyd iterations for every key in ``books``.

    With ``tol``, a key stops after the first round in which every centroid
    moved by a squared distance below ``tol``. Returns ``(books, members,
    rounds_run, last_used)``: final centroids, members in each key's last
    labelling, rounds run per key, and the centroids that last labelling used.
    """
    live = dict(books)
    done: Books = {}
    members: dict = {}
    last_used: Books = {}
    rounds_run = {k: 0 for k in books}
    for _ in range(rounds):
        if not live:
            break
        subset = points.where(F.col(key).isin(list(live)))
        means = cluster_means_pass(subset, live, key=key, features=features, bound=bound)
        last_used.update(live)
        live, round_members, shifts = update_books(live, means)
        members.update(round_members)
        for k in list(live):
            rounds_run[k] += 1
            if tol is not None and all(v < tol for (kk, _), v in shifts.items() if kk == k):
                done[k] = live.pop(k)
    done.update(live)
    return done, members, rounds_run, last_used


def books_to_rows(books: Books, key: str):
    """Rows ``(key, cluster_id, centroid)`` of a set of codebooks."""
    for k, (_, ids, cents) in books.items():
        for cid, c in zip(ids.tolist(), cents.tolist()):
            yield {key: k, "cluster_id": int(cid), "centroid": [float(v) for v in c]}


def uniform01(seed: int, *cols) -> Column:
    """A uniform number in (0, 1) from a hash of the seed and the columns."""
    scale = 1 << 52
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(scale))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(scale))


def kmeans_plus_plus(points: DataFrame, ks: dict, *, key: str = "collection_id",
                     features: str = "features", id_col: str = "point_id",
                     seed: int = 42) -> Books:
    """Seeded k-means++ starting centroids for every key, ``ks[key]`` of them.

    The first centroid is drawn uniformly; each next one with probability
    proportional to the squared distance to the nearest centroid chosen so far
    (weighted sampling by the largest ``log(u) / w``, one aggregate per round).
    A key runs out early when every remaining point coincides with a centroid.
    """
    u0 = uniform01(seed, F.lit(0), F.col(id_col))
    first = (points.where(F.col(key).isin(list(ks)))
             .groupBy(key).agg(F.max_by(F.col(features), u0).alias("_c")).collect())
    books: Books = {}
    for r in first:
        c = np.array(r["_c"], dtype=np.float64)[None, :]
        books[r[key]] = (0, np.array([0], dtype=np.int32), c)
    for i in range(1, max(ks.values(), default=0)):
        live = {k: b for k, b in books.items() if b[1].shape[0] == i and ks.get(k, 0) > i}
        if not live:
            break
        subset = points.where(F.col(key).isin(list(live)))
        dist = assign_with_books(subset, live, key=key, features=features, bound=float("inf"))
        u = uniform01(seed, F.lit(i), F.col(id_col))
        score = F.when(F.col("sq_dist") > 0, F.log(u) / F.col("sq_dist"))
        picked = (dist.where(score.isNotNull())
                  .groupBy(key).agg(F.max_by(F.col(features), score).alias("_c")).collect())
        for r in picked:
            bid, ids, cents = books[r[key]]
            books[r[key]] = (bid, np.append(ids, np.int32(i)),
                             np.vstack([cents, np.array(r["_c"], dtype=np.float64)]))
    return books


def inertia_by_key(points: DataFrame, books: Books, *, key: str, features: str = "features",
                   bound: float = FLT_MAX) -> dict:
    """Sum of each point's squared distance to its nearest eligible centroid, per key."""
    labelled = assign_with_books(points.where(F.col(key).isin(list(books))), books, key=key,
                                 features=features, bound=bound)
    rows = labelled.groupBy(key).agg(F.sum("sq_dist").alias("_i")).collect()
    return {r[key]: r["_i"] for r in rows}


__all__ = ["FLT_MAX", "max_dim", "cluster_means_pass", "update_books", "lloyd", "kmeans_plus_plus",
           "inertia_by_key", "books_to_rows", "mean_columns", "mean_vector", "uniform01"]
