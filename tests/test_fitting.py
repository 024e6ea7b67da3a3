"""k-means and the nearest-centroid classifier against a NumPy brute force.

The brute force reads the small store with DuckDB, picks the active codebooks
with the same statement the SQL tests use, and runs the textbook loops.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from compare import duck

from voronoi.plans import training
from voronoi.plans.sql_statements import ACTIVE_CODEBOOK_SQL
from voronoi.streaming import jobs as streams

FLT_MAX = 3.4028234663852886e38


def _active_books(con) -> dict:
    rows = con.execute("WITH " + ACTIVE_CODEBOOK_SQL + """
        SELECT collection_id, cluster_id, centroid FROM cents
        ORDER BY collection_id, cluster_id""").fetchall()
    books: dict = {}
    for key, cid, cent in rows:
        books.setdefault(key, ([], []))
        books[key][0].append(cid)
        books[key][1].append([np.nan if v is None else v for v in cent])
    return {k: (np.array(ids), np.array(c, dtype=np.float64)) for k, (ids, c) in books.items()}


def _training_points(con) -> dict:
    rows = con.execute("""
        SELECT DISTINCT ON (point_id) p.point_id, p.collection_id, p.features, c.dim
        FROM point_vectors p JOIN collections c USING (collection_id)
        ORDER BY point_id""").fetchall()
    pts: dict = {}
    for pid, key, f, dim in rows:
        if f is None or len(f) != dim or any(v is None for v in f):
            continue
        v = np.array(f, dtype=np.float32).astype(np.float64)
        if not np.all(np.isfinite(v)):
            continue
        pts.setdefault(key, ([], []))
        pts[key][0].append(pid)
        pts[key][1].append(v)
    return {k: (np.array(ids), np.vstack(vs)) for k, (ids, vs) in pts.items()}


def _label(x: np.ndarray, c: np.ndarray):
    d = np.zeros((x.shape[0], c.shape[0]))
    for j in range(x.shape[1]):
        d += (x[:, j:j + 1] - c[None, :, j]) ** 2
    d = np.where(d < FLT_MAX, d, np.inf)
    best = d.argmin(axis=1)
    dist = d[np.arange(len(x)), best]
    return np.where(np.isfinite(dist), best, -1), dist


def _lloyd(x, c, rounds, tol=None):
    c = c.copy()
    members = None
    ran = 0
    for _ in range(rounds):
        lab, _ = _label(x, c)
        used = c.copy()
        members = np.array([(lab == i).sum() for i in range(len(c))])
        for i in range(len(c)):
            if members[i]:
                c[i] = x[lab == i].mean(axis=0)
        ran += 1
        shift = ((c - used) ** 2).sum(axis=1)
        if tol is not None and np.all(shift < tol):
            break
    return c, members, ran, used


@pytest.fixture(scope="module")
def fixture_data(small_dir):
    con = duck(small_dir)
    return _active_books(con), _training_points(con)


@pytest.mark.parametrize("store", ["small_dir", "odd_dir"])
def test_lloyd_fit(spark, request, store):
    base = request.getfixturevalue(store)
    con = duck(base)
    books, pts = _active_books(con), _training_points(con)
    got = {(r["collection_id"], r["cluster_id"]): r
           for r in training.kmeans_lloyd_fit(spark, base).collect()}
    assert len(got) == sum(len(ids) for ids, _ in books.values())
    for key, (ids, c0) in books.items():
        x = pts[key][1] if key in pts else np.zeros((0, c0.shape[1]))
        c, members, _, _ = _lloyd(x, c0, 10)
        for i, cid in enumerate(ids):
            r = got[(key, int(cid))]
            assert r["members"] == members[i]
            assert np.allclose(np.array(r["centroid"], dtype=np.float64), c[i],
                               rtol=1e-9, atol=1e-9, equal_nan=True), (key, cid)


def test_update_step(spark, small_dir, fixture_data):
    books, pts = fixture_data
    got = {(r["collection_id"], r["cluster_id"]): r
           for r in training.kmeans_update_step(spark, small_dir).collect()}
    for key, (ids, c0) in books.items():
        x = pts[key][1] if key in pts else np.zeros((0, c0.shape[1]))
        c, members, _, _ = _lloyd(x, c0, 1)
        for i, cid in enumerate(ids):
            r = got[(key, int(cid))]
            assert r["members"] == members[i]
            assert np.allclose(r["centroid"], c[i], rtol=1e-9, atol=1e-9, equal_nan=True)


def test_until_converged(spark, small_dir, fixture_data):
    books, pts = fixture_data
    got = {(r["collection_id"], r["cluster_id"]): r
           for r in training.kmeans_until_converged(spark, small_dir).collect()}
    for key, (ids, c0) in books.items():
        x = pts[key][1] if key in pts else np.zeros((0, c0.shape[1]))
        c, _, ran, used = _lloyd(x, c0, 50, tol=1e-10)
        lab, _ = _label(x, used)
        for i, cid in enumerate(ids):
            r = got[(key, int(cid))]
            assert r["rounds"] == ran, key
            inertia = float(((x[lab == i] - c[i]) ** 2).sum())
            assert np.isclose(r["inertia"], inertia, rtol=1e-9, atol=1e-9)
            assert np.allclose(r["centroid"], c[i], rtol=1e-9, atol=1e-9, equal_nan=True)


def test_elbow_sweep(spark, small_dir, fixture_data):
    _, pts = fixture_data
    ids, x = pts["catalog-main"]
    x = x[np.argsort(ids)]
    got = {r["k"]: r["inertia"] for r in training.kmeans_elbow_sweep(spark, small_dir).collect()}
    assert sorted(got) == list(range(2, 13))
    for k in range(2, 13):
        c, _, _, _ = _lloyd(x, x[:k].copy(), 20)
        _, dist = _label(x, c)
        assert np.isclose(got[k], dist.sum(), rtol=1e-9), k


def test_elbow_sweep_keeps_large_coordinates_and_every_k(spark, tmp_path):
    """Made-up points: fewer than the largest k, one far beyond the range of squared floats."""
    from voronoi.sources.tables import SCHEMAS
    vectors = [[float(i)] * 8 for i in range(5)] + [[2e19] + [0.0] * 7]
    rows = [(i, "catalog-main", f"itm-{i}", v, None, None, None) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMAS["point_vectors"]).write.parquet(
        f"{tmp_path}/point_vectors.parquet")
    got = {r["k"]: r["inertia"] for r in training.kmeans_elbow_sweep(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(2, 13))
    x = np.array(vectors, dtype=np.float32).astype(np.float64)
    c = x[:2].copy()
    for _ in range(20):
        near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
        c = np.array([x[near == i].mean(0) if (near == i).any() else c[i] for i in range(2)])
    assert np.isclose(got[2], ((x[:, None] - c) ** 2).sum(2).min(1).sum(), rtol=1e-9)
    assert all(got[k] == 0 for k in range(6, 13))


def test_plus_plus_init_is_seeded_and_picks_points(spark, small_dir, fixture_data):
    books, pts = fixture_data
    first = training.kmeans_plus_plus_init(spark, small_dir).collect()
    again = training.kmeans_plus_plus_init(spark, small_dir).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    for r in first:
        x = pts[r["collection_id"]][1]
        assert np.any(np.all(x == np.array(r["centroid"]), axis=1))
    for key, (ids, _) in books.items():
        n = sum(1 for r in first if r["collection_id"] == key)
        distinct = len({tuple(v) for v in pts[key][1]}) if key in pts else 0
        assert n == min(len(ids), distinct)


def test_mini_batch_kmeans_shape(spark, small_dir, fixture_data):
    books, pts = fixture_data
    rows = streams.mini_batch_kmeans(spark, small_dir).collect()
    assert len(rows) == sum(len(ids) for ids, _ in books.values())
    for key, (ids, c0) in books.items():
        mine = [r for r in rows if r["collection_id"] == key]
        n = len(pts[key][0]) if key in pts else 0
        assert sum(r["members"] for r in mine) == n
        c = np.array([r["centroid"] for r in sorted(mine, key=lambda r: r["cluster_id"])])
        _, d_new = _label(pts[key][1], c) if n else (None, np.zeros(0))
        _, d_old = _label(pts[key][1], c0) if n else (None, np.zeros(0))
        # Moving centroids toward their members never makes the fit much worse.
        assert d_new.sum() <= d_old.sum() * 1.05 + 1e-9


def _norm(s):
    if s is None:
        return None
    v = unicodedata.normalize("NFC", s.strip()).lower()
    return v or None


def _clean_labels(con) -> dict:
    by_point: dict = {}
    for pid, label in con.execute("SELECT point_id, class_label FROM point_classes").fetchall():
        v = _norm(label)
        if v is not None:
            by_point.setdefault(pid, set()).add(v)
    return {p: next(iter(s)) for p, s in by_point.items() if len(s) == 1}


@pytest.mark.parametrize("store", ["small_dir", "odd_dir"])
def test_classifier(spark, request, store):
    small_dir = request.getfixturevalue(store)
    pts = _training_points(duck(small_dir))
    clean = _clean_labels(duck(small_dir))
    fitted = {(r["collection_id"], r["class_label"]): r
              for r in training.class_centroids_fit(spark, small_dir).collect()}
    want: dict = {}
    for key, (ids, x) in pts.items():
        for pid, v in zip(ids, x):
            if int(pid) in clean:
                want.setdefault((key, clean[int(pid)]), []).append(v)
    assert set(fitted) == set(want)
    for k, vs in want.items():
        assert fitted[k]["members"] == len(vs)
        assert np.allclose(fitted[k]["centroid"], np.mean(vs, axis=0), rtol=1e-9, atol=1e-12)

    got = {r["point_id"]: r["predicted"] for r in
           training.class_predict(spark, small_dir).collect()}
    for key, (ids, x) in pts.items():
        names = sorted(n for (kk, n) in want if kk == key)
        if not names:
            assert not any(int(p) in got for p in ids)
            continue
        c = np.array([np.mean(want[(key, n)], axis=0) for n in names])
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        for pid, j in zip(ids, d.argmin(axis=1)):
            if int(pid) not in clean:
                assert got[int(pid)] == names[j]


def test_holdout_accuracy(spark, small_dir, fixture_data):
    _, pts = fixture_data
    clean = _clean_labels(duck(small_dir))
    got = {r["collection_id"]: r for r in
           training.class_holdout_accuracy(spark, small_dir).collect()}
    for key, (ids, x) in pts.items():
        lab = [(int(p), v) for p, v in zip(ids, x) if int(p) in clean]
        train = [(p, v) for p, v in lab if p % 5 != 0]
        test = [(p, v) for p, v in lab if p % 5 == 0]
        if not test:
            assert key not in got
            continue
        names = sorted({clean[p] for p, _ in train})
        correct = 0
        if names:
            c = np.array([np.mean([v for p, v in train if clean[p] == n], axis=0) for n in names])
            for p, v in test:
                correct += names[int(((c - v) ** 2).sum(axis=1).argmin())] == clean[p]
        assert (got[key]["tested"], got[key]["correct"]) == (len(test), correct), key
