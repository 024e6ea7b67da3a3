"""NumPy kernel for the nearest-centroid search inside an Arrow batch.

This is the small per-batch helper behind the ``arrow`` labelling strategy:
Spark partitions the points, ships each task a broadcast copy of the (size
checked) codebooks, and this function labels one Arrow batch at a time.

Distances follow the labelling rules exactly: the sum runs over dimensions in
ascending order, in double from the float values (or in float at every step
for ``float32``); only distances strictly below FLT_MAX are eligible; the
smallest wins and ties go to the lower cluster id; nothing eligible gives -1.
"""

import numpy as np
import pyarrow as pa

FLT_MAX = 3.4028234663852886e38

# Rows per block times centroids: bounds the temporary distance matrix.
_BLOCK_CELLS = 1 << 21


def nearest_block(x: np.ndarray, c: np.ndarray, precision: str = "float64",
                  bound: float = FLT_MAX):
    """Index of the nearest row of ``c`` for every row of ``x``.

    ``x`` is (m, D) float32 and ``c`` is (K, D). Only distances strictly below
    ``bound`` are eligible. Returns ``(index, dist, found)``; ``index`` refers
    to rows of ``c`` (ties to the lower row).
    """
    m, dim = x.shape
    k = c.shape[0]
    index = np.full(m, -1, dtype=np.int64)
    dist = np.full(m, np.nan, dtype=np.float64)
    found = np.zeros(m, dtype=bool)
    if k == 0 or m == 0:
        return index, dist, found
    if precision == "float64":
        xt, ct = x.astype(np.float64), c.astype(np.float64)
    else:
        xt, ct, bound = x.astype(np.float32), c.astype(np.float32), np.float32(bound)
    step = max(1, _BLOCK_CELLS // k)
    with np.errstate(over="ignore", invalid="ignore"):
        for lo in range(0, m, step):
            hi = min(m, lo + step)
            acc = np.zeros((hi - lo, k), dtype=xt.dtype)
            for d in range(dim):
                diff = xt[lo:hi, d:d + 1] - ct[None, :, d]
                acc += diff * diff
            eligible = acc < bound
            masked = np.where(eligible, acc, np.inf)
            best = np.argmin(masked, axis=1)
            best_d = masked[np.arange(hi - lo), best]
            ok = best_d < bound
            index[lo:hi] = np.where(ok, best, -1)
            dist[lo:hi] = best_d.astype(np.float64)
            found[lo:hi] = ok
    return index, dist, found


def _vectors_by_key(keys: pa.Array, feats: pa.Array, books: dict):
    """``(key, members, rows, x)`` for every key of the batch that has a codebook.

    ``members`` are all rows of the key, ``rows`` those whose vector has the
    codebook's length, and ``x`` holds their vectors, with NaN for null elements.
    """
    if isinstance(feats, pa.ChunkedArray):
        feats = feats.combine_chunks()
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    offsets = feats.offsets.to_numpy()
    lengths = offsets[1:] - offsets[:-1]
    present = ~feats.is_null().to_numpy(zero_copy_only=False)
    values = feats.values.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    code_ok = ~encoded.indices.is_null().to_numpy(zero_copy_only=False)
    for j, key in enumerate(encoded.dictionary.to_pylist()):
        if key not in books:
            continue
        dim = books[key][2].shape[1]
        members = code_ok & (codes == j)
        rows = np.nonzero(members & present & (lengths == dim))[0]
        yield key, np.nonzero(members)[0], rows, \
            values[offsets[rows][:, None] + np.arange(dim)[None, :]]


def label_arrow_batch(keys: pa.Array, feats: pa.Array, books: dict, precision: str,
                      bound: float = FLT_MAX) -> pa.Array:
    """Label one Arrow batch of ``(key, features)`` against per-key codebooks.

    ``books`` maps a key to ``(codebook_id, cluster_ids, centroids)`` with the
    cluster ids ascending. Returns ``struct<codebook_id, cluster_id, sq_dist>``.
    """
    n = len(keys)
    codebook = np.zeros(n, dtype=np.int64)
    has_book = np.zeros(n, dtype=bool)
    label = np.full(n, -1, dtype=np.int32)
    dist = np.zeros(n, dtype=np.float64)
    found = np.zeros(n, dtype=bool)

    for key, members, rows, x in _vectors_by_key(keys, feats, books):
        book_id, ids, cents = books[key]
        codebook[members] = book_id
        has_book[members] = True
        idx, d, ok = nearest_block(x, cents, precision, bound)
        label[rows] = np.where(ok, ids[np.maximum(idx, 0)], -1)
        dist[rows] = d
        found[rows] = ok

    return pa.StructArray.from_arrays(
        [pa.array(codebook, mask=~has_book), pa.array(label), pa.array(dist, mask=~found)],
        names=["codebook_id", "cluster_id", "sq_dist"],
    )


def nearest_few_block(x: np.ndarray, c: np.ndarray, top: int, precision: str = "float64",
                      bound: float = FLT_MAX):
    """The ``top`` nearest eligible rows of ``c`` for every row of ``x``, and ties.

    Returns ``(order, dist, eligible, tied)``: ``order`` and ``dist`` are
    (m, top) with rows of ``c`` nearest first (ties to the lower row),
    ``eligible`` counts eligible centroids per point and ``tied`` how many
    share the smallest distance.
    """
    m, dim = x.shape
    k = c.shape[0]
    width = min(top, k)
    order = np.zeros((m, width), dtype=np.int64)
    dist = np.zeros((m, width), dtype=np.float64)
    eligible = np.zeros(m, dtype=np.int64)
    tied = np.zeros(m, dtype=np.int64)
    if k == 0 or m == 0:
        return order, dist, eligible, tied
    if precision == "float64":
        xt, ct = x.astype(np.float64), c.astype(np.float64)
    else:
        xt, ct, bound = x.astype(np.float32), c.astype(np.float32), np.float32(bound)
    step = max(1, _BLOCK_CELLS // k)
    with np.errstate(over="ignore", invalid="ignore"):
        for lo in range(0, m, step):
            hi = min(m, lo + step)
            acc = np.zeros((hi - lo, k), dtype=xt.dtype)
            for d in range(dim):
                diff = xt[lo:hi, d:d + 1] - ct[None, :, d]
                acc += diff * diff
            ok = acc < bound
            masked = np.where(ok, acc, np.inf).astype(np.float64)
            idx = np.argsort(masked, axis=1, kind="stable")[:, :width]
            order[lo:hi] = idx
            dist[lo:hi] = np.take_along_axis(masked, idx, axis=1)
            eligible[lo:hi] = ok.sum(axis=1)
            best = masked[:, :1] if width == 0 else dist[lo:hi, :1]
            tied[lo:hi] = np.where(eligible[lo:hi] > 0, (masked == best).sum(axis=1), 0)
    return order, dist, eligible, tied


def profile_arrow_batch(keys: pa.Array, feats: pa.Array, books: dict, top: int,
                        precision: str, bound: float = FLT_MAX) -> pa.Array:
    """``struct<codebook_id, nearest: array<struct<d, k>>, tied>`` for one Arrow batch.

    ``nearest`` holds up to ``top`` eligible centroids, nearest first;
    unusable vectors get an empty list and ``tied`` 0.
    """
    n = len(keys)
    codebook = np.zeros(n, dtype=np.int64)
    has_book = np.zeros(n, dtype=bool)
    tied = np.zeros(n, dtype=np.int32)
    counts = np.zeros(n, dtype=np.int64)
    near_d = np.zeros((n, top), dtype=np.float64)
    near_k = np.zeros((n, top), dtype=np.int32)
    for key, members, rows, x in _vectors_by_key(keys, feats, books):
        book_id, ids, cents = books[key]
        codebook[members] = book_id
        has_book[members] = True
        order, dist, eligible, t = nearest_few_block(x, cents, top, precision, bound)
        tied[rows] = t
        width = order.shape[1]
        counts[rows] = np.minimum(eligible, width)
        near_d[rows, :width] = dist
        near_k[rows, :width] = ids[order]
    kept = np.arange(top)[None, :] < counts[:, None]
    flat_d = near_d[kept]
    flat_k = near_k[kept]
    offs = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    inner = pa.StructArray.from_arrays([pa.array(flat_d, pa.float64()),
                                        pa.array(flat_k, pa.int32())], names=["d", "k"])
    nearest = pa.ListArray.from_arrays(pa.array(offs, pa.int32()), inner)
    return pa.StructArray.from_arrays(
        [pa.array(codebook, mask=~has_book), nearest, pa.array(tied)],
        names=["codebook_id", "nearest", "tied"])


def arrow_profile_udf(shared_books, top: int, precision: str, return_type: str,
                      bound: float = FLT_MAX):
    """Scalar Arrow UDF ``(key, features) -> profile struct`` over broadcast codebooks."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(return_type)
    def profile(keys: pa.Array, feats: pa.Array) -> pa.Array:
        return profile_arrow_batch(keys, feats, shared_books.value, top, precision, bound)

    # Evaluated once per row; see arrow_label_udf.
    return profile.asNondeterministic()


def cluster_sums_batches(batches, books: dict, key: str, features: str, precision: str,
                         bound: float = FLT_MAX):
    """Per-partition member counts and coordinate sums of every cluster.

    Consumes the Arrow record batches of one partition, labels every usable
    vector against its key's codebook and yields one record batch of
    ``(key, cluster_id, n, sums)``: rows with no eligible centroid are left
    out, sums are in double from the float values.
    """
    acc: dict = {}
    for batch in batches:
        for k, _, _, x in _vectors_by_key(batch.column(key), batch.column(features), books):
            _, ids, cents = books[k]
            idx, _, found = nearest_block(x, cents, precision, bound)
            if not found.any():
                continue
            n = np.bincount(idx[found], minlength=len(ids))
            sums = np.zeros((len(ids), x.shape[1]), dtype=np.float64)
            np.add.at(sums, idx[found], x[found].astype(np.float64))
            if k in acc:
                acc[k][0][:] += n
                acc[k][1][:] += sums
            else:
                acc[k] = (n, sums)
    out_k, out_c, out_n, out_s = [], [], [], []
    for k, (n, sums) in acc.items():
        ids = books[k][1]
        for i in np.nonzero(n)[0]:
            out_k.append(k)
            out_c.append(int(ids[i]))
            out_n.append(int(n[i]))
            out_s.append(sums[i].tolist())
    yield pa.RecordBatch.from_arrays(
        [pa.array(out_k, pa.string()), pa.array(out_c, pa.int32()),
         pa.array(out_n, pa.int64()), pa.array(out_s, pa.list_(pa.float64()))],
        names=["key", "cluster_id", "n", "sums"])


def codebook_score_batches(batches, books: dict, key: str, features: str):
    """Per-partition results of labelling every vector with each codebook of its key.

    ``books`` maps a key to a list of ``(codebook_id, cluster_ids, centroids)``. Yields one record batch of
    ``(codebook_id, cluster_id, n, total)``: members and their summed squared
    distances, with ``cluster_id`` -1 for the vectors that the codebook cannot label.
    """
    scores: dict = {}
    # All codebooks of a key have the same vector length, so the first one tells it.
    lengths = {k: found[0] for k, found in books.items()}
    for batch in batches:
        for k, members, _, x in _vectors_by_key(batch.column(key), batch.column(features), lengths):
            for book_id, ids, cents in books[k]:
                index, dist, found = nearest_block(x, cents)
                place = np.where(found, index, len(ids))
                n = np.bincount(place, minlength=len(ids) + 1)
                n[-1] = len(members) - found.sum()
                total = np.bincount(place, np.where(found, dist, 0), minlength=len(ids) + 1)
                old = scores.get(book_id, (0, 0, None))
                scores[book_id] = old[0] + n, old[1] + total, np.append(ids, -1)
    rows = [(book_id, n, total, ids) for book_id, (n, total, ids) in scores.items()]
    columns = [np.concatenate([part(r) for r in rows]) if rows else [] for part in (
        lambda r: np.full(len(r[3]), r[0]), lambda r: r[3], lambda r: r[1], lambda r: r[2])]
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                     names=["codebook_id", "cluster_id", "n", "total"])


def precision_pair_batch(keys: pa.Array, feats: pa.Array, books: dict) -> pa.Array:
    """``struct<cluster_double, cluster_float>`` for one Arrow batch: the label in
    double arithmetic and in float arithmetic, from one read of the vectors."""
    n = len(keys)
    double = np.full(n, -1, dtype=np.int32)
    single = np.full(n, -1, dtype=np.int32)
    for key, _, rows, x in _vectors_by_key(keys, feats, books):
        _, ids, cents = books[key]
        for out, precision in ((double, "float64"), (single, "float32")):
            idx, _, ok = nearest_block(x, cents, precision)
            out[rows] = np.where(ok, ids[np.maximum(idx, 0)], -1)
    return pa.StructArray.from_arrays([pa.array(double), pa.array(single)],
                                      names=["cluster_double", "cluster_float"])


def arrow_precision_pair_udf(shared_books):
    """Scalar Arrow UDF ``(key, features) -> struct<cluster_double, cluster_float>``."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("struct<cluster_double:int,cluster_float:int>")
    def pair(keys: pa.Array, feats: pa.Array) -> pa.Array:
        return precision_pair_batch(keys, feats, shared_books.value)

    # Evaluated once per row; see arrow_label_udf.
    return pair.asNondeterministic()


def distance_list_batches(batches, books: dict, key: str, features: str, keep: list[str],
                          precision: str = "float64"):
    """Every row's distances to all centroids of its key's codebook.

    Yields the ``keep`` columns with ``codebook_id`` and ``distances``, a list of
    ``(sq_dist, cluster_id)`` by cluster id. A vector that is null, holds a null
    element or has another length than the centroids has null distances; a key
    without a codebook has a null list. Large codebooks give smaller batches.
    """
    kind = np.float64 if precision == "float64" else np.float32
    element = pa.struct([("sq_dist", pa.float64()), ("cluster_id", pa.int32())])

    def result(batch, rows, codebook, lists):
        part = batch.select(keep).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*part.columns, codebook, lists],
                                          [*keep, "codebook_id", "distances"])

    for batch in batches:
        feats = batch.column(features)
        holes = np.nonzero(feats.values.is_null().to_numpy(zero_copy_only=False))[0]
        whole = np.ones(batch.num_rows, dtype=bool)
        whole[np.searchsorted(feats.offsets.to_numpy(), holes, side="right") - 1] = False
        left = np.ones(batch.num_rows, dtype=bool)
        for k, members, rows, x in _vectors_by_key(batch.column(key), feats, books):
            book_id, ids, cents = books[k]
            left[members] = False
            place = np.full(batch.num_rows, -1)
            place[rows] = np.arange(len(rows))
            place[~whole] = -1
            step = max(1, _BLOCK_CELLS // max(1, len(ids)))
            for lo in range(0, len(members), step):
                part = members[lo:lo + step]
                known = place[part] >= 0
                dist = np.zeros((len(part), len(ids)))
                a, c = x[place[part][known]].astype(kind), cents.astype(kind)
                total = np.zeros((len(a), len(ids)), dtype=kind)
                with np.errstate(over="ignore", invalid="ignore"):
                    for d in range(cents.shape[1]):
                        diff = a[:, d:d + 1] - c[None, :, d]
                        total += diff * diff
                dist[known] = total
                pairs = pa.StructArray.from_arrays(
                    [pa.array(dist.ravel(), mask=np.repeat(~known, len(ids))),
                     pa.array(np.tile(ids, len(part)), pa.int32())], fields=list(element))
                edges = np.arange(len(part) + 1, dtype=np.int32) * len(ids)
                yield result(batch, part, pa.array(np.full(len(part), book_id, dtype=np.int64)),
                             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs))
        rest = np.nonzero(left)[0]
        yield result(batch, rest, pa.nulls(len(rest), pa.int64()),
                     pa.nulls(len(rest), pa.list_(element)))


def label_column_blocks(keys: pa.Array, columns: pa.Array, books: dict) -> pa.Array:
    """Labels of blocks in column layout, read dimension by dimension.

    Each element of ``columns`` is a block: one value list per dimension, all of
    one length. Returns a list of ``(cluster_id, sq_dist)`` per block, one for each position.
    """
    outer, inner = columns.offsets.to_numpy(), columns.values.offsets.to_numpy()
    values = columns.values.values.to_numpy(zero_copy_only=False)
    labels, dists, found, sizes = [], [], [], [0]
    for i, key in enumerate(keys.to_pylist()):
        dim = outer[i + 1] - outer[i]
        block = values[inner[outer[i]]:inner[outer[i + 1]]].reshape(dim, -1)
        size = block.shape[1]
        sizes.append(size)
        if key in books and books[key][2].shape[1] == dim:
            _, ids, cents = books[key]
            index, dist, ok = nearest_block(block.T, cents)
            label = np.where(ok, ids[np.maximum(index, 0)], -1)
        else:
            label, dist, ok = np.full(size, -1), np.zeros(size), np.zeros(size, dtype=bool)
        labels.append(label.astype(np.int32))
        dists.append(dist)
        found.append(ok)
    if not labels:
        return pa.array([], pa.list_(pa.struct([("cluster_id", pa.int32()),
                                                ("sq_dist", pa.float64())])))
    flat = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(labels)),
         pa.array(np.concatenate(dists), mask=~np.concatenate(found))],
        names=["cluster_id", "sq_dist"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), flat)


def arrow_block_label_udf(shared_books):
    """Scalar Arrow UDF ``(key, columns) -> labels`` for blocks in column layout."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("array<struct<cluster_id:int,sq_dist:double>>")
    def label(keys: pa.Array, columns: pa.Array) -> pa.Array:
        return label_column_blocks(keys, columns, shared_books.value)

    # Evaluated once per block; see arrow_label_udf.
    return label.asNondeterministic()


def arrow_label_udf(shared_books, precision: str, return_type: str, bound: float = FLT_MAX):
    """Scalar Arrow UDF ``(key, features) -> label struct`` over broadcast codebooks."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(return_type)
    def label(keys: pa.Array, feats: pa.Array) -> pa.Array:
        return label_arrow_batch(keys, feats, shared_books.value, precision, bound)

    # The labels are deterministic, but a deterministic UDF gets copied into
    # every filter pushed below it (a join's not-null check, a label test) and
    # then runs twice per row; marking it otherwise keeps it to one run.
    return label.asNondeterministic()
