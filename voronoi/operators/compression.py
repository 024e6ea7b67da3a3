"""Vectors as short codes: one learned entry for every four dimensions.

The vectors of each key are cut into blocks of four dimensions, and every block position has a
codebook of its own, of at most 256 entries. The entries start from a sample
that takes vectors by their share of the spread, so rare far-off values are represented, and are
refined by k-means over all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voronoi.functions.nearest import nearest_block
from voronoi.operators.kmeans import Books, lloyd, uniform01
from voronoi.sources.storage import kept_table

BLOCK = 4
ENTRIES = 256
# Block vectors that the starting entries of one codebook are chosen from, on average.
SAMPLE = 4096


def _book_key(collection: Column, block: Column) -> Column:
    return F.concat_ws("/", block.cast("string"), collection)


def _blocks(points: DataFrame, key: str) -> DataFrame:
    """``book, id, vector``: every vector's blocks."""
    places = F.sequence(F.lit(0), F.ceil(F.size("features") / BLOCK).cast("int") - 1)
    cut = F.transform(places, lambda b: F.slice("features", b * BLOCK + 1, BLOCK))
    return points.select(key, "point_id", F.posexplode(cut).alias("block", "vector")).select(
        _book_key(F.col(key), F.col("block")).alias("book"), "point_id", "vector")


def _spread_out(group: pa.Table, seed: int) -> pa.Table:
    """Starting entries, each drawn with a chance that grows with its distance to the earlier ones."""
    x = group.column("vector").combine_chunks()
    x = x.flatten().to_numpy().reshape(len(x), -1).astype(np.float64)
    weight = 1 / group.column("chance").to_numpy()
    draw = np.random.default_rng(seed)
    chosen, gap = [], weight.copy()
    while len(chosen) < ENTRIES and gap.sum() > 0:
        chosen.append(int(draw.choice(len(x), p=gap / gap.sum())))
        nearest = ((x - x[chosen[-1]]) ** 2).sum(1)
        gap = np.minimum(gap, nearest * weight) if len(chosen) > 1 else nearest * weight
    return pa.table({"book": group.column("book").take(pa.array(chosen)),
                     "entry": pa.array(x[chosen].tolist(), pa.list_(pa.float64()))})


def learn_entries(points: DataFrame, *, key: str = "collection_id", rounds: int = 5,
                  seed: int = 42) -> DataFrame:
    """``key, block, code, entry``: the codebooks of all block positions.

    ``points`` has ``point_id``, ``key`` and finite ``features``, of one length per key.
    """
    blocks = kept_table(_blocks(points, key), "vector-blocks")
    value = [F.get("vector", i).cast("double") for i in range(BLOCK)]
    # One row per codebook.
    shape = blocks.groupBy("book").agg(
        F.count("*").alias("rows"), F.array(*[F.avg(v) for v in value]).alias("middle"),
        sum((F.coalesce(F.var_pop(v), F.lit(0.0)) for v in value), F.lit(0.0)).alias("spread"))
    far = sum((F.coalesce((v - F.get("middle", i)) ** 2, F.lit(0.0)) for i, v in enumerate(value)),
              F.lit(0.0))
    share = 0.5 + F.when(F.col("spread") > 0, 0.5 * far / F.col("spread")).otherwise(0.5)
    sample = blocks.join(F.broadcast(shape), "book").withColumn(
        "chance", F.least(F.lit(1.0), SAMPLE * share / F.col("rows"))) \
        .where(uniform01(seed, F.col("point_id"), F.col("book")) < F.col("chance"))

    def start(group: pa.Table) -> pa.Table:
        return _spread_out(group, seed)

    first = sample.select("book", "vector", "chance").groupBy("book").applyInArrow(
        start, "book string, entry array<double>")
    entries: dict[str, list] = {}
    for row in first.collect():
        entries.setdefault(row["book"], []).append(row["entry"])
    books: Books = {b: (0, np.arange(len(e), dtype=np.int32), np.array(e)) for b, e in entries.items()}
    books = lloyd(blocks, books, rounds, key="book", features="vector", bound=float("inf"))[0]
    rows = [(book.split("/", 1)[1], int(book.split("/", 1)[0]), code, entry)
            for book, (_, codes, cents) in books.items()
            for code, entry in zip(codes.tolist(), cents.tolist(), strict=True)]
    return points.sparkSession.createDataFrame(
        rows, f"{key} string, block int, code int, entry array<float>")


def _encoded(features: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and decoded vectors of equally long vectors."""
    codes, decoded = np.zeros((len(features), len(books)), np.int32), np.zeros_like(features)
    for block, entries in enumerate(books):
        part = slice(block * BLOCK, block * BLOCK + entries.shape[1])
        codes[:, block], _, _ = nearest_block(features[:, part], entries, bound=float("inf"))
        decoded[:, part] = entries[codes[:, block]]
    return codes, decoded


def encode_vectors(points: DataFrame, entries: DataFrame, *, key: str = "collection_id") -> DataFrame:
    """``points`` with ``codes``, ``decoded`` and ``sq_error`` in place of ``features``.

    Every code is that of the closest entry. ``entries`` has few rows (256 per block position
    at most) and goes to every task; its keys cover those of the points.
    """
    books: dict[str, dict[int, list]] = {}
    for r in entries.orderBy("code").collect():
        books.setdefault(r[key], {}).setdefault(r["block"], []).append(r["entry"])
    shared = points.sparkSession.sparkContext.broadcast({
        k: [np.array(blocks[b], dtype=np.float32) for b in sorted(blocks)]
        for k, blocks in books.items()})

    def encode(batches):
        for batch in batches:
            names = batch.column(key).dictionary_encode()
            for number, name in enumerate(names.dictionary.to_pylist()):
                rows = np.flatnonzero(names.indices.to_numpy() == number)
                part = batch.take(pa.array(rows))
                x = part.column("features").flatten().to_numpy().reshape(len(rows), -1)
                codes, decoded = _encoded(x, shared.value[name])
                error = ((x.astype(np.float64) - decoded) ** 2).sum(1)
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.arange(len(v) + 1, dtype=np.int32) * v.shape[1]), pa.array(v.ravel()))
                    for v in (codes, decoded)]
                kept = part.drop_columns(["features"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *lists, pa.array(error)], [
                    *kept.schema.names, "codes", "decoded", "sq_error"])

    kept = points.drop("features")
    return points.select(*kept.columns, "features").mapInArrow(encode, kept.withColumns({
        "codes": F.array().cast("array<int>"), "decoded": F.array().cast("array<float>"),
        "sq_error": F.lit(0.0)}).schema)


def decode_vectors(coded: DataFrame, entries: DataFrame, *, key: str = "collection_id") -> DataFrame:
    """``coded`` with ``decoded``, the entries that its ``codes`` stand for, joined."""
    books = entries.groupBy(key, "block").agg(F.map_from_entries(
        F.collect_list(F.struct("code", "entry"))).alias("book")) \
        .groupBy(key).agg(F.sort_array(F.collect_list("block")).alias("blocks"),
                          F.map_from_entries(F.collect_list(F.struct("block", "book"))).alias("books"))
    pick = F.flatten(F.zip_with("blocks", "codes", lambda b, c: F.col("books")[b][c]))
    return coded.drop("decoded").join(F.broadcast(books), key).withColumn("decoded", pick) \
        .drop("blocks", "books")
