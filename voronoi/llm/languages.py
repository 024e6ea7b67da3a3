"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``order`` bytes. A byte costs
as many bits as the deepest known context predicts for it; a byte the context has
not seen pays the context's escape probability and is predicted by the next
shorter context, without the bytes already ruled out. The statistics are frozen
after training, so escapes are worked out once and scoring a text is one table
look-up per byte. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voronoi.llm.words import slices, text_buffer

UNKNOWN = "und"
# Every text starts in the context of line starts.
_BEFORE = 10
# Bytes scored at a time.
_STEP = 1 << 18


@dataclass
class ContextTrees:
    """Frozen trees of all languages over shared node numbers.

    ``child[node, symbol]`` extends a context by the byte before it (0: no longer
    context known); ``cost[node, symbol, language]`` is a code length in bits.
    Bytes that no training text holds share the last symbol.
    """

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    cost: np.ndarray
    order: int

    def code_lengths(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bits of each text under each language, bytes of each text)."""
        padded, spots, document = _padded(column, self.order)
        code = self.symbol[padded].astype(np.int32)
        width, kinds = self.cost.shape[1:]
        child, cost = self.child.ravel(), self.cost.reshape(-1, kinds)
        total = np.zeros((len(column), kinds))
        for at in range(0, len(spots), _STEP):
            spot, of = spots[at:at + _STEP], document[at:at + _STEP]
            node = np.zeros(len(spot), np.int32)
            known = np.ones(len(spot), bool)
            for back in range(1, self.order + 1):
                deeper = child[node * width + code[spot - back]]
                known &= deeper > 0
                node = np.where(known, deeper, node)
            first = np.flatnonzero(np.diff(of, prepend=-1))
            total[of[first]] += np.add.reduceat(cost[node * width + code[spot]], first, axis=0,
                                                dtype=np.float64)
        return total, np.bincount(document, minlength=len(column))


def _padded(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes with line starts before every text, places of the texts' bytes in it, their texts)."""
    data, offsets = text_buffer(column)
    document = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    padded = np.full(len(data) + order * len(column), _BEFORE, np.uint8)
    spots = np.arange(len(data)) + (document + 1) * order
    padded[spots] = data
    return padded, spots, document


def has_letter(text: str) -> Column:
    """Whether the column holds a letter of any script; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def context_counts(samples: DataFrame, order: int) -> DataFrame:
    """``lang, gram, n``: how often each run of up to ``order`` + 1 bytes occurs, packed big-endian."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                names = part.column("lang").dictionary_encode()
                for k, name in enumerate(names.dictionary.to_pylist()):
                    texts = part.column("text").filter(pa.array(
                        names.indices.to_numpy(zero_copy_only=False) == k))
                    padded, spots, _ = _padded(texts, order)
                    gram = np.zeros(len(spots), np.uint64)
                    for back in range(order, -1, -1):
                        gram = gram << np.uint64(8) | padded[spots - back]
                    value, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(value), pa.string()), pa.array(value.astype(np.int64)),
                         pa.array(n)], ["lang", "gram", "n"])

    return samples.select("lang", "text").mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, order: int = 3, texts_per_language: int = 600,
                    least_seen: int = 8, seed: int = 5) -> ContextTrees:
    """Fit the trees on ``text`` and ``lang`` of at most ``texts_per_language`` texts per language.

    The sample is the distinct texts with the smallest hashes, so copies of a text do not
    displace others. Texts that are null or have no letter are left out, and so are rows
    whose language is null or ``und``. Contexts seen fewer than ``least_seen`` times in all
    are dropped, which bounds the tables that go to every task.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6 bytes")
    usable = labelled.where((F.col("lang") != UNKNOWN) & has_letter("text")) \
        .select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("draw"))
    # Only hashes are shuffled to find the sample; its texts are read in a second pass.
    drawn = Window.partitionBy("lang").orderBy("draw")
    chosen = usable.select("lang", "draw").distinct() \
        .withColumn("place", F.row_number().over(drawn)) \
        .where(F.col("place") <= texts_per_language).select("lang", "draw")
    sample = usable.join(F.broadcast(chosen), ["lang", "draw"], "left_semi") \
        .select("lang", "text").distinct()
    # Bounded by the sample: at most one count per distinct byte run of the sampled texts.
    counts = context_counts(sample, order).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    gram = counts.column("gram").to_numpy().astype(np.uint64)
    seen = counts.column("n").to_numpy().astype(np.float64)
    language = np.searchsorted(np.array(languages, object),
                               np.array(counts.column("lang").to_pylist(), object)) \
        if languages else np.zeros(0, np.int64)
    return _frozen(languages, gram, language, seen, order, least_seen)


def _frozen(languages: list[str], gram: np.ndarray, language: np.ndarray, seen: np.ndarray,
            order: int, least_seen: int) -> ContextTrees:
    used = np.unique(np.concatenate(
        [[_BEFORE]] + [(gram >> np.uint64(8 * k)) & np.uint64(255) for k in range(order + 1)]))
    symbol = np.full(256, len(used), np.int16)
    symbol[used.astype(int)] = np.arange(len(used))
    width, kinds = len(used) + 1, max(len(languages), 1)
    next_symbol = symbol[(gram & np.uint64(255)).astype(int)].astype(np.int64)

    # Level by level: the node of each gram's context, one byte longer each time.
    child = [np.zeros((1, width), np.int32)]
    node = np.zeros(len(gram), np.int64)
    alive = np.ones(len(gram), bool)
    made = 1
    tables = []
    parent_of = np.zeros(1, np.int64)
    for depth in range(order + 1):
        count = np.zeros((made, width, kinds))
        np.add.at(count, (node[alive], next_symbol[alive], language[alive]), seen[alive])
        level = count[made - len(parent_of):]
        if depth:
            shorter = np.concatenate(tables)[parent_of]
        else:
            shorter = np.full((1, width, kinds), 1 / 256)
        tables.append(_blend(level, shorter))
        if depth == order:
            break
        before = symbol[((gram >> np.uint64(8 * (depth + 1))) & np.uint64(255)).astype(int)]
        key = node * width + before
        value, where = np.unique(key[alive], return_inverse=True)
        enough = np.bincount(where, seen[alive], len(value)) >= least_seen
        number = np.where(enough, made + np.cumsum(enough) - 1, 0)
        table = np.concatenate(child)
        table[value // width, value % width] = number
        child = [table, np.zeros((int(enough.sum()), width), np.int32)]
        parent_of = (value // width)[enough]
        fresh = np.zeros(len(gram), np.int64)
        fresh[alive] = number[where]
        alive &= fresh > 0
        node = np.where(alive, fresh, node)
        made += int(enough.sum())
    chance = np.concatenate(tables)
    return ContextTrees(languages, symbol, np.concatenate(child),
                        (-np.log2(chance)).astype(np.float32), order)


def _blend(count: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of each next byte: counts, and the escape spread over the bytes not seen here."""
    seen = count > 0
    total, distinct = count.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    left = np.maximum(1 - (shorter * seen).sum(1, keepdims=True), 1e-9)
    escape = distinct / np.maximum(total + distinct, 1)
    blended = np.where(seen, count / np.maximum(total + distinct, 1), escape * shorter / left)
    return np.where(total > 0, np.maximum(blended, 1e-12), shorter)


def identify_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the winner's share of the likelihood per 32 bytes of text, from 0
    to 1, so that long texts do not all score 1. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing was learned. Equal
    code lengths go to the first language in code point order. Columns named like
    the results are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)
    results = ("lang_pred", "score", "bits_per_byte")
    kept = documents.drop(*results)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0),
                               "bits_per_byte": F.lit(0.0), }).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        names = np.array([*trees.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                bits, size = trees.code_lengths(part.column("text"))
                rate = bits / np.maximum(size, 1)[:, None]
                if trees.languages:
                    best = np.where(letters, rate.argmin(1), len(trees.languages))
                    lead = rate.min(1)
                    share = 1 / np.exp2(-32 * (rate - lead[:, None])).sum(1)
                else:
                    best, lead = np.zeros(len(size), int), np.zeros(len(size))
                    share = np.zeros(len(size))
                known = best < len(trees.languages)
                columns = [c for c, f in zip(part.columns, part.schema.names, strict=True)
                           if f != "_letters"]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names[best], pa.string()),
                     pa.array(np.where(known, share, 0.0)), pa.array(np.where(known, lead, 0.0))],
                    [*(f for f in part.schema.names if f != "_letters"), *results])

    lettered = kept.withColumn("_letters", has_letter("text"))
    return lettered.mapInArrow(label, schema)
