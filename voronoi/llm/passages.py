"""Removing passages that repeat across documents, by fixed-block anchors.

A passage of ``window`` words that also stands in another document holds at
least one of that document's non-overlapping blocks of half that length. So only
these blocks are indexed, and every rolling window of every text is probed
against them. Where a block is found in another document, the hit is extended to
the whole repeat: the windows around it are compared, and every word that a
repeated window covers goes, except in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.filters import HashFilter, hash_filter
from voronoi.llm.storage import stored
from voronoi.llm.words import Words, mix, run_hashes, runs_inside, slices, split_words


_HASHES = pa.list_(pa.int64())
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _blocks(documents: DataFrame, block: int) -> DataFrame:
    """Hashes of the non-overlapping blocks of every text: ``hash``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                start, document = runs_inside(words.first, block)
                aligned = (start - words.first[document]) % block == 0
                found = np.unique(run_hashes(words.hash, block)[start[aligned]])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return documents.select("text").mapInArrow(index, "hash long")


def _probes(documents: DataFrame, block: int, blocks: HashFilter) -> DataFrame:
    """Rolling windows that may equal an indexed block: ``hash, doc_id, indexed``."""
    known = documents.sparkSession.sparkContext.broadcast(blocks)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                start, document = runs_inside(words.first, block)
                value = run_hashes(words.hash, block)[start]
                hit = known.value.passes(value)
                start, document, value = start[hit], document[hit], value[hit]
                aligned = (start - words.first[document]) % block == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), part.column("doc_id").take(pa.array(document)),
                     pa.array(aligned)], ["hash", "doc_id", "indexed"])

    return documents.mapInArrow(probe, "hash long, doc_id long, indexed boolean")


def _near_hits(words: Words, window: int, block: int, shared: HashFilter) -> tuple[
        np.ndarray, np.ndarray]:
    """(start word, document) of the windows that can repeat one of another document.

    Such a window holds one of its document's own blocks, and that is shared, too.
    """
    start, document = runs_inside(words.first, window)
    # The first of the document's own blocks in the window.
    own = start + (words.first[document] - start) % block
    hit = np.zeros(len(words.hash) + 1, bool)
    blocks = np.unique(own)
    hit[blocks] = shared.passes(run_hashes(words.hash, block)[blocks])
    near = hit[own]
    return start[near], document[near]


def _windows(documents: DataFrame, window: int, block: int, shared: HashFilter) -> DataFrame:
    """Windows around the hits, each once per document: ``hash, doc_id``."""
    known = documents.sparkSession.sparkContext.broadcast(shared)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                start, document = _near_hits(words, window, block, known.value)
                value = run_hashes(words.hash, window)[start]
                _, once = np.unique(mix(value + document.astype(np.uint64)), return_index=True)
                once.sort()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[once].view(np.int64)),
                     part.column("doc_id").take(pa.array(document[once]))], ["hash", "doc_id"])

    return documents.mapInArrow(extend, "hash long, doc_id long")


def _passing(windows: DataFrame, repeated: HashFilter) -> DataFrame:
    """Windows whose hash may be one of the repeated ones."""
    known = windows.sparkSession.sparkContext.broadcast(repeated)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(known.value.passes(hashes)))

    return windows.mapInArrow(sift, windows.schema)


def remove_repeated_passages(documents: DataFrame, window: int = 50,
                             filter_bits: int = 30) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    A word goes if a run of ``window`` consecutive words covers it whose word sequence
    also starts in a document with a smaller ``doc_id``. Runs are judged on the
    texts as given. Words are separated by ASCII white space and compared
    byte by byte; the words kept are joined by single spaces.

    Rows with the same id count as one document, so they remove nothing from each
    other. A row without an id has no place in the order: it is kept whole and removes nothing.
    Null and empty texts have no words. ``filter_bits`` limits the size of the filters sent to every task;
    it changes how much is shuffled, never the result.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    block = (window + 1) // 2
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where(F.col("doc_id").isNotNull())
    blocks = hash_filter(stored(_blocks(named, block), "blocks"), "hash", filter_bits)
    shared = stored(_probes(named, block, blocks).groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        F.max("indexed").alias("indexed")).where("indexed and first < last").select("hash"), "shared-blocks")
    anchors = hash_filter(shared, "hash", filter_bits)

    windows = stored(_windows(named, window, block, anchors), "repeat-windows")
    owners = stored(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias(
        "last")).where("first < last").select("hash", "first"), "repeated-windows")
    # Most windows around the hits repeat nothing; they go before the others are shuffled.
    windows = _passing(windows, hash_filter(owners, "hash", filter_bits))
    repeats = stored(windows.join(owners, "hash").where("doc_id > first")
                     .groupBy("doc_id").agg(F.collect_list("hash").alias("repeats")), "repeats")
    marks = stored(repeats.select(F.xxhash64("doc_id").alias("mark")), "documents-with-repeats")
    known = documents.sparkSession.sparkContext.broadcast(hash_filter(marks, "mark", filter_bits))
    marked = texts.withColumn("mark", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")))

    def parts(batches: Iterator[pa.RecordBatch], hit: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = pc.fill_null(batch.column("mark"), 0).to_numpy().view(np.uint64)
            found = known.value.passes(mark) & batch.column("mark").is_valid().to_numpy(
                zero_copy_only=False)
            yield from slices(batch.filter(pa.array(found == hit)), "text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, False):
            yield _kept(part.append_column("repeats", pa.nulls(part.num_rows, _HASHES)), window)

    def to_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, True):
            yield part.select(["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _kept(part, window)

    # Only texts with repeats are shuffled to meet them.
    shorter = marked.mapInArrow(to_cut, "doc_id long, text string") \
        .join(repeats, "doc_id", "left").mapInArrow(cut, _KEPT)
    return marked.mapInArrow(whole, _KEPT).unionByName(shorter)


def _kept(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """What is left of each text once the windows listed in ``repeats`` are cut out."""
    counts, removed, kept = [], [], []
    for row in range(part.num_rows):
        text = part.column("text")[row].as_py()
        pieces = (text or "").encode().split()
        repeats = part.column("repeats")[row].values
        gone = 0
        if repeats is not None and len(repeats):
            words = split_words(part.column("text").slice(row, 1))
            hit = np.isin(run_hashes(words.hash, window), repeats.to_numpy().view(np.uint64))
            change = np.zeros(len(pieces) + 1, np.int32)
            change[:len(hit)] += hit
            change[window:window + len(hit)] -= hit
            covered = np.cumsum(change)[:-1] > 0
            gone = int(covered.sum())
            pieces = [pieces[i] for i in np.flatnonzero(~covered).tolist()]
        counts.append(len(pieces) + gone)
        removed.append(gone)
        kept.append(b" ".join(pieces))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "kept_text"])
