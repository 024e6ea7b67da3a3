"""Packing documents into training sequences without changing their order.

The ids of consecutive documents form one long row, which is cut into windows of at
most ``length`` ids. Dynamic programming over the places where documents and sentences end picks the cuts
with the least padding plus penalties for cutting documents. The best window
before each place is at the front of a monotone queue, so a block of documents takes time in
proportion to its places.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.word_pieces import WordPieceTokenizer, worker_tokenizer
from voronoi.llm.words import slices

# Ids whose windows are chosen together. A block's last window may be short, like any other.
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Costs:
    """What a cut and a window cost, measured in ids of padding."""

    inside_document: float = 16
    inside_sentence: float = 64
    window: float = 1


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int,
              window: float = 1) -> np.ndarray:
    """The cheapest cuts among the ascending ``places``, each at most ``length`` behind the last.

    ``places`` begins with 0 and ends with the end of the row; neighbours are at most
    ``length`` apart. A window costs ``window``, the penalty of the cut at its end, and its padding up to
    ``length``; windows whose size is a power of two are not padded.
    """
    # (place, earlier place) at a distance that is a power of two.
    later, earlier = [], []
    for size in 2 ** np.arange(int(length).bit_length()):
        before = np.searchsorted(places, places - size)
        found = np.flatnonzero((places >= size) & (places[before] == places - size))
        later.append(found)
        earlier.append(before[found])
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    order = np.argsort(later, kind="stable")
    first = np.searchsorted(later[order], np.arange(len(places) + 1)).tolist()
    unpadded = earlier[order].tolist()

    at, penalty = places.tolist(), penalties.tolist()
    cost, back = [0.0] * len(at), [0] * len(at)
    waiting: deque[tuple[float, int]] = deque([(0.0, 0)])  # rising cost + place
    for j in range(1, len(at)):
        here = at[j]
        while at[waiting[0][1]] < here - length:
            waiting.popleft()
        least, best = waiting[0]
        least += length - here
        for i in unpadded[first[j]:first[j + 1]]:
            if cost[i] < least:
                least, best = cost[i], i
        cost[j], back[j] = least + penalty[j] + window, best
        key = cost[j] + here
        while waiting and waiting[-1][0] >= key:
            waiting.pop()
        waiting.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, length: int,
                  costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """(places, penalties) of the ends of documents and sentences, and of cuts in long sentences.

    A sentence of over a sixteenth of ``length`` may be cut after every 64th of it.
    """
    places = np.unique(np.concatenate([[0], sentences, ends]))
    step = max(1, length // 64)
    gap = np.diff(places)
    long = np.flatnonzero(gap > max(1, length // 16))
    more = (gap[long] - 1) // step
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    inner = np.repeat(places[long], more) + nth * step
    penalties = np.where(np.isin(places, ends), 0.0, costs.inside_document)
    order = np.argsort(np.concatenate([places, inner]))
    return (np.concatenate([places, inner])[order],
            np.concatenate([penalties, np.full(len(inner), float(costs.inside_sentence))])[order])


def _pieces(block: pa.RecordBatch, tokenizer: WordPieceTokenizer, end: int, length: int,
            costs: Costs, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a block's documents and the number of the next sequence."""
    encoded = [np.append(tokenizer.encode(t or ""), np.int32(end))
               for t in block.column("text").to_pylist()]
    ids = np.concatenate(encoded)
    ends = np.cumsum([len(e) for e in encoded])
    cuts = best_cuts(*possible_cuts(ends, tokenizer.sentence_ends(ids), length, costs),
                     length, costs.window)
    edges = np.union1d(np.concatenate([[0], ends]), cuts)
    start = edges[:-1]
    document = np.searchsorted(ends, start, side="right")
    window = np.searchsorted(cuts, start, side="right") - 1
    before = np.concatenate([[0], ends])
    texts = pa.Array.from_buffers(pa.large_binary(), len(start),
                                  [None, pa.py_buffer((edges * 4).astype(np.int64)),
                                   pa.py_buffer(ids.astype("<i4"))])
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id").take(pa.array(document)), pa.array(start - before[document]),
         pa.array(np.diff(edges)), texts.cast(pa.binary()),
         pa.array(np.diff(before)[document]), pa.array(window + sequence),
         pa.array(start - cuts[window])],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), \
        sequence + len(cuts) - 1


def pack_documents(documents: DataFrame, tokenizer_path: str, end: int, length: int = 4096,
                   costs: Costs | None = None) -> DataFrame:
    """All documents in sequences of at most ``length`` ids: one row per piece of a document.

    A document is the ids of its whole text, null being empty, and then ``end``. Every id is
    in exactly one piece: ``doc_id``, ``start`` and ``length`` in the document, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Documents follow each other as they do in the table's files, so nothing is shuffled.
    A sequence holds documents of one part of the table, and its number tells the part.
    Repeated rows and rows without an id are packed like any others.
    """
    if length < 1:
        raise ValueError("a sequence has one id or more")
    costs = costs or Costs()
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        sequence = None
        for batch in batches:
            for block in slices(batch, "text", 4 * _BLOCK):
                if sequence is None:
                    sequence = block.column("part")[0].as_py() << 32
                packed, sequence = _pieces(block, tokenizer, end, length, costs, sequence)
                yield packed

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
