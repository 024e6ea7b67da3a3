"""Aligning the tokens of two tokenizers over the same texts.

Tokens of both cut a text's bytes at their ends. The shorter list of ends drives a galloping
search into the longer one: steps that double in size, then a binary search between the last two.
Ends found in both lists cut the tokens into groups, and the differences of neighbouring ranks
tell which tokens overlap. Where both tokenizers cut at every space, a word is aligned once and its
groups and links are kept for the next time. Across all documents, the links of two ids are then counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.storage import stored
from voronoi.llm.token_files import TextTokenizer
from voronoi.llm.words import slices

_SPACE = "▁"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_PART = 1 << 18


def gallop(keys: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of the ascending ``values`` are below each key, searching outwards from ``start``."""
    low, high = start.copy(), start.copy()
    left, step = np.arange(len(keys)), 1
    while len(left):  # low goes down until the value before it is below the key
        left = left[low[left] > 0]
        left = left[values[low[left] - 1] >= keys[left]]
        high[left] = low[left] - 1
        low[left] = np.maximum(low[left] - step, 0)
        step *= 2
    left, step = np.flatnonzero(low == start), 1
    while len(left):  # high goes up until its value is no longer below the key
        left = left[high[left] < len(values)]
        left = left[values[high[left]] < keys[left]]
        low[left] = high[left] + 1
        high[left] = np.minimum(high[left] + step, len(values))
        step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = values[middle] < keys[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
        left = left[low[left] < high[left]]
    return low


@dataclass
class Overlap:
    """Tokens of two lists over the same bytes: which ends are common, and all overlapping pairs."""

    common_a: np.ndarray
    common_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def overlaps(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray,
             first_b: np.ndarray) -> Overlap:
    """Overlaps of the tokens of many texts, which stand behind each other in both lists.

    ``ends`` are byte positions over all texts; text i has the tokens ``first[i]:first[i + 1]``.
    """
    common = [np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)]
    links: list[list[np.ndarray]] = [[], []]
    sides = ((ends_a, first_a), (ends_b, first_b))
    a_drives = np.diff(first_a) <= np.diff(first_b)
    for short, drives in ((0, a_drives), (1, ~a_drives)):
        (keys, first), (values, other) = sides[short], sides[1 - short]
        size, text = np.diff(first), np.flatnonzero(drives)
        text = np.repeat(text, size[text])
        if not len(text):
            continue
        token = np.flatnonzero(np.repeat(drives, size))
        place = token - first[text]
        # Both lists cover the same text, so a key's place among its own hints at the other's.
        start = other[text] + place * np.diff(other)[text] // size[text]
        rank = gallop(keys[token], values, start)
        found = values[np.minimum(rank, len(values) - 1)] == keys[token]
        common[short][token], common[1 - short][rank[found]] = found, True
        begin = np.empty_like(rank)
        begin[1:] = rank[:-1] + found[:-1]
        begin[place == 0] = other[text[place == 0]]
        count = rank - begin + 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        links[short].append(np.repeat(token, count))
        links[1 - short].append(np.repeat(begin, count) + nth)
    link_a, link_b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in links)
    return Overlap(*common, link_a, link_b)


class PieceTokenizer:
    """A sentence-piece model whose pieces never run over a space, so words are encoded once each."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.by_word = all(_SPACE not in n[1:] or not n.strip(_SPACE) for n in names)
        self.spelled = [bytes.fromhex(_BYTE.fullmatch(n)[1]) if self.model.is_byte(i) else
                        n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]

    def separable(self, text: str) -> bool:
        """Whether the words between the text's spaces have the same ids on their own."""
        return self.by_word and bool(text) and "  " not in text and text[0] != " " != text[-1]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int32)


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and how groups of ids are written."""

    def __init__(self, first: str, second: bytes):
        self.a = TextTokenizer(first)
        self.a.tokenizer.encode_special_tokens = True
        self.b = PieceTokenizer(second)
        byte = {letter: bytes([number]) for number, letter in self.a.letters.items()}
        size = self.a.tokenizer.get_vocab_size()
        self.spelled_a = [b"".join(byte.get(c, b"") for c in self.a.tokenizer.id_to_token(i) or "")
                          for i in range(size)]
        self.length_a, self.length_b = (np.array([len(s) for s in spelled]) for spelled in (
            self.spelled_a, self.b.spelled))
        # Inside a group and at its end, for the ids of a and then for those of b.
        self.labels = [f"{i}{mark}" for count, marks in ((size, ",|"), (len(self.length_b), ",;"))
                       for i in range(count) for mark in marks]

    def separable(self, text: str) -> bool:
        """Whether both encode the words between the text's spaces on their own."""
        return self.b.separable(text) and self.a.separable(" " + text)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text; none if either doesn't spell exactly that."""
        if text:
            a, b = self.a.encode(" " + text), self.b.encode(text)
            if self._spell(a, b, text):
                return a, b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _spell(self, a: np.ndarray, b: np.ndarray, text: str) -> bool:
        return _joined(self.spelled_a, a, b"") == (" " + text).encode() == _joined(
            self.b.spelled, b, b"")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids and where each word's begin, for both; none for a word that either doesn't spell."""
        text = " ".join(words)
        a, lists = self.a.by_words(" " + text), self.b.model.encode(words, num_threads=1)
        b = np.fromiter(chain.from_iterable(lists), np.int32)
        first_b = _edges(list(map(len, lists)))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        first_a = np.searchsorted(_edges(self.length_a[a])[1:], np.append(0, ends), side="right")
        if self._spell(a, b, text) and (_edges(self.length_b[b])[first_b[1:]] == ends).all():
            return a, first_a, b, first_b
        packed = self.a.after_space(words)
        a, first_a = np.frombuffer(b"".join(packed), np.int32), _edges([len(p) // 4 for p in packed])
        good = np.array([self._spell(a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]], w)
                         for i, w in enumerate(words)])
        size_a, size_b = np.diff(first_a), np.diff(first_b)
        return (a[np.repeat(good, size_a)], _edges(size_a * good),
                b[np.repeat(good, size_b)], _edges(size_b * good))


def _edges(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where parts of these sizes begin, and the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _joined(table: list, numbers: np.ndarray, empty):
    """The table's entries for all numbers, one after the other; long lists go in parts."""
    if len(numbers) <= _PART:
        return empty.join(map(table.__getitem__, numbers.tolist()))
    return empty.join(_joined(table, numbers[at:at + _PART], empty)
                      for at in range(0, len(numbers), _PART))


class Alignments:
    """Aligns texts, and keeps the alignments of the first ``most`` distinct words.

    Every entry, a word or a whole text, has four counts (tokens of a, tokens of b, groups and
    links), its groups as text, and its links as numbers ``a * size of b + b``.
    """

    def __init__(self, pair: TokenizerPair, most: int = 500_000):
        self.pair, self.most = pair, most
        self.place: dict[str, int] = {}
        self.counts = np.zeros((0, 4), np.int32)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)

    def _add(self, a: np.ndarray, first_a: np.ndarray, b: np.ndarray, first_b: np.ndarray) -> None:
        pair = self.pair
        found = overlaps(np.cumsum(pair.length_a[a]), first_a, np.cumsum(pair.length_b[b]), first_b)

        # Each group's ids of a come before its ids of b.
        group_a = np.cumsum(found.common_a) - found.common_a
        group_b = np.cumsum(found.common_b) - found.common_b
        last_a = np.concatenate([[0], np.flatnonzero(found.common_a) + 1])
        last_b = np.concatenate([[0], np.flatnonzero(found.common_b) + 1])
        labels = np.zeros(len(a) + len(b), np.int64)
        labels[np.arange(len(a)) + last_b[group_a]] = 2 * a.astype(np.int64) + found.common_a
        labels[np.arange(len(b)) + last_a[group_b + 1]] = \
            2 * (b.astype(np.int64) + len(pair.length_a)) + found.common_b
        edges = (first_a + first_b).tolist()
        self.groups += [_joined(pair.labels, labels[lo:hi], "")[:-1]
                        for lo, hi in zip(edges[:-1], edges[1:], strict=True)]

        order = np.argsort(found.link_a, kind="stable")
        link_a, link_b = found.link_a[order], found.link_b[order]
        self.links = np.concatenate([
            self.links, a[link_a] * np.int64(len(pair.length_b)) + b[link_b]])
        self.counts = np.concatenate([self.counts, np.stack([np.diff(n) for n in (
            first_a, first_b, _edges(found.common_a)[first_a], np.searchsorted(link_a, first_a))],
            1).astype(np.int32)])

    def align(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """The columns of ``align_tokens`` for some texts."""
        texts = [t or "" for t in part.column("text").to_pylist()]
        apart = [self.pair.separable(t) for t in texts]
        # A text that isn't separable is one entry of its own.
        rows = [t.split(" ") if a else [""] for t, a in zip(texts, apart, strict=True)]
        first = _edges(list(map(len, rows)))
        words = list(chain.from_iterable(rows))
        entries = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        whole = first[:-1][~np.array(apart, bool)]
        entries[whole] = 0
        missing = np.flatnonzero(entries < 0)
        unknown = [words[i] for i in missing.tolist()]

        known = len(self.groups)
        new = dict(zip(dict.fromkeys(unknown), count(known)))
        entries[missing] = [new[w] for w in unknown]
        entries[whole] = known + len(new) + np.arange(len(whole))
        if new:
            self._add(*self.pair.encode_words(list(new)))
        kept = len(new) if known + len(new) <= self.most else 0
        if kept:
            self.place.update(new)
        if len(whole):
            encoded = [self.pair.encode(t) for t, a in zip(texts, apart, strict=True) if not a]
            self._add(*chain.from_iterable((np.concatenate(ids), _edges(list(map(len, ids))))
                                           for ids in zip(*encoded, strict=True)))
        # A word that is not spelled leaves its text without tokens.
        spoilt = np.logical_or.reduceat(self.counts[entries, 0] == 0, first[:-1])
        if spoilt.any():
            size = np.diff(first)
            entries = entries[~np.repeat(spoilt, size)]
            first = _edges(np.where(spoilt, 0, size))
        result = self._put_together(part.column("doc_id"), entries, first)

        # Other entries are not kept.
        del self.groups[known + kept:]
        self.counts = self.counts[:known + kept]
        self.links = self.links[:self.counts[:, 3].sum()]
        return result

    def _put_together(self, ids: pa.Array, entries: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        """The result for texts that consist of the entries from one of ``first`` to the next."""
        counts = [np.diff(_edges(self.counts[entries, n])[first]) for n in range(4)]
        edges = first.tolist()
        groups = [";".join(map(self.groups.__getitem__, entries[lo:hi].tolist()))
                  for lo, hi in zip(edges[:-1], edges[1:], strict=True)]

        size = self.counts[entries, 3]
        begin = _edges(self.counts[:, 3])[entries] - _edges(size)[:-1]
        links = self.links[np.repeat(begin, size) + np.arange(size.sum())]
        width = len(self.pair.length_b)
        span = len(self.pair.length_a) * width
        links = np.sort(links + np.repeat(np.arange(len(ids)) * span, counts[3]))
        fresh = np.flatnonzero(np.diff(links, prepend=-1))
        distinct = links[fresh]
        lists = pa.array(np.searchsorted(distinct, np.arange(len(ids) + 1) * span).astype(np.int32))
        a, b = np.divmod(distinct % span, width)
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(n, pa.int64()) for n in counts), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(lists, pa.array(a << 32 | b)),
             pa.ListArray.from_arrays(lists, pa.array(np.diff(fresh, append=len(links)), pa.int32()))],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def _worker_alignments(first: str, second: bytes) -> Alignments:
    """This Python worker's tokenizers; their words stay known from task to task."""
    return Alignments(TokenizerPair(first, second))


def align_tokens(documents: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """The tokens of every whole ``text`` by two tokenizers, cut into groups at common ends.

    ``byte_bpe_path`` is a byte-level file of the tokenizers library and ``piece_path`` a
    sentence-piece model; both read a space and then the text, in which special tokens are plain text.
    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping
    tokens), ``groups`` as ``a1,a2|b1;a3|b2,b3`` in decimal ids, ``pairs`` (the distinct linked ids,
    a * 2**32 + b) and ``times`` (how often each is linked).

    Null and empty texts, and those that the tokens of either don't spell, have no tokens and empty
    ``groups``. Every row gives one row.
    """
    with open(byte_bpe_path, encoding="utf-8") as first, open(piece_path, "rb") as second:
        files = documents.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield _worker_alignments(*files.value).align(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, times array<int>")


def count_links(aligned: DataFrame, most_kept: int = 1 << 20) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it. ``count_sum`` adds the counts of a row's
    links, and ``n_best`` counts the links to an id that no other one is linked with more widely.

    The most frequent pairs, ``most_kept`` at most, go to every task, so none is a hot key.
    The others are joined. The limit shifts work between the two and never changes the result.
    ``aligned`` is read several times, so it should be a stored table.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair")
                    .agg(F.count("*").alias("n")), "pair-counts")
    # One row per id of the first tokenizer.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    scored = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")) \
        .select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    bits = F.length(F.bin("n")).alias("bits")
    least, kept = 1 << 62, 0
    for size in sorted(counts.groupBy(bits).count().collect(), reverse=True):
        kept += size["count"]
        if kept > most_kept:
            break
        least = 1 << size["bits"] - 1
    frequent = scored.where(F.col("n") >= least).toArrow().sort_by("pair")
    known = rows.sparkSession.sparkContext.broadcast(
        tuple(frequent.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            lists = batch.column("pairs")
            pair, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = pc.list_parent_indices(lists).to_numpy()
            place = np.searchsorted(pairs, pair)
            hit = np.zeros(len(pair), bool)
            inside = place < len(pairs)
            hit[inside] = pairs[place[inside]] == pair[inside]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row[hit], times[hit] * best[place[hit]])
            np.add.at(sums[1], row[hit], times[hit] * n[place[hit]])
            edges = pa.array(np.searchsorted(row[~hit], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums),
                 pa.ListArray.from_arrays(edges, pa.array(pair[~hit])),
                 pa.ListArray.from_arrays(edges, pa.array(times[~hit]))],
                ["row", "n_best", "count_sum", "pairs", "times"])

    partly = stored(rows.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"),
        "counted-links")
    rare = partly.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")) \
        .join(scored, "pair").select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                                     (F.col("times") * F.col("n")).alias("count_sum"))
    sums = partly.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row").drop("row")
