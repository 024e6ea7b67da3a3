"""BPE encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the token sequences that the
merges produce. It starts with one state in which every single symbol may
follow. Each merge (left, right) is then built in by a small change, in order:
after ``left``, ``right`` may no longer follow; the joined token may follow
wherever ``left`` may; and after the joined token everything may follow that may
follow ``right`` at that moment. Every text has exactly one path, which gives its
ids; decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.pieces import OTHER_CHARACTERS, PieceIds, pack
from voronoi.llm.words import slices

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Distinct words, and pieces, whose ids a worker keeps; it holds them through later jobs too.
_KEPT = 300_000


class TokenAutomaton:
    """Deterministic automaton of a BPE vocabulary whose words end in ``end_of_word``.

    Tokens are numbered so that all tokens starting with a given one, and made after
    a given merge, have consecutive numbers. A state is then a short sorted list of
    number ranges that may not follow, and tokens with equal lists share a state.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 end_of_word: str = "</w>"):
        self.end_of_word = end_of_word
        self.ids = vocabulary
        made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        longer: dict[str, list[str]] = {}
        closed: dict[str, tuple[tuple[str, int], ...]] = {}
        for rank, (left, right) in enumerate(merges):
            longer.setdefault(left, []).append(left + right)
            closed[left + right] = closed.get(right, ())
            closed[left] = (*closed.get(left, ()), (right, rank))
        self._number(vocabulary, longer, made)
        self._states(closed, longer, made)

    def _number(self, vocabulary: dict[str, int], longer: dict[str, list[str]],
                made: dict[str, int]) -> None:
        """Number tokens depth first, the token made last coming first below its left part."""
        self.number: dict[str, int] = {}
        self.last: dict[str, int] = {}
        todo = [t for t in vocabulary if t not in made]
        while todo:
            token = todo[-1]
            if token in self.number:
                self.last[token] = len(self.number)
                todo.pop()
            else:
                self.number[token] = len(self.number)
                todo.extend(longer.get(token, ()))  # oldest first, so the newest is next

    def _states(self, closed: dict[str, tuple[tuple[str, int], ...]],
                longer: dict[str, list[str]], made: dict[str, int]) -> None:
        states: dict[tuple[int, ...], int] = {(): 0}
        self.state = {}
        ages = {token: [made[t] for t in tokens] for token, tokens in longer.items()}
        for token, followers in closed.items():
            ranges = []
            for follower, rank in followers:
                # The follower itself and everything made from it since that merge.
                tokens = longer.get(follower, ())
                oldest = bisect_right(ages.get(follower, ()), rank - 1)
                stop = self.last[tokens[oldest]] if oldest < len(tokens) else \
                    self.number[follower] + 1
                ranges.append((self.number[follower], stop))
            edges: list[int] = []
            for start, stop in sorted(ranges):
                if edges and start <= edges[-1]:
                    edges[-1] = max(edges[-1], stop)
                else:
                    edges += (start, stop)
            self.state[token] = states.setdefault(tuple(edges), len(states))
        edges = list(states)
        # Number, id and next state of every token. Beginnings of tokens that are none get -1.
        self.arcs = {token: (number, self.ids[token], edges[self.state.get(token, 0)])
                     for token, number in self.number.items()}
        for token in self.number:
            for stop in range(1, len(token)):
                self.arcs.setdefault(token[:stop], (-1, -1, ()))

    def encode(self, word: str) -> list[int]:
        """Ids on the one path that spells the word.

        The word is read once from left to right. Exactly one path leads to any place in it, so each
        place has one state, reached by one transition, and no transition is ever taken back.
        """
        if not word:
            return []
        size, arcs = len(word), self.arcs
        # For each place: where the token that ends here starts, its id, and the state it leads to.
        came: list[tuple[int, int, tuple[int, ...]] | None] = [None] * (size + 1)
        came[0] = (0, -1, ())
        for place in range(size):
            edges = came[place][2]
            for stop in range(place + 1, size + 1):
                token = word[place:stop]
                arc = arcs.get(token if stop < size else token + self.end_of_word)
                if arc is None:
                    break  # no token starts like this
                number, found, after = arc
                # An odd position in the list of range limits means inside a range.
                if number >= 0 and came[stop] is None and not (
                        edges and bisect_right(edges, number) & 1):
                    came[stop] = (place, found, after)
        ids, place = [], size
        while place:
            place, found, _ = came[place]
            ids.append(found)
        return ids[::-1]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes lower-cased words with a ``TokenAutomaton``; built once per Python worker."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [tuple(m) if not isinstance(m, str) else tuple(m.split(" "))
                  for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.added_split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") \
            if self.added else None
        labels = {**{i: t for t, i in model["vocab"].items()},
                  **{i: t for t, i in self.added.items()}}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.letters = byte_letters()
        self.any_word = regex.compile(_SPLIT)
        # The same words for texts without unusual characters, by the faster module.
        self.plain_word = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
        self.words = PieceIds(lambda words: [pack(self.automaton.encode(
            "".join([self.letters[b] for b in word.encode()]))) for word in words], _KEPT)
        self.pieces = PieceIds(lambda pieces: self.words.joined(
            [self.plain_word.findall(piece) for piece in pieces]), _KEPT)

    def _plain(self, text: str) -> np.ndarray:
        text = unicodedata.normalize("NFC", text)
        # Letters are lowered one by one, so a final capital sigma takes no special form.
        text = text.replace("Σ", "σ").lower()
        if OTHER_CHARACTERS.search(text):
            return self.words.of(self.any_word.findall(text))
        # No word crosses white space, so what stands between it is encoded on its own.
        return self.pieces.of(text.split())

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; added tokens in it get their own ids."""
        if self.added_split is None or "<" not in text:
            return self._plain(text)
        parts = self.added_split.split(text)
        return np.concatenate([
            np.array([self.added[p]], np.int32) if n % 2 else self._plain(p)
            for n, p in enumerate(parts)])

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Labels of the ids, joined by spaces; special tokens are kept."""
        labels = self.labels.take(tokens.flatten())
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(tokens).to_numpy(
            zero_copy_only=False))]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), labels), " ")


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The automaton of this Python worker; it is compiled once and keeps its words from task to task."""
    return WordTokenizer(json.loads(definition))


def _definition(context: SparkContext, path: str) -> Broadcast:
    """The tokenizer file's text, which is as large as its vocabulary, for all workers."""
    with open(path, encoding="utf-8") as file:
        return context.broadcast(file.read())


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``documents`` with ``tokens``, the ids of the whole ``text``, in place of ``text``.

    ``tokenizer_path`` is a byte-level BPE file with word ends, lower case and dropped
    white space. A null, empty or blank text has no tokens. Rows are encoded one by one:
    repeated rows give repeated results. A column named ``tokens`` is replaced.
    """
    definition = _definition(documents.sparkSession.sparkContext, tokenizer_path)
    kept = documents.drop("tokens")
    schema = kept.drop("text").withColumn("tokens", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [tokenizer.encode(t or "") for t in part.column("text").to_pylist()]
                edges = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids)))
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, tokens],
                                                 [*rest.schema.names, "tokens"])

    return kept.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ids in ``tokens`` spell, token by token.

    No or null tokens give an empty text. A column named ``decoded`` is replaced.
    """
    definition = _definition(encoded.sparkSession.sparkContext, tokenizer_path)
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                text = pc.fill_null(tokenizer.decode(part.column("tokens")), "")
                yield pa.RecordBatch.from_arrays([*part.columns, text],
                                                 [*part.schema.names, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("")).schema)
