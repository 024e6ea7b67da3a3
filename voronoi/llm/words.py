"""NumPy word hashing over Arrow string columns.

A text is cut into words at separator bytes, and every word and every run of
``n`` consecutive words gets a 64-bit hash. The arithmetic is vectorised over
a whole Arrow column, so no Python object is made per word. Hashes depend only
on the bytes, so they agree between tasks, workers and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

_CHUNK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse)]))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of all documents of a column, in order.

    ``first[i]:first[i + 1]`` are document i's words and ``offset[i]`` is the place of
    its first byte; ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, document offsets) of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(column) else (
        data[:0], np.zeros(1, np.int64))


def split_words(column: pa.Array, separators: bytes = WHITESPACE,
                fold: np.ndarray | None = None) -> Words:
    """Words of every document; ``fold`` maps bytes to the bytes they are hashed as."""
    data, offsets = text_buffer(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + _CHUNK, len(data))
        while stop < len(data) and inside[data[stop - 1]]:
            # Move the cut behind the next separator, so that no word is split.
            gap = np.flatnonzero(~inside[data[stop:stop + _CHUNK]])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(stop + _CHUNK, len(data))
        piece = data[at:stop]
        word = inside[piece]
        lo, hi = np.searchsorted(offsets, (at, stop))
        cuts = offsets[lo:hi] - at
        fresh = np.empty(len(piece), bool)
        fresh[0], fresh[1:] = True, ~word[:-1]
        fresh[cuts] = True
        start = np.flatnonzero(word & fresh)
        last = np.empty(len(piece), bool)
        last[-1], last[:-1] = True, ~word[1:]
        last[cuts[cuts > 0] - 1] = True
        end = np.flatnonzero(word & last) + 1
        up, down = _POWERS.upto(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = stop
    if starts:
        start, end, value = map(np.concatenate, (starts, ends, hashes))
    else:
        start = end = np.zeros(0, np.int64)
        value = np.zeros(0, np.uint64)
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, value)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; entry i covers words i to i + n - 1.

    Runs are taken over the whole array: the caller leaves out those that cross
    a document's end (see ``runs_inside``).
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size, part = 1, words
    total, taken = None, 0
    while True:  # binary expansion of n: part covers ``size`` words
        if n & size:
            piece = part[taken:taken + len(words) - n + 1]
            scale = np.uint64(pow(int(_BASE), taken, 1 << 64))
            total = piece * scale if total is None else total + piece * scale
            taken += size
        if taken == n:
            return mix(total)
        part = part[:-size] + part[size:] * np.uint64(pow(int(_BASE), size, 1 << 64))
        size *= 2


def runs_inside(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, document) of every run of ``n`` words that lies in one document."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    document = np.repeat(np.arange(len(count)), count)
    before = np.concatenate([[0], np.cumsum(count)])[:-1]
    return np.arange(len(document)) - before[document] + first[:-1][document], document


def slices(batch: pa.RecordBatch, text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size, dtype=np.int64) - size) // limit
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(lo, hi - lo)
