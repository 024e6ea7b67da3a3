"""A hash filter of bounded size, built by many tasks and sent to all of them.

The filter answers "was this 64-bit hash added?" and errs only by saying yes. Its
size has a fixed limit, so it can always be broadcast. The fuller it is,
the more hashes pass that were not added; users check what passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts are built by different tasks.
_PARTS = 64


class HashFilter:
    """``2 ** bits`` bits; every hash sets two of them in its part."""

    def __init__(self, words: np.ndarray, bits: int):
        self.words = words
        self.bits = bits

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        first, second = _places(hashes, self.bits)
        found = self.words[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8) & 1
        # Most hashes fail the first test; only the others need the second.
        at = np.flatnonzero(found)
        second = second[at]
        both = self.words[second >> np.uint64(3)] >> (second & np.uint64(7)).astype(np.uint8) & 1
        result = np.zeros(len(hashes), bool)
        result[at] = both == 1
        return result


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash; both lie in the part named by the highest bits."""
    inner = np.uint64(bits - 6)
    part = hashes >> np.uint64(58) << inner
    mask = (np.uint64(1) << inner) - np.uint64(1)
    return part | (hashes & mask), part | (hashes >> np.uint64(29) & mask)


def hash_filter(hashes: DataFrame, column: str, most_bits: int = 30) -> HashFilter:
    """Filter of all 64-bit hashes in a column, with 16 bits for each or ``2 ** most_bits`` in all.

    ``hashes`` is read twice, so it should be a stored table.
    """
    if not 16 <= most_bits <= 32:
        raise ValueError("most_bits must be from 16 to 32")
    bits = min(most_bits, max(16, (16 * hashes.count()).bit_length()))
    size = 1 << bits - 6

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            number = (values >> np.uint64(58)).astype(np.int64)
            for part in np.unique(number).tolist():
                marks = parts.setdefault(part, np.zeros(size, bool))
                for place in _places(values[number == part], bits):
                    marks[place & np.uint64(size - 1)] = True
        for part, marks in parts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()),
                 pa.array([np.packbits(marks, bitorder="little").tobytes()])], ["part", "bits"])

    rows = hashes.where(F.col(column).isNotNull()).select(F.col(column).cast("long")) \
        .repartition(_PARTS, F.shiftrightunsigned(column, 58)) \
        .mapInArrow(build, "part int, bits binary").collect()
    words = np.zeros(1 << bits - 3, np.uint8)
    for row in rows:
        words[row.part * size // 8:(row.part + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return HashFilter(words, bits)
