"""Cutting texts into pieces that are tokenized on their own, and remembering the pieces' ids."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np

# Characters for which Python's classes and Unicode's letter, number and space properties
# agree: Latin letters and marks, common punctuation. Texts with others take the slower path.
OTHER_CHARACTERS = re.compile("[^\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]")


class PieceIds:
    """Token ids of pieces as packed 32-bit integers, kept for the first ``most`` distinct pieces.

    ``encode`` gives the packed ids of several pieces. Frequent pieces turn up early, so
    once the store is full the rest is rare and encoded when it occurs. Memory stays
    bounded however long a task runs.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 500_000):
        self.encode = encode
        self.most = most
        self.known: dict[str, bytes] = {}

    def each(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of every piece."""
        packed = list(map(self.known.get, pieces))
        if None in packed:
            new = list(dict.fromkeys(p for p, ids in zip(pieces, packed, strict=True)
                                     if ids is None))
            fresh = dict(zip(new, self.encode(new), strict=True))
            packed = [fresh[p] if ids is None else ids
                      for p, ids in zip(pieces, packed, strict=True)]
            if len(self.known) + len(fresh) <= self.most:
                self.known.update(fresh)
        return packed

    def of(self, pieces: list[str]) -> np.ndarray:
        """Ids of all pieces, one after the other."""
        return np.frombuffer(b"".join(self.each(pieces)), np.int32)

    def joined(self, groups: list[list[str]]) -> list[bytes]:
        """Packed ids of every group of pieces."""
        packed = iter(self.each(list(chain.from_iterable(groups))))
        return [b"".join(islice(packed, len(group))) for group in groups]


def pack(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()
