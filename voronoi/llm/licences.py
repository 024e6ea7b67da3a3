"""Licence scans: runs of words compared with licence templates.

Text is normalised to lower-case words without punctuation. A run of words matches
a template if the Dice coefficient of their word-bigram multisets reaches the
threshold. The coefficient bounds the size of a match from both sides, and with it
the share of the template that a text must hold, so most texts are compared with no
template. A match begins and ends at bigrams of its template, anywhere in a line.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voronoi.llm.licence_texts import TEMPLATES
from voronoi.llm.words import run_hashes, slices, split_words

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)

RESULT = ("doc_id long, licences array<struct<licence:string, score:double, "
          "start:int, end:int>>")


class LicenceMatcher:
    """Bigram counts of the templates and the search for them in a column of texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        if not 0 < least <= 1:
            raise ValueError("the threshold lies above 0 and at most at 1")
        self.least = least
        counts = []
        self.names = []
        for name, text in templates:
            words = split_words(pa.array([text]), _SEPARATORS, _FOLD).hash
            if len(words) > 1:
                self.names.append(name)
                counts.append(np.unique(run_hashes(words, 2), return_counts=True))
        self.bigrams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(b for b, _ in counts)]))
        # How often each template (column) has each bigram (row).
        self.held = np.zeros((len(self.bigrams), len(counts)), np.int32)
        for k, (bigram, n) in enumerate(counts):
            self.held[np.searchsorted(self.bigrams, bigram), k] = n
        self.size = self.held.sum(0)
        # A match shares at least so many bigrams with its template.
        self.needed = np.ceil(self.size * least / (2 - least) - 1e-9).astype(int)
        # Most bigrams fail this small table, which is faster than a search.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.bigrams & np.uint64(0xFFFFF)] = True

    def candidates(self, at: np.ndarray, kind: np.ndarray) -> list[tuple]:
        """(rank, first word, end word, template, score) of the best match from each place.

        ``at`` has the places of known bigrams and ``kind`` their rows in ``held``. The
        rank puts matches first that share many bigrams and differ in few, so that a
        licence goes before a shorter one that it contains.
        """
        kinds, n = np.unique(kind, return_counts=True)
        shared = np.minimum(self.held[kinds], n[:, None]).sum(0)
        found = []
        for k in np.flatnonzero(shared >= self.needed).tolist():
            mine = self.held[kind, k] > 0
            place, limit = at[mine], self.held[kind[mine], k]
            size, needed = int(self.size[k]), int(self.needed[k])
            longest = int(size * (2 - self.least) / self.least)
            # A bigram counts as shared unless the run already has as many as the template.
            order = np.argsort(kind[mine], kind="stable")
            value = kind[mine][order]
            earlier = np.arange(len(order)) - limit[order]
            again = (earlier >= 0) & (value[earlier] == value)
            before = np.full(len(order), -1)
            before[order[again]] = order[earlier[again]]
            after = np.full(len(order), len(order))
            after[order[earlier[again]]] = order[again]
            # A run gets better by taking in the shared bigram before it, so it begins where
            # there is none, or where that bigram may already be there often enough.
            stop = np.searchsorted(place, place + longest)
            begins = np.ones(len(place), bool)
            begins[1:] = (np.diff(place) > 1) | (after[:-1] < stop[:-1])
            for i in np.flatnonzero(begins & (stop - np.arange(len(place)) >= needed)).tolist():
                common = np.cumsum(before[i:stop[i]] < i)
                length = place[i:stop[i]] - place[i] + 1
                score = 2 * common / (length + size)
                best = int(score.argmax())
                if score[best] >= self.least:
                    apart = int(length[best]) + size - 2 * int(common[best])
                    found.append((apart - int(common[best]), int(place[i]),
                                  int(place[i + best]) + 2, k, float(score[best])))
        return found

    def matches(self, at: np.ndarray, kind: np.ndarray) -> list[tuple]:
        """Candidates that do not overlap: best ranks first, then the best of the gaps left."""
        taken: list[tuple] = []
        parts = [(0, len(at))]
        while parts:
            low, high = parts.pop()
            if low >= high:
                continue
            fresh: list[tuple] = []
            for match in sorted(self.candidates(at[low:high], kind[low:high])):
                spot = bisect(fresh, match[1], key=lambda m: m[1])
                if (not spot or fresh[spot - 1][2] <= match[1]) and (
                        spot == len(fresh) or match[2] <= fresh[spot][1]):
                    fresh.insert(spot, match)
            for match in fresh:
                parts.append((low, int(np.searchsorted(at, match[1] - 1))))
                low = int(np.searchsorted(at, match[2]))
            if fresh:
                parts.append((low, high))
            taken += fresh
        return sorted(taken, key=lambda m: m[1])

    def search(self, column: pa.Array) -> list[list[dict]]:
        """Matches of each text by place, not overlapping."""
        words = split_words(column, _SEPARATORS, _FOLD)
        result: list[list[dict]] = [[] for _ in range(len(column))]
        if len(words.hash) < 2 or not len(self.bigrams):
            return result
        bigrams = run_hashes(words.hash, 2)
        at = np.flatnonzero(self.likely[bigrams & np.uint64(0xFFFFF)])
        kind = np.minimum(np.searchsorted(self.bigrams, bigrams[at]), len(self.bigrams) - 1)
        known = self.bigrams[kind] == bigrams[at]
        at, kind = at[known], kind[known]
        low = np.searchsorted(at, words.first[:-1])
        high = np.searchsorted(at, words.first[1:] - 1)
        for owner in np.flatnonzero(high - low >= self.needed.min()).tolist():
            origin = words.offset[owner]
            part = slice(low[owner], high[owner])
            for _, begin, end, k, score in self.matches(at[part], kind[part]):
                text = words.data[origin:words.end[end - 1]].tobytes()
                before = words.start[begin] - origin
                result[owner].append({
                    "licence": self.names[k], "score": score, "start": len(text[:before].decode()),
                    "end": len(text.decode())})
        return result


def find_licences(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``licences``: matches with licence, score, and place in code points (end exclusive).

    Every row gives one row. A null, empty or unmatched text has an empty array. Equally
    good matches go to the earlier place. Repeated rows give repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates, least)
        kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()),
                     pa.array(matcher.search(part.column("text")), kind)], ["doc_id", "licences"])

    return documents.select("doc_id", "text").mapInArrow(scan, RESULT)
