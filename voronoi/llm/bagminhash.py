"""BagMinHash signatures of word-shingle multisets.

Every distinct shingle owns Poisson processes, one for each interval of a ladder
of weights: (0, 1], (1, 2], (2, 4], (4, 8] and so on. A point of an interval's
process has a time, a signature component, and a place in the interval that is
found by halving it again and again. The point counts for a multiset if the
shingle's count reaches its place. A component of the signature is the earliest
point that counts, so two multisets agree in a component with a chance equal to
their weighted Jaccard similarity.

Points come in order of time, so a text only draws those that can still be the
earliest of a component: about one per shingle, however long the signature is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from voronoi.llm.words import Words, mix, run_hashes, runs_inside

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle hash, count) of every document's distinct shingles, by document.

    Texts shorter than ``length`` words are one shingle. Hashes keep 48 bits.
    """
    start, document = runs_inside(words.first, length)
    value = run_hashes(words.hash, length)[start]
    size = np.diff(words.first)
    for n in range(1, length):
        short = np.flatnonzero(size == n)
        if len(short):
            document = np.append(document, short)
            value = np.append(value, run_hashes(words.hash, n)[words.first[short]] + np.uint64(n))
    key = np.sort(document.astype(np.uint64) << np.uint64(48) | value >> np.uint64(16))
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
    count = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), count


def signatures(document: np.ndarray, shingle: np.ndarray, count: np.ndarray, documents: int,
               components: int) -> np.ndarray:
    """Array of shape (documents, components); each value names the earliest point.

    Documents without shingles have all zeros.
    """
    result = np.zeros((documents, components), np.uint64)
    weight = np.bincount(document, count, documents)
    # Early enough that nearly every text fills all components; the rest gets more time.
    until = (np.log(components) + 4) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        mine = open_[document]
        best, name = _earliest(document[mine], shingle[mine], count[mine], documents, components,
                               until)
        full = open_ & np.isfinite(best).all(1)
        result[full] = name[full]
        open_ &= ~full
        until = until * 2
    return result


def _earliest(document: np.ndarray, shingle: np.ndarray, count: np.ndarray, documents: int,
              components: int, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Earliest points up to each document's time limit: (time, name) per component."""
    spots, times, names = [], [], []
    low, width = 0, 1
    while len(document):
        seed = mix(shingle * _GOLDEN + np.uint64(low))
        owner, reach, state = document, count - low, seed
        time = np.zeros(len(owner))
        while len(owner):
            state = state + _GOLDEN
            draw = mix(state)
            time = time - np.log(((draw >> np.uint64(12)) + 0.5) / 2**52) / (components * width)
            soon = time < until[owner]
            owner, reach, state, time = owner[soon], reach[soon], state[soon], time[soon]
            name = mix(draw[soon])
            # The bits of ``name`` choose halves of the interval down to single counts.
            counts = (name & np.uint64(width - 1)).astype(np.int64) < reach
            part = (name >> np.uint64(32)) % np.uint64(components)
            spots.append((owner * components + part.astype(np.int64))[counts])
            times.append(time[counts])
            names.append(name[counts])
        low, width = low + width, max(low + width, 1)
        more = count > low
        document, shingle, count = document[more], shingle[more], count[more]
    spot, time, name = map(np.concatenate, (spots, times, names))
    best = np.full(documents * components, np.inf)
    np.minimum.at(best, spot, time)
    winner = np.zeros(len(best), np.uint64)
    won = time == best[spot]
    winner[spot[won]] = name[won]
    return best.reshape(-1, components), winner.reshape(-1, components)


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per document and band of consecutive components."""
    rows = signature.reshape(len(signature), bands, -1)
    total = np.zeros(rows.shape[:2], np.uint64)
    for n in range(rows.shape[2]):
        total = mix(total * _GOLDEN + rows[:, :, n])
    return mix(total + np.arange(bands, dtype=np.uint64))


def packed_shingles(words: Words, length: int) -> pa.Array:
    """Each document's shingles with repeats, as sorted 32-bit hashes in one binary value."""
    document, value, count = shingle_counts(words, length)
    document = np.repeat(document, count)
    short = np.repeat((value >> np.uint64(16)).astype(np.uint32), count)
    edges = np.searchsorted(document, np.arange(len(words.first)))
    return pa.array([short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)],
                    pa.binary())


def overlap(one: bytes, other: bytes) -> float:
    """Weighted Jaccard similarity of two packed shingle multisets."""
    a, b = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
    if not len(a) or not len(b):
        return 0.0
    both = np.sort(np.concatenate([_numbered(a), _numbered(b)]))
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def _numbered(values: np.ndarray) -> np.ndarray:
    """Tell repeats of a value apart: the n-th one becomes (value, n)."""
    place = np.arange(len(values))
    first = np.maximum.accumulate(np.where(np.diff(values, prepend=values[:1] ^ 1) != 0, place, 0))
    return values.astype(np.uint64) << np.uint64(32) | (place - first).astype(np.uint64)


