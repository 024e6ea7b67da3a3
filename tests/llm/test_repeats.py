"""Repeated passages and near-duplicates against brute force; the texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from voronoi.llm import near_duplicates
from voronoi.llm.bagminhash import overlap, packed_shingles, shingle_counts, signatures
from voronoi.llm.components import connected_components
from voronoi.llm.near_duplicates import near_duplicate_groups, similar_pairs
from voronoi.llm.passages import remove_repeated_passages
from voronoi.llm.words import split_words

SCHEMA = "doc_id long, text string, hash string, component string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = [draw.choice(words) for _ in range(70)]
    rows = []
    for i in range(60):
        own = [draw.choice(words) for _ in range(draw.choice([3, 40, 120]))]
        if i % 4 == 0:
            own[1:1] = passage[draw.randint(0, 15):]
        rows.append((i, "  ".join(own[:5]) + "\n" + " ".join(own[5:])))
    for i in range(60, 90):  # near copies of one text
        copy = rows[8][1].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    return rows + [(90, rows[2][1]), (91, None), (92, ""), (93, " \n "), (94, "ein wort"),
                   (95, "ein  wort"), (96, "same " * 130), (97, "same " * 60)]


def test_repeated_passages(spark, texts):
    rows = [(*r, "h", "c") for r in texts] + [(None, texts[0][1], "h", "c")]
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA).repartition(5), window=20).collect()}
    assert len(got) == len(rows) and got[None].n_removed == 0
    first: dict[tuple, int] = {}
    for key, text in texts:
        words = (text or "").split()
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k:k + 20]), key) < key:
                covered[k:k + 20] = [True] * 20
        kept = " ".join(w for w, c in zip(words, covered, strict=True) if not c)
        assert (got[key].n_words, got[key].n_removed, got[key].kept_text) == (
            len(words), sum(covered), kept)
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def _bag(text: str | None) -> Counter:
    words = (text or "").split()
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    return Counter(runs or ([tuple(words)] if words else []))


def test_near_duplicate_groups(spark, texts):
    table = spark.createDataFrame([(*r, "h", "c") for r in texts], SCHEMA).repartition(5)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(table).collect()}
    group = {i: i for i, _ in texts}
    bags = [(i, _bag(t)) for i, t in texts]
    for n, (i, one) in enumerate(bags):
        for j, other in bags[n + 1:]:
            if one and (one & other).total() >= 0.8 * (one | other).total():
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert got == group
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Copies of a text are similar to it, but few of them to each other."""
    draw = random.Random(9)
    text = [f"word{i}" for i in range(150)]  # made up, like the changes below
    rows = []
    for i in range(400):
        copy = text.copy()
        for place in draw.sample(range(150), 0 if i == 200 else draw.choice([2, 3])):
            copy[place] = f"changed{i}"
        rows.append((i, " ".join(copy), "h", "c"))
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar_pairs(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "similar_pairs", counted)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    bags = [_bag(r[1]) for r in rows]
    alone = sum((bags[200] & b).total() < 0.8 * (bags[200] | b).total() for b in bags)
    assert alone == 0 and {r.group_id for r in got} == {0}
    assert sum(compared) < 4 * len(rows), compared


def test_signatures_estimate_the_weighted_similarity():
    draw = random.Random(1)
    one = [draw.choice("abcdefgh") for _ in range(400)] * 2
    other = [draw.choice("abcdefgh") if draw.random() < 0.04 else w for w in one]
    words = split_words(pa.array([" ".join(one), " ".join(other)]))
    bags = _bag(" ".join(one)), _bag(" ".join(other))
    true = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    found = signatures(*shingle_counts(words, 5), 2, 4000)
    assert abs((found[0] == found[1]).mean() - true) < 0.04
    packed = packed_shingles(words, 5).to_pylist()
    assert abs(overlap(*packed) - true) < 1e-9


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_components_stopped_early_are_parts_of_the_whole_ones(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a long, b long")
    rows = connected_components(links, rounds=1).collect()
    assert sorted(r.node for r in rows) == [*range(1, 41), 50, 51]
    assert all(r.component <= r.node and (r.component < 50) == (r.node < 50) for r in rows)
