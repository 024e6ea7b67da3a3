"""Packing against an exhaustive search and the tokenizers library; texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from voronoi.llm.packing import Costs, best_cuts, pack_documents, possible_cuts
from voronoi.llm.queries import packed_sequences
from voronoi.llm.word_pieces import WordPieceTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cost(cuts, penalty, length, window):
    total = 0
    for a, b in zip(cuts, cuts[1:]):
        if b - a > length:
            return float("inf")
        padding = 0 if (b - a) & (b - a - 1) == 0 else length - (b - a)
        total += padding + penalty[b] + window
    return total


def test_best_cuts_are_the_cheapest():
    draw = random.Random(1)
    for _ in range(150):
        length = draw.randint(1, 12)
        places = [0]
        while len(places) < draw.randint(2, 9):
            places.append(places[-1] + draw.randint(1, length))
        penalty = {p: draw.choice([0, 1, 2.5, 7]) for p in places}
        got = best_cuts(np.array(places), np.array([penalty[p] for p in places]), length).tolist()
        inner = places[1:-1]
        least = min(cost([0, *some, places[-1]], penalty, length, 1)
                    for n in range(len(inner) + 1) for some in combinations(inner, n))
        assert set(got) <= set(places) and got[0] == 0 and got[-1] == places[-1]
        assert cost(got, penalty, length, 1) == least


def test_possible_cuts():
    places, penalties = possible_cuts(np.array([100, 1000]), np.array([40, 100, 120]), 1024, Costs(1, 2))
    assert places[:5].tolist() == [0, 40, 100, 120, 136]
    assert penalties[:5].tolist() == [1, 1, 0, 1, 2]
    assert (places[-1], penalties[-1]) == (1000, 0) and np.diff(places).max() <= 64


def test_words_as_the_library(spark):
    tokenizer, draw = WordPieceTokenizer(open(FILE).read()), random.Random(4)
    assert tokenizer.by_word
    texts = ["", " ", "It's 3.14. Yes!\"\n\nNo?", "İstanbul ΣΑΣ x²y", "a\x1cb", "<|endoftext|> a", "ªº _a_"]
    texts += ["".join(draw.choice("abehtin' o1.É_-\n") for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert tokenizer.encode(text).tolist() == tokenizer.library.encode(
            text, add_special_tokens=False).ids, text
    ids = tokenizer.encode("It is 3.14 now. Yes!\" No")
    ends = tokenizer.sentence_ends(ids)
    assert tokenizer.library.decode(ids[:ends[0]].tolist()).endswith("now</w> .</w>") and len(ends) == 2


def check(rows, texts, length):
    """Every id is in one piece, and sequences have no gaps; returns the padding."""
    library = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    padding = 0
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length
        padding += 0 if at & (at - 1) == 0 else length - at
    return padding


def test_packed_sequences(spark, tmp_path):
    draw = random.Random(7)
    words = "river stone Haus über count 12 e.g. well".split()
    texts = {i: " ".join(draw.choice(words) + draw.choice(["", "", "", ".", "!"])
                         for _ in range(draw.randint(1, 900))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n ", 203: "word " * 30_000, 204: "a" * 20_000}
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string") \
        .repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rows = packed_sequences(spark, str(tmp_path)).collect()
    padding = check(rows, texts, 4096)
    assert padding < 0.01 * sum(r.length for r in rows)


def test_odd_rows_and_short_sequences(spark):
    rows = [(None, "One two. Three"), (5, "same"), (5, "same"), (6, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    got = pack_documents(table, FILE, end=2, length=3).collect()
    assert sum(r.length for r in got) == 5 + 2 + 2 + 1
    assert {r.doc_id for r in got} == {None, 5, 6}
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= 3 for r in got)
    assert pack_documents(table.limit(0), FILE, end=2).count() == 0
