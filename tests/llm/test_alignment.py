"""Token alignment against a plain comparison of all tokens; texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from voronoi.llm import alignment
from voronoi.llm.alignment import align_tokens, count_links, gallop, overlaps
from voronoi.llm.bpe import byte_letters
from voronoi.llm.queries import aligned_tokens

BYTE, PIECE = (os.path.join(os.environ["TOKENIZER_DIR"], f)
               for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_gallop():
    draw = np.random.default_rng(2)
    for size in (1, 2, 50, 400):
        values = np.unique(draw.integers(0, 900, size))
        keys = draw.integers(-3, 905, 60)
        start = draw.integers(0, len(values) + 1, 60)
        assert (gallop(keys, values, start) == np.searchsorted(values, keys)).all()


def plain(text):
    """(ids and byte ranges of a, of b), or None without tokens."""
    library = Tokenizer.from_file(BYTE)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE)
    letters = {c: bytes([i]) for i, c in enumerate(byte_letters())}
    whole = (" " + (text or "")).encode()
    a = library.encode(" " + (text or ""), add_special_tokens=False).ids
    b = pieces.encode(text or "")
    spelled = [[b"".join(letters[c] for c in library.id_to_token(i)) for i in a], []]
    for i in b:
        name = pieces.id_to_piece(i)
        code = re.fullmatch("<0x(..)>", name)
        spelled[1].append(bytes([int(code[1], 16)]) if code else name.replace("▁", " ").encode())
    if not text or any(b"".join(s) != whole for s in spelled):
        return None
    result = []
    for ids, parts in zip((a, b), spelled):
        at, tokens = 0, []
        for i, part in zip(ids, parts):
            tokens.append((i, at, at + len(part)))
            at += len(part)
        result.append(tokens)
    return result


def expected(texts):
    tokens = [plain(t) for t in texts]
    links = [[(i, j) for i, s, e in t[0] for j, u, v in t[1] if s < v and u < e] if t else []
             for t in tokens]
    count = Counter(pair for row in links for pair in set(row))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for t, row in zip(tokens, links):
        a, b = t or ([], [])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if lo < e <= hi) for side in (a, b))
                          for lo, hi in zip([0, *ends], ends))
        yield (len(a), len(b), len(ends), len(row), sum(count[p] == best[p[0]] for p in row),
               sum(count[p] for p in row), hashlib.sha256(groups.encode()).hexdigest() if t else "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = "the unbelievable Straße 1999 naïve don't e-mail qzxv <|endoftext|> <s> 日本".split()
    more = [draw.choice(["", " "]) + draw.choice([" ", " ", "  ", "\n"]).join(
        draw.choice(words) for _ in range(draw.randint(1, 25))) for _ in range(80)]
    return [None, "", " ", "a", "x▁y", "tab\tand\r\nline ", "\0", "café ﬁ", *more, "same", "same"]


def test_aligned_tokens(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .selectExpr("*", "'x' as `row`", "1 as pair").repartition(3) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(aligned_tokens(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in got] == list(expected(texts))


def test_pairs_beyond_the_broadcast_and_odd_rows(spark, texts):
    rows = [(None, t) for t in texts] + [(7, "the same id"), (7, "the same id")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    results = [sorted(map(str, count_links(align_tokens(table, BYTE, PIECE), most).collect()))
               for most in (0, 20, 1 << 20)]
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)
    assert count_links(align_tokens(table.limit(0), BYTE, PIECE)).count() == 0


def test_repeated_words_are_aligned_once(monkeypatch):
    """Rows agree with those of whole texts, whether words are kept or not."""
    with open(BYTE, encoding="utf-8") as first, open(PIECE, "rb") as second:
        pair = alignment.TokenizerPair(first.read(), second.read())
    # Made-up texts; one tokenizer changes the tab and the ligature.
    texts = ["the unbelievable the e-mail", "e-mail the the\n", "a tab\tin the text", "x  y", None, "",
             "the unbelievable ﬁ end", "in the end"]
    part = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    with monkeypatch.context() as patch:
        patch.setattr(pair, "separable", lambda text: False)
        whole = alignment.Alignments(pair).align(part)

    aligned = []
    monkeypatch.setattr(alignment, "overlaps", lambda *lists: aligned.append(len(lists[1]) - 1)
                        or overlaps(*lists))
    for most, distinct in ((0, 4), (1000, 0)):
        words = alignment.Alignments(pair, most)
        assert words.align(part).equals(whole)
        aligned.clear()
        assert words.align(part.slice(0, 2)).equals(whole.slice(0, 2))
        assert sum(aligned) == distinct
