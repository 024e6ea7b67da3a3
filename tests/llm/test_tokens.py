"""Tokenization against the tokenizers library; texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from voronoi.llm.bpe import TokenAutomaton, decode_tokens, encode_texts
from voronoi.llm.token_files import TokenFile, read_token_files, write_token_files

TEXTS = [None, "", "  ", "Hello, it's 12 o'clock!\n\nBye", "ΣΑΣ İstanbul x²y", "a\x1cb c  d",
         "<|endoftext|> and <|startoftext|>", "the the thethe " * 50, "日本語 テキスト é 👩‍👧",
         "haha" * 200, "word\n word \tx ", "a b", "a b"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def table(spark):
    draw = random.Random(9)
    more = ["".join(draw.choice("abehtin o'1.\n") for _ in range(draw.randint(1, 90)))
            for _ in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + more)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)


def test_automaton_round_trip(table):
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    for row in decode_tokens(encode_texts(table, file), file).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.tokens == ids, texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(table.limit(0), file).count() == 0


def test_small_automaton():
    merges = [("a", "a"), ("a", "b</w>"), ("aa", "a</w>")]
    names = ["a", "b", "a</w>", "b</w>", *map("".join, merges)]
    automaton = TokenAutomaton({t: i for i, t in enumerate(names)}, merges)
    spelled = {w: [names[i] for i in automaton.encode(w)] for w in ("aaa", "aaaa", "aab", "ab", "aaab")}
    assert spelled == {"aaa": ["aaa</w>"], "aaaa": ["aa", "a", "a</w>"], "aab": ["aa", "b</w>"],
                       "ab": ["ab</w>"], "aaab": ["aa", "ab</w>"]}


def test_token_files(spark, table):
    file = path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    places = write_token_files(table, file, length=16)
    got = sorted(read_token_files(places).collect(), key=lambda r: r.start)
    start = 0
    for row, text in zip(got, sorted(table.collect(), key=lambda r: r.doc_id), strict=True):
        ids = [*library.encode(text.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (text.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    last = max((r for r in got if r.file == got[0].file), key=lambda r: r.place)
    ids, mask = TokenFile(last.file).sequence((last.place + last.n_tokens - 1) // 16)
    assert len(ids) == len(mask) == 16
    assert mask.sum() == (last.place + last.n_tokens - 1) % 16 + 1
    assert write_token_files(table.limit(0), file).count() == 0
    assert pa.types.is_uint16(TokenFile(last.file).reader.schema.field("ids").type.value_type)
