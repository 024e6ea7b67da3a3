"""All pipeline stages, one after the other; documents and credentials are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES, known_languages, one_of_each_group, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river and a stone under old trees with some quiet water".split(),
         "de": "der Fluss und ein Stein unter alten Bäumen mit etwas stillem Wasser".split()}


def text(draw, lang):
    return " ".join(draw.choice(WORDS[lang]) + str(draw.randint(0, 99)) * draw.randint(0, 1)
                    for _ in range(80))


def documents(spark):
    draw = random.Random(3)
    rows = [(i, text(draw, lang), lang, f"s{i % 3}") for i in range(60) for lang in ["en", "de"][i % 2:][:1]]
    copy = rows[4][1]
    rows += [(60, copy, "en", "s0"), (61, copy.replace("river", "brook", 1), "en", "s1"),
             (5, text(draw, "en"), "en", "s2"),  # another text under a used id
             (62, "12 34", "en", "s0"), (63, None, "en", "s0"),
             (64, text(draw, "en") + " password = hunter2secret", "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).coalesce(1)


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay(spark, label):
    rows = [(1, "plain words", label), (2, "12 34", label), (3, None, "en"), (4, "", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert known_languages(spark, table, "").collect() == [rows[0]]


def test_repeated_ids_lose_no_text(spark):
    table = documents(spark)
    kept = one_of_each_group(spark, table, "").collect()
    texts = {r.text for r in table.collect()}
    assert len(kept) == len(texts) - 1  # the changed copy; the equal one is no text of its own
    assert {r.doc_id for r in kept}.isdisjoint({60, 61}) and [r.doc_id for r in kept].count(5) == 2
    assert one_of_each_group(spark, table.limit(0), "").count() == 0


def test_all_stages(spark, tmp_path):
    table = documents(spark)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    docs, sizes = table, {}
    for name, stage in STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        sizes[name] = docs.count()
        if name != STAGES[-1][0]:
            assert docs.columns == table.columns
        if name == "secret removal":
            assert sizes[name] == before.count()
            assert not docs.where("text like '%hunter2secret%'").count()
    assert sizes["language identification"] == table.count() - 2
    assert sizes["near-duplicate removal"] == sizes["language identification"] - 2
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {tuple(library.encode(r.text, add_special_tokens=False).ids) for r in before.collect()}
    got = run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "lang", "source", "tokens"]
    assert {tuple(r.tokens) for r in docs.collect()} == texts
    assert got.count() == docs.count() and corpus_pipeline.STAGES is STAGES
