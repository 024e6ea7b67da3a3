"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)`` with ``docs`` as the stage before left
them, and returns a DataFrame that is written and read again for the next stage.
All stages but the last return the columns of ``documents``. Stages that read texts in Python
limit the session's Arrow batches, as their result is computed only when it is written.

1. Documents without a recognisable language go; ``lang`` becomes the language found,
   or stays as it is if no document tells what its language looks like.
2. Of each group of near-duplicates the first document stays.
3. Secrets are cut out of the texts; no document goes.
4. Sources are brought to their target weights: documents are left out or repeated.
5. Texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.llm.bpe import encode_texts
from voronoi.llm.languages import UNKNOWN, has_letter, identify_languages, learn_languages
from voronoi.llm.mixing import mix_sources
from voronoi.llm.near_duplicates import remove_near_duplicates
from voronoi.llm.queries import tokenizer_file
from voronoi.llm.secrets import redact_secrets
from voronoi.llm.storage import corpus_table, limit_batches, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null or have no letter, and correct ``lang`` of the others.

    If no language can be learned from the documents, the others keep their ``lang``.
    """
    limit_batches(spark)
    trees = learn_languages(docs)
    if not trees.languages:
        return docs.where(has_letter("text"))
    found = identify_languages(docs, trees).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    limit_batches(spark)
    return remove_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count the characters again."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    return mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(
        F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, source, tokens``."""
    limit_batches(spark)
    return encode_texts(docs.select("doc_id", "lang", "source", "text"),
                        tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("secret removal", without_secrets),
    ("source mixing", weighted_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
