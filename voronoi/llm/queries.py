"""Corpus jobs over the tables of a folder: each takes ``(spark, folder)`` and returns a DataFrame.

They run the operators of this package on whole tables and condense their results
to identifiers, counts and checksums. ``TOKENIZER_DIR`` names the folder of
tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voronoi.llm import bpe, languages, secrets
from voronoi.llm.alignment import align_tokens, count_links
from voronoi.llm.collision_search import nearest_vectors
from voronoi.llm.exact_search import highest_scores
from voronoi.llm.licences import find_licences
from voronoi.llm.mixing import mix_sources
from voronoi.llm.near_duplicates import near_duplicate_groups
from voronoi.llm.packing import pack_documents
from voronoi.llm.passages import remove_repeated_passages
from voronoi.llm.storage import corpus_table
from voronoi.llm.token_files import read_token_files, write_token_files
from voronoi.llm.vector_blocks import finite
from voronoi.llm.whitening import fit_whitening, whiten_vectors


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth embedding."""
    vectors = corpus_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places and numbers of the secrets in every document."""
    found = secrets.find_secrets(corpus_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["rule"] < len(secrets.BASE_RULES))
    counts = [_count_of("secrets", r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mix_sources(corpus_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(corpus_table(spark, folder, "documents"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding, in steps of 1/1024."""
    whole = F.when(F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))),
                   F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)))
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"))
    return highest_scores(vectors, vectors.where("vec_id % 100 = 0")
                          .withColumnRenamed("vec_id", "query_id"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files."""
    places = write_token_files(corpus_table(spark, folder, "documents"),
                               tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(places).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of every document's word-piece ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_texts(
        corpus_table(spark, folder, "documents").select("doc_id", "text"), path)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return bpe.decode_tokens(encoded, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning.

    A document without an id is held out.
    """
    documents = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    trees = languages.learn_languages(documents.where(~held_out))
    return languages.identify_languages(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses to passages repeated from earlier ones."""
    return remove_repeated_passages(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, which counts in steps of 1/64.

    Without two different vectors nothing has any spread, and the result is empty.
    """
    # The limit keeps absurdly large entries within 64 bits.
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * 64, F.lit(2.0 ** 62)), F.lit(-2.0 ** 62))) + 1_000_000)
    vectors = corpus_table(spark, folder, "embeddings").where(finite(F.col("embedding"))) \
        .select("vec_id", steps.alias("vector"))
    fit = fit_whitening(vectors)
    columns = ("vec_id long, component int, n long, deviation long, whitened double, "
               "explained double, identity_error double")
    if fit is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return whiten_vectors(vectors, fit).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "white")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), F.col("white").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's pieces in sequences of 4,096 ids."""
    pieces = pack_documents(corpus_table(spark, folder, "documents"),
                            tokenizer_file("word_bpe_49k.json"), end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers group and overlap in every document."""
    aligned = align_tokens(corpus_table(spark, folder, "documents"),
                           tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups", checksum)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
