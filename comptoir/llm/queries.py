"""Training-data queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import (decontamination, divergence, language, neighbours, packing, pii, quality,
                          search, simhash, suffixes, tokencount, toxicity)
from comptoir.llm.tables import fold, table


def vocabulary_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    labels = table(spark, data_dir, "labels")
    scores = toxicity.toxicity_scores(table(spark, data_dir, "documents"), labels.where(fold("doc_id", 5) != 0))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), shingle=3, max_distance=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return decontamination.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without byte strings of 200 or more that occur elsewhere."""
    left = suffixes.without_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and their digest."""
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    found = language.predict_language(docs, docs.where(fold("doc_id", 3) != 1))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return tokencount.token_counts(table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from its language's other sources."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    labels = table(spark, data_dir, "labels")
    scores = quality.document_quality(table(spark, data_dir, "documents"), labels.where(fold("doc_id", 5) != 0))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "n_lines", "n_bad_lines")
