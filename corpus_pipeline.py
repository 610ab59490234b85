"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before kept; its result is written and read again before the next one.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import decontamination, lines, packing, simhash, toxicity
from comptoir.llm.queries import vocabulary_file
from comptoir.llm.tables import fold, table
from comptoir.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models reject go."""
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity.toxicity_scores(docs, labels)
    return docs.join(scores.where(F.col("predicted") == 1).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier one go; the documents stay."""
    return lines.without_lines(docs, lines.repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest id stays."""
    groups = simhash.simhash_groups(docs, shingle=3, max_distance=3)
    return docs.join(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = decontamination.leaked_items(docs, table(spark, data_dir, "benchmark"))
    return docs.join(materialize(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents become training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
