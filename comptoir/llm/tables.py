"""Readers and small column helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def fold(key: str, n: int) -> Column:
    """Which of ``n`` folds a row belongs to, from the crc32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n
