"""Silver jobs over the landed line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import cleaning
from comptoir.sources.tables import client_lines, purchase_lines


def load_silver_achats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_achats(purchase_lines(spark, data_dir))


def load_silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_clients(client_lines(spark, data_dir))


def silver_achats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase lines: typed, one row per distinct landed line."""
    return load_silver_achats(spark, data_dir)


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers: one row per id, first line wins by id then e-mail."""
    return load_silver_clients(spark, data_dir)


def quarantine_achats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines silver drops or cannot fully read, with the reason."""
    return cleaning.purchase_quarantine(purchase_lines(spark, data_dir))


def quarantine_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines silver drops, with the reason."""
    return cleaning.client_quarantine(client_lines(spark, data_dir))


def strict_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept purchase lines whose date text cannot be read."""
    return cleaning.unreadable_purchase_dates(purchase_lines(spark, data_dir))
