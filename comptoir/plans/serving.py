"""Reads of the published collections, as the serving side makes them:
whole-collection scans, one country's yearly revenue, country revenue at a
chosen grain and the metadata of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.ordering import served_order
from comptoir.plans.publish import COLLECTION_FIELDS, read_collection, read_metadata
from comptoir.plans.warehouse import Warehouse

# Country revenue collection served for each grain a reader may pick.
SERVED_GRAINS = {"year": "ca_by_year_country", "month": "ca_by_month_country",
                 "day": "ca_by_day_country"}


def served_scan(spark: SparkSession, wh: Warehouse, collection: str,
                ordered: bool = False) -> DataFrame:
    """All documents of one collection: no paging or filter; in listing
    order when ``ordered``."""
    if collection not in COLLECTION_FIELDS:
        raise ValueError(f"unknown collection {collection!r}")
    docs = read_collection(spark, wh, collection)
    return served_order(docs) if ordered else docs


def country_revenue_collection(grain: str) -> str:
    if grain not in SERVED_GRAINS:
        raise ValueError(f"grain must be one of {sorted(SERVED_GRAINS)}, not {grain!r}")
    return SERVED_GRAINS[grain]


def served_ca_by_grain(spark: SparkSession, wh: Warehouse, grain: str,
                       ordered: bool = False) -> DataFrame:
    """Country revenue documents at ``grain`` (year, month or day)."""
    collection = country_revenue_collection(grain)
    fields = [n for n, _ in COLLECTION_FIELDS[collection]]
    docs = read_collection(spark, wh, collection).select(*fields, "last_updated")
    return served_order(docs) if ordered else docs


def ca_for_country(spark: SparkSession, wh: Warehouse, pays: str) -> DataFrame:
    """Yearly revenue of one country, matched exactly (case and spaces count)."""
    docs = read_collection(spark, wh, "ca_by_year_country")
    return docs.where(F.col("pays") == F.lit(pays)).select("annee", "pays", "chiffre_affaires")


def metadata_lookup(spark: SparkSession, wh: Warehouse, table_name: str) -> DataFrame:
    """The metadata row of ``table_name`` (the latest if several), or no row."""
    meta = read_metadata(spark, wh).where(F.col("table") == F.lit(table_name))
    return meta.orderBy(F.desc("last_updated")).limit(1)
