"""The gold job: KPI tables from the silver tables.

All revenue tables are rolled up from one exact day-by-country aggregate,
which is written once next to gold and read back, so the eight revenue
tables and their growth tables do not each re-read and re-join the
purchases.  The seven served tables are saved, each as a new version of its table; the
other twelve are built on request.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import GRAINS, REVENUE_PERIOD_COLUMN
from comptoir.operators import customers, growth, revenue
from comptoir.plans.silver_job import landed_until, read_silver
from comptoir.plans.warehouse import (Warehouse, latest_version, read_latest, version_name, write_counted,
                                      write_noted, write_version)

SAVED_TABLES = (
    "clients_by_year_country", "ca_by_year_country", "ca_by_month_country", "ca_by_day_country",
    "clients_growth_by_year", "ca_growth_by_year", "distribution_global",
)

BASE_TABLE = "_revenue_day_country"
BUILD_LOG = "_build_log"


# Saved tables that come from one silver table alone; the others need both.
CUSTOMER_TABLES = ("clients_by_year_country", "clients_growth_by_year")
PURCHASE_TABLES = ("ca_growth_by_year", "distribution_global")


class DataQualityError(RuntimeError):
    """A check that must pass before gold tables are saved did not."""


def gold_tables(achats: DataFrame, clients: DataFrame, base: DataFrame) -> dict[str, DataFrame]:
    """All 19 KPI tables, lazily, from silver purchases and customers and the
    day-by-country aggregate built from them."""
    tables: dict[str, DataFrame] = {
        "clients_by_year_country": customers.clients_by_year_country(clients),
    }
    for grain in GRAINS:
        tables[f"clients_by_{grain}"] = customers.clients_by_period(clients, grain)
    for grain in GRAINS:
        tables[f"ca_by_{grain}"] = revenue.rollup_revenue(base, grain, by_country=False)
    for grain in GRAINS:
        tables[f"ca_by_{grain}_country"] = revenue.rollup_revenue(base, grain, by_country=True)
    tables["clients_growth_by_year"] = growth.growth_rate(
        tables["clients_by_year_country"], "nb_clients", ["annee_inscription", "pays"])
    for grain in GRAINS:
        tables[f"ca_growth_by_{grain}"] = growth.growth_rate(
            tables[f"ca_by_{grain}"], "chiffre_affaires", [REVENUE_PERIOD_COLUMN[grain]])
    tables["distribution_global"] = revenue.distribution_global(achats)
    return tables


def silver_versions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(``src_file``, ``tag``): the current version of the silver tables behind revenue."""
    rows = [(table, version_name(latest_version(spark, wh.silver(table)))) for table in ("achats", "clients")]
    return spark.createDataFrame(rows, "src_file string, tag string")


def build_gold(spark: SparkSession, wh: Warehouse, strict: bool = True, built_at: datetime | None = None,
               saved: tuple[str, ...] = SAVED_TABLES, base: DataFrame | None = None) -> DataFrame:
    """Build the KPI tables from the silver tables of ``wh`` and save those
    named by ``saved``.  Returns one row per saved table with its row count.

    ``base`` is the day-by-country aggregate, if it is up to date already (see
    :mod:`comptoir.plans.restatement`); by default it is computed from silver.
    ``built_at`` (default: now) is stored with the tables in the build log, from
    which publishing takes it: see :func:`read_build_log`.

    With ``strict``, the build stops when silver recorded purchase dates it
    could not read.  It always stops when period totals and country totals
    do not reconcile.
    """
    achats = read_silver(spark, wh, "achats")
    clients = read_silver(spark, wh, "clients")
    if strict:
        rejects = read_silver(spark, wh, "date_rejects")
        if rejects.limit(1).count() > 0:
            raise DataQualityError("purchase lines with unreadable dates; see silver/date_rejects")

    if base is None:
        base = spark.read.parquet(write_noted(revenue.revenue_day_country(achats, clients), wh.gold(BASE_TABLE),
                                              silver_versions(spark, wh)))

    gaps = revenue.revenue_reconciliation(achats, base).where(F.col("ecart") != 0.0)
    if gaps.limit(1).count() > 0:
        raise DataQualityError("revenue tables do not reconcile")

    tables = gold_tables(achats, clients, base)
    counts = [(name, write_counted(tables[name], wh.gold(name))[0]) for name in saved]
    out = spark.createDataFrame(counts, "table_name string, nb_lignes long")
    stamp = F.lit(built_at or datetime.now(timezone.utc)).cast("timestamp")
    achats_at, clients_at = (F.lit(landed_until(spark, wh, t)).cast("timestamp") for t in ("achats", "clients"))
    until = (F.when(F.col("table_name").isin(*CUSTOMER_TABLES), clients_at)
             .when(F.col("table_name").isin(*PURCHASE_TABLES), achats_at)
             .otherwise(F.greatest(achats_at, clients_at)))
    write_version(out.select("table_name", stamp.alias("built_at"), "nb_lignes", until.alias("donnees_au")),
                  wh.gold(BUILD_LOG))
    return read_build_log(spark, wh).select("table_name", "nb_lignes")


def read_build_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per table of the latest gold build: when it was built, its rows and the
    latest landing time of the lines behind it (null, if unknown)."""
    return read_latest(spark, wh.gold(BUILD_LOG))


def read_gold(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The current version of a saved gold table."""
    return read_latest(spark, wh.gold(name))
