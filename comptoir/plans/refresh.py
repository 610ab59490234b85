"""Layer jobs run end to end from the landed line tables, each in a fresh
warehouse folder under the shared checkpoint folder: the gold refresh,
publishing, metadata, serving reads and the CSV export.

Default parameters: documents are stamped 2026-03-01 00:00 UTC; the
metadata view assumes gold was built at 2026-03-01 00:00 UTC and published
at 00:05 UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import cleaning
from comptoir.operators.cleaning import SILVER_ACHATS_COLUMNS
from comptoir.operators.cleaning import SILVER_ACHATS_SQL
from comptoir.operators.customers import CLIENTS_BY_YEAR_COUNTRY_SQL
from comptoir.operators.growth import CA_GROWTH_BY_YEAR_SQL, CLIENTS_GROWTH_BY_YEAR_SQL
from comptoir.operators.revenue import (CA_BY_DAY_COUNTRY_SQL, CA_BY_MONTH_COUNTRY_SQL,
                                        CA_BY_YEAR_COUNTRY_SQL, DISTRIBUTION_GLOBAL_SQL)
from comptoir.operators.ordering import listed_tables
from comptoir.plans import publish as publications
from comptoir.plans import serving
from comptoir.plans.gold import SAVED_TABLES, build_gold, read_build_log, read_gold
from comptoir.plans.publish import published_documents, publish, read_metadata
from comptoir.plans.silver_job import build_silver, read_silver
from comptoir.plans.warehouse import Warehouse, new_version_path
from comptoir.session import new_run_dir
from comptoir.sources.csv_files import read_csv_text, write_csv
from comptoir.sources.tables import PURCHASE_FIELDS, client_lines, purchase_lines

PUBLISHED_AT = datetime(2026, 3, 1, 0, 0, tzinfo=timezone.utc)
GOLD_BUILT_AT = datetime(2026, 3, 1, 0, 0, tzinfo=timezone.utc)
METADATA_AS_OF = datetime(2026, 3, 1, 0, 5, tzinfo=timezone.utc)
LOGGED_BUILD = datetime(2026, 9, 1, 0, 0, tzinfo=timezone.utc)
EARLIER_STATE = datetime(2026, 1, 2, 3, 0, tzinfo=timezone.utc)
LATER_STATE = datetime(2026, 9, 1, 0, 0, tzinfo=timezone.utc)

# The single row of the global summary needs no order.
LISTED_TABLES = tuple(name for name in SAVED_TABLES if name != "distribution_global")


def _published(spark: SparkSession, data_dir: str, job: str, as_of: datetime, built_at: datetime,
               collections: tuple[str, ...] = SAVED_TABLES) -> Warehouse:
    """A fresh warehouse with the published ``collections`` and what they need."""
    wh = Warehouse(new_run_dir(spark, job))
    build_silver(spark, wh, purchase_lines(spark, data_dir), client_lines(spark, data_dir), checks=False)
    build_gold(spark, wh, strict=False, built_at=built_at, saved=collections)
    publish(spark, wh, as_of=as_of, collections=collections)
    return wh


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver then gold; one row per saved gold table with its row count."""
    wh = Warehouse(new_run_dir(spark, "gold-refresh"))
    build_silver(spark, wh, purchase_lines(spark, data_dir), client_lines(spark, data_dir))
    return build_gold(spark, wh, strict=False)


def gold_build_log(spark: SparkSession, data_dir: str, built_at: datetime = LOGGED_BUILD) -> DataFrame:
    """Silver then gold; when each saved table was built and how fresh its lines were."""
    wh = Warehouse(new_run_dir(spark, "gold-build-log"))
    build_silver(spark, wh, purchase_lines(spark, data_dir, with_landing=True),
                 client_lines(spark, data_dir, with_landing=True), checks=False)
    build_gold(spark, wh, strict=False, built_at=built_at)
    return read_build_log(spark, wh)


def publish_refresh(spark: SparkSession, data_dir: str,
                    as_of: datetime = PUBLISHED_AT) -> DataFrame:
    """Silver, gold and publish; every published document."""
    wh = _published(spark, data_dir, "publish-refresh", as_of, as_of)
    return published_documents(spark, wh)


def refresh_metadata(spark: SparkSession, data_dir: str,
                     gold_built_at: datetime = GOLD_BUILT_AT,
                     as_of: datetime = METADATA_AS_OF) -> DataFrame:
    """Silver, gold and publish; the metadata row of each collection."""
    wh = _published(spark, data_dir, "refresh-metadata", as_of, gold_built_at)
    return read_metadata(spark, wh)


def _published_twice(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A warehouse that was published as of an earlier landing time, then with all lines."""
    wh = Warehouse(new_run_dir(spark, job))
    achats, clients = (read(spark, data_dir, with_landing=True) for read in (purchase_lines, client_lines))
    for as_of, landed in ((EARLIER_STATE, F.col("landed_at") < F.lit(EARLIER_STATE.replace(tzinfo=None))), (LATER_STATE, F.lit(True))):
        build_silver(spark, wh, achats.where(landed), clients.where(landed), checks=False)
        build_gold(spark, wh, strict=False, built_at=as_of)
        publish(spark, wh, as_of=as_of)
    return wh


def published_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two publications of every collection: which one readers get, which is superseded."""
    return publications.published_versions(spark, _published_twice(spark, data_dir, "published-versions"))


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to insert, update and delete between two publications."""
    wh = _published_twice(spark, data_dir, "publish-changes")
    return publications.document_changes(spark, wh, EARLIER_STATE, LATER_STATE)


def metadata_lookup(spark: SparkSession, data_dir: str,
                    table_name: str = "ca_by_month_country") -> DataFrame:
    """The metadata row of one table, or nothing for an unknown name."""
    known = (table_name,) if table_name in SAVED_TABLES else SAVED_TABLES
    wh = _published(spark, data_dir, "metadata-lookup", METADATA_AS_OF, GOLD_BUILT_AT, known)
    return serving.metadata_lookup(spark, wh, table_name)


def ca_for_country(spark: SparkSession, data_dir: str, pays: str = "Austria") -> DataFrame:
    """Yearly revenue of one country from the served table."""
    wh = _published(spark, data_dir, "ca-for-country", PUBLISHED_AT, PUBLISHED_AT, ("ca_by_year_country",))
    return serving.ca_for_country(spark, wh, pays)


def served_ca_by_grain(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Country revenue documents at the chosen grain."""
    wh = _published(spark, data_dir, "served-ca", PUBLISHED_AT, PUBLISHED_AT,
                    (serving.country_revenue_collection(grain),))
    return serving.served_ca_by_grain(spark, wh, grain)


def served_scan(spark: SparkSession, data_dir: str,
                collection: str = "ca_by_month_country") -> DataFrame:
    """All documents of one published collection."""
    wh = _published(spark, data_dir, "served-scan", PUBLISHED_AT, PUBLISHED_AT, (collection,))
    return serving.served_scan(spark, wh, collection)


def gold_tables_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved gold tables in listing order, each row with its position."""
    wh = Warehouse(new_run_dir(spark, "gold-listing"))
    build_silver(spark, wh, purchase_lines(spark, data_dir), client_lines(spark, data_dir), checks=False)
    build_gold(spark, wh, strict=False, saved=LISTED_TABLES)
    return listed_tables({name: read_gold(spark, wh, name) for name in LISTED_TABLES})


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver purchases written as CSV and read back as text."""
    wh = Warehouse(new_run_dir(spark, "csv-export"))
    cleaning.silver_achats(purchase_lines(spark, data_dir)).write.parquet(new_version_path(wh.silver("achats")))
    path = export_silver_achats(spark, wh)
    return read_csv_text(spark, path, PURCHASE_FIELDS)


def export_silver_achats(spark: SparkSession, wh: Warehouse) -> str:
    """Write silver purchases as the source files are laid out: ids as plain
    integers, dates as yyyy-MM-dd, amounts with two decimals.  Each export is
    a new version of the export folder; returns its path."""
    achats = read_silver(spark, wh, "achats").select(*SILVER_ACHATS_COLUMNS)
    return write_csv(achats.selectExpr(
        "CAST(id_achat AS STRING) AS id_achat", "CAST(id_client AS STRING) AS id_client",
        "date_format(date_achat, 'yyyy-MM-dd') AS date_achat",
        "CAST(montant AS STRING) AS montant", "produit"),
        new_version_path(wh.export("achats_csv")), PURCHASE_FIELDS)


# --- expected-result SQL -------------------------------------------------------------

SAVED_TABLE_SQL = {
    "clients_by_year_country": CLIENTS_BY_YEAR_COUNTRY_SQL,
    "ca_by_year_country": CA_BY_YEAR_COUNTRY_SQL,
    "ca_by_month_country": CA_BY_MONTH_COUNTRY_SQL,
    "ca_by_day_country": CA_BY_DAY_COUNTRY_SQL,
    "clients_growth_by_year": CLIENTS_GROWTH_BY_YEAR_SQL,
    "ca_growth_by_year": CA_GROWTH_BY_YEAR_SQL,
    "distribution_global": DISTRIBUTION_GLOBAL_SQL,
}

_SAVED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS t, COUNT(*) AS n FROM ({sql}) x" for name, sql in SAVED_TABLE_SQL.items())

GOLD_REFRESH_SQL = f"SELECT t AS table_name, n AS nb_lignes FROM ({_SAVED_COUNTS_SQL}) c"

REFRESH_METADATA_SQL = f"""
SELECT t AS "table", n AS nb_documents, TIMESTAMP '2026-03-01 00:05:00' AS last_updated,
       TIMESTAMP '2026-03-01 00:00:00' AS gold_built_at, CAST(300.0 AS DOUBLE) AS refresh_lag_s
FROM ({_SAVED_COUNTS_SQL}) c"""

# Latest landing time of the lines behind each saved table.
GOLD_BUILD_LOG_SQL = f"""
SELECT t AS table_name, TIMESTAMP '2026-09-01 00:00:00' AS built_at, n AS nb_lignes,
       CASE WHEN t IN ('clients_by_year_country', 'clients_growth_by_year') THEN c.ts
            WHEN t IN ('ca_growth_by_year', 'distribution_global') THEN a.ts
            ELSE GREATEST(a.ts, c.ts) END AS donnees_au
FROM ({_SAVED_COUNTS_SQL}) s, (SELECT MAX(landed_at) AS ts FROM achats_csv) a,
     (SELECT MAX(landed_at) AS ts FROM clients_csv) c"""

METADATA_LOOKUP_SQL = f"""
SELECT * FROM ({REFRESH_METADATA_SQL}) m WHERE "table" = 'ca_by_month_country'"""

CA_FOR_COUNTRY_SQL = f"SELECT * FROM ({CA_BY_YEAR_COUNTRY_SQL}) c WHERE pays = 'Austria'"

SERVED_CA_BY_GRAIN_SQL = f"""
SELECT *, TIMESTAMP '2026-03-01 00:00:00' AS last_updated FROM ({CA_BY_DAY_COUNTRY_SQL}) c"""

CSV_EXPORT_SQL = f"""
SELECT CAST(id_achat AS VARCHAR) AS id_achat, CAST(id_client AS VARCHAR) AS id_client,
       strftime(date_achat, '%Y-%m-%d') AS date_achat, CAST(montant AS VARCHAR) AS montant, produit
FROM ({SILVER_ACHATS_SQL}) sa"""

_BY_SIGNUP = "annee_inscription AS periode, pays, nb_clients AS valeur"
_BY_REVENUE = "{} AS periode, pays, chiffre_affaires AS valeur"
_LISTED = {
    "clients_by_year_country": (_BY_SIGNUP + ", NULL AS taux", "periode, pays"),
    "clients_growth_by_year": (_BY_SIGNUP + ", taux_croissance AS taux", "periode, pays"),
    "ca_by_year_country": (_BY_REVENUE.format("annee") + ", NULL AS taux", "periode, valeur DESC, pays"),
    "ca_by_month_country": (_BY_REVENUE.format("mois") + ", NULL AS taux", "periode, valeur DESC, pays"),
    "ca_by_day_country": (_BY_REVENUE.format("jour") + ", NULL AS taux", "periode, valeur DESC, pays"),
    "ca_growth_by_year": ("annee AS periode, NULL AS pays, chiffre_affaires AS valeur, taux_croissance AS taux", "periode"),
}
GOLD_TABLES_IN_ORDER_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, row_number() OVER (ORDER BY {order}) AS position, CAST(periode AS VARCHAR) AS periode,
       CAST(pays AS VARCHAR) AS pays, CAST(valeur AS DOUBLE) AS valeur, CAST(taux AS DOUBLE) AS taux_croissance
FROM (SELECT {columns} FROM ({SAVED_TABLE_SQL[name]}) t) l""" for name, (columns, order) in _LISTED.items())

_EARLIER_LINES = ("FROM achats_csv", "FROM (SELECT * FROM achats_csv WHERE landed_at < TIMESTAMP '2026-01-02 03:00:00') a_"), (
    "FROM clients_csv", "FROM (SELECT * FROM clients_csv WHERE landed_at < TIMESTAMP '2026-01-02 03:00:00') c_")
_EARLIER_COUNTS_SQL = _SAVED_COUNTS_SQL.replace(*_EARLIER_LINES[0]).replace(*_EARLIER_LINES[1])

PUBLISHED_VERSIONS_SQL = f"""
SELECT t AS collection, TIMESTAMP '2026-01-02 03:00:00' AS as_of, n AS nb_documents, 'remplacee' AS statut FROM ({_EARLIER_COUNTS_SQL}) e
UNION ALL SELECT t, TIMESTAMP '2026-09-01 00:00:00', n, 'courante' FROM ({_SAVED_COUNTS_SQL}) c"""
