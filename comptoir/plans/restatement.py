"""Figures that change afterwards, because files land late or are repaired.

Bronze replaces single files, silver cleans only those that changed, and the
day-by-country revenue behind the gold tables is corrected instead of rebuilt:
what the changed files contributed is taken back and what they hold now is added.
Customer files count too, since past purchases follow a customer to another
country.

Each step finds out by itself what is new since it last ran, from notes beside
the tables' versions.  A run that stopped half-way is simply run again, and a
run without news writes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.landing import BRONZE_RESUME_APPLIED_SQL, CLIENTS_RESUME_APPLIED_SQL
from comptoir.operators.revenue import CA_BY_DAY_COUNTRY_SQL, changed_revenue, restated_base
from comptoir.plans.bronze import land_lines, read_bronze, resume_from_lines
from comptoir.plans.gold import BASE_TABLE, build_gold, silver_versions
from comptoir.plans.landed import NOTE, landed_files, read_landed
from comptoir.plans.silver_job import ACHATS_SCHEMA, read_silver, update_silver
from comptoir.plans.warehouse import VERSION_PREFIX, Warehouse, latest_version, read_notes, version_name, write_noted
from comptoir.session import new_run_dir
from comptoir.sources.tables import client_lines, purchase_lines, source_objects, uploaded_lines

RESUMED_AT = datetime(2026, 9, 1, tzinfo=timezone.utc)


def restate_revenue(spark: SparkSession, wh: Warehouse, saved: tuple[str, ...]) -> DataFrame:
    """Bring the gold tables named by ``saved`` up to date with silver; returns the
    daily country figures that changed since gold was last built."""
    base_path = latest_version(spark, wh.gold(BASE_TABLE))
    before = spark.read.parquet(base_path)
    known = {r.src_file: r.tag for r in read_notes(spark, wh.gold(BASE_TABLE), NOTE)
             .where(F.col("version") == version_name(base_path)).collect()}
    now = silver_versions(spark, wh)
    if known == {r.src_file: r.tag for r in now.collect()}:
        return changed_revenue(before, before)
    files = landed_files(spark, wh.silver("achats")).where(F.col("version") > known["achats"])
    achats, achats_before = (read_landed(spark, wh.silver("achats"), ACHATS_SCHEMA, until) for until in (None, known["achats"]))
    clients_before = spark.read.parquet(f"{wh.silver('clients')}/{VERSION_PREFIX}{known['clients']}")
    after = restated_base(before, achats_before.join(files, "src_file", "left_semi"), achats.join(files, "src_file", "left_semi"),
                          achats_before, clients_before, read_silver(spark, wh, "clients"))
    after = spark.read.parquet(write_noted(after, wh.gold(BASE_TABLE), now))
    # The build checks the corrected figures against the purchases themselves.
    build_gold(spark, wh, strict=False, saved=saved, base=after)
    return changed_revenue(before, after)


def _landed(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """A fresh warehouse whose bronze layer holds the landed lines of both tables."""
    wh = Warehouse(new_run_dir(spark, job))
    land_lines(wh, "achats", purchase_lines(spark, data_dir, with_landing=True))
    land_lines(wh, "clients", client_lines(spark, data_dir, with_landing=True))
    return wh


def bronze_resume_applied(spark: SparkSession, data_dir: str, landed_at: datetime = RESUMED_AT) -> DataFrame:
    """Purchase lines in bronze after a stopped landing was finished from the uploaded files."""
    wh = _landed(spark, data_dir, "bronze-resume")
    resume_from_lines(spark, wh, source_objects(spark, data_dir), uploaded_lines(spark, data_dir), landed_at)
    return read_bronze(spark, wh, "achats", with_landing=True)


def revenue_restatement(spark: SparkSession, data_dir: str, landed_at: datetime = RESUMED_AT) -> DataFrame:
    """Daily country revenue that changed when late and repaired files landed."""
    wh, saved = _landed(spark, data_dir, "restatement"), ("ca_by_day_country",)
    update_silver(spark, wh)
    build_gold(spark, wh, strict=False, saved=saved)
    resume_from_lines(spark, wh, source_objects(spark, data_dir), uploaded_lines(spark, data_dir), landed_at)
    update_silver(spark, wh)
    return restate_revenue(spark, wh, saved)


# --- expected-result SQL -------------------------------------------------------------

_NEW_REVENUE_SQL = CA_BY_DAY_COUNTRY_SQL.replace("FROM achats_csv", "FROM achats_now").replace("FROM clients_csv", "FROM clients_now")

REVENUE_RESTATEMENT_SQL = f"""
WITH achats_now AS ({BRONZE_RESUME_APPLIED_SQL}), clients_now AS ({CLIENTS_RESUME_APPLIED_SQL}),
o AS (SELECT jour, pays, chiffre_affaires AS ancien FROM ({CA_BY_DAY_COUNTRY_SQL}) a),
n AS (SELECT jour, pays, chiffre_affaires AS nouveau FROM ({_NEW_REVENUE_SQL}) b)
SELECT jour, pays, ancien, nouveau,
       CAST(COALESCE(CAST(nouveau AS DECIMAL(28,2)), 0) - COALESCE(CAST(ancien AS DECIMAL(28,2)), 0) AS DOUBLE) AS ecart
FROM o FULL JOIN n USING (jour, pays)
WHERE ancien IS DISTINCT FROM nouveau"""
