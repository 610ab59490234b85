"""Customer sign-up counts per period and per year and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators import sqltext as q
from comptoir.operators.cleaning import SILVER_CLIENTS_SQL
from comptoir.functions.dates import period_label, period_start


def clients_by_period(clients: DataFrame, grain: str) -> DataFrame:
    """Customer rows per sign-up period; the key keeps the name
    ``date_inscription`` and holds the period label."""
    start = period_start(F.col("date_inscription"), grain)
    agg = (clients.where(F.col("date_inscription").isNotNull())
           .groupBy(start.alias("_start")).agg(F.count(F.lit(1)).alias("nb_clients")))
    return agg.select(period_label(F.col("_start"), grain).alias("date_inscription"), "nb_clients")


def clients_by_year_country(clients: DataFrame) -> DataFrame:
    """Distinct customers per sign-up year (an integer) and country."""
    return (clients.where(F.col("date_inscription").isNotNull() & F.col("pays").isNotNull())
            .groupBy(F.year("date_inscription").alias("annee_inscription"), "pays")
            .agg(F.count_distinct("id_client").alias("nb_clients")))


# --- expected-result SQL -------------------------------------------------------------

def clients_by_period_sql(grain: str) -> str:
    return f"""
SELECT {q.label('date_inscription', grain)} AS date_inscription, COUNT(*) AS nb_clients
FROM ({SILVER_CLIENTS_SQL}) sc WHERE date_inscription IS NOT NULL GROUP BY 1"""


CLIENTS_BY_YEAR_SQL = clients_by_period_sql("year")
CLIENTS_BY_MONTH_SQL = clients_by_period_sql("month")
CLIENTS_BY_WEEK_SQL = clients_by_period_sql("week")
CLIENTS_BY_DAY_SQL = clients_by_period_sql("day")

CLIENTS_BY_YEAR_COUNTRY_SQL = f"""
SELECT CAST(year(date_inscription) AS INTEGER) AS annee_inscription, pays,
       COUNT(DISTINCT id_client) AS nb_clients
FROM ({SILVER_CLIENTS_SQL}) sc
WHERE date_inscription IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2"""
