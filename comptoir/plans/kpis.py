"""The gold KPI tables as stand-alone queries over the landed tables.

Each function cleans what it needs and computes one table.  The gold job
(:mod:`comptoir.plans.gold`) builds all of them from the written silver
tables instead, sharing one day-by-country aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from comptoir.functions.dates import period_label, period_start
from comptoir.operators import cleaning, customers, growth, revenue
from comptoir.operators.quality import product_key
from comptoir.plans.silver import load_silver_achats, load_silver_clients
from comptoir.sources.tables import client_lines, purchase_lines


def _achats(spark, data_dir):
    return load_silver_achats(spark, data_dir)


def _clients(spark, data_dir):
    return load_silver_clients(spark, data_dir)


def achats_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean purchase with its customer's country."""
    return revenue.achats_with_country(_achats(spark, data_dir), _clients(spark, data_dir))


def revenue_day_country_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per day and country, no-country purchases kept."""
    return revenue.revenue_day_country(_achats(spark, data_dir), _clients(spark, data_dir))


def _ca(grain):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return revenue.revenue_by_period(_achats(spark, data_dir), grain)
    query.__name__ = f"ca_by_{grain}"
    query.__doc__ = f"Revenue per {grain}, purchases without a known customer included."
    return query


def _ca_country(grain):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return revenue.revenue_by_period_country(_achats(spark, data_dir),
                                                 _clients(spark, data_dir), grain)
    query.__name__ = f"ca_by_{grain}_country"
    query.__doc__ = f"Revenue per {grain} and customer country."
    return query


ca_by_year = _ca("year")
ca_by_month = _ca("month")
ca_by_week = _ca("week")
ca_by_day = _ca("day")
ca_by_year_country = _ca_country("year")
ca_by_month_country = _ca_country("month")
ca_by_week_country = _ca_country("week")
ca_by_day_country = _ca_country("day")


def _ca_growth(grain, column):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        table = revenue.revenue_by_period(_achats(spark, data_dir), grain)
        return growth.growth_rate(table, "chiffre_affaires", [column])
    query.__name__ = f"ca_growth_by_{grain}"
    query.__doc__ = f"Revenue per {grain} with growth against the previous {grain} present."
    return query


ca_growth_by_year = _ca_growth("year", "annee")
ca_growth_by_month = _ca_growth("month", "mois")
ca_growth_by_week = _ca_growth("week", "semaine")
ca_growth_by_day = _ca_growth("day", "jour")


def ca_growth_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month revenue growth within each country."""
    table = revenue.revenue_by_period_country(_achats(spark, data_dir),
                                              _clients(spark, data_dir), "month")
    return growth.growth_rate(table, "chiffre_affaires", ["mois"], ["pays"])


def _clients_by(grain):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return customers.clients_by_period(_clients(spark, data_dir), grain)
    query.__name__ = f"clients_by_{grain}"
    query.__doc__ = f"Customer sign-ups per {grain}."
    return query


clients_by_year = _clients_by("year")
clients_by_month = _clients_by("month")
clients_by_week = _clients_by("week")
clients_by_day = _clients_by("day")


def clients_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per sign-up year and country."""
    return customers.clients_by_year_country(_clients(spark, data_dir))


def clients_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-and-country counts against the row before in year-then-country
    order, across countries, as the served customer growth table has it."""
    table = customers.clients_by_year_country(_clients(spark, data_dir))
    return growth.growth_rate(table, "nb_clients", ["annee_inscription", "pays"])


def clients_growth_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year customer growth within each country."""
    table = customers.clients_by_year_country(_clients(spark, data_dir))
    return growth.growth_rate(table, "nb_clients", ["annee_inscription"], ["pays"])


def distribution_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row purchase summary: count, total, smallest and largest amount."""
    return revenue.distribution_global(_achats(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals against country totals plus no-country revenue, per grain."""
    achats = _achats(spark, data_dir)
    return revenue.revenue_reconciliation(achats, revenue.revenue_day_country(achats, _clients(spark, data_dir)))


def revenue_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and product, whatever the spelling of the name."""
    sold = _achats(spark, data_dir).where(F.col("date_achat").isNotNull() & F.col("produit").isNotNull())
    # Names are few: grouping by the plain name first leaves little to normalise.
    by_name = (sold.groupBy(period_start(F.col("date_achat"), "month").alias("_start"), "produit")
               .agg(F.sum("montant").alias("_ca")))
    return (by_name.groupBy("_start", product_key(F.col("produit")).alias("produit_cle"))
            .agg(F.coalesce(F.sum("_ca").cast("double"), F.lit(0.0)).alias("chiffre_affaires"))
            .select(period_label(F.col("_start"), "month").alias("mois"), "produit_cle", "chiffre_affaires"))


def clients_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month growth of customer sign-ups within each country."""
    signed = _clients(spark, data_dir).where(F.col("date_inscription").isNotNull() & F.col("pays").isNotNull())
    counts = (signed.groupBy(period_label(period_start(F.col("date_inscription"), "month"), "month")
                             .alias("mois_inscription"), "pays").agg(F.count(F.lit(1)).alias("nb_clients")))
    return growth.growth_rate(counts, "nb_clients", ["mois_inscription"], ["pays"])


def uncleaned_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly country revenue from uncleaned lines against the cleaned figures."""
    lines = cleaning.purchase_line_table(purchase_lines(spark, data_dir))
    people = cleaning.client_line_table(client_lines(spark, data_dir))
    return revenue.uncleaned_revenue_gap(lines, people, ca_by_year_country(spark, data_dir))
