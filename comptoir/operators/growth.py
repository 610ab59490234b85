"""Growth against the previous row present: ``value / previous - 1``.

Periods missing from the input are skipped, not filled.  The rate is null on
the first row of each partition and when the previous value is zero.  The
ordered windows run over aggregated tables (one row per period, or per
period and country), whose size is bounded by the calendar, not by the
number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.customers import CLIENTS_BY_YEAR_COUNTRY_SQL
from comptoir.operators.revenue import CA_BY_MONTH_COUNTRY_SQL, revenue_sql
from comptoir.functions.dates import REVENUE_PERIOD_COLUMN


def growth_rate(df: DataFrame, value: str, order_by: list[str],
                partition_by: list[str] | None = None) -> DataFrame:
    """``df`` with ``taux_croissance`` against the previous row in ``order_by``
    (within ``partition_by`` when given)."""
    w = Window.partitionBy(*partition_by) if partition_by else Window
    w = w.orderBy(*order_by)
    previous = F.lag(F.col(value).cast("double")).over(w)
    return df.withColumn("taux_croissance",
                         F.try_divide(F.col(value).cast("double"), previous) - F.lit(1.0))


# --- expected-result SQL -------------------------------------------------------------

def _growth_sql(inner: str, value: str, order: str, partition: str = "") -> str:
    over = (f"PARTITION BY {partition} " if partition else "") + f"ORDER BY {order}"
    return f"""
SELECT *, CAST({value} AS DOUBLE) / NULLIF(CAST(lag({value}) OVER ({over}) AS DOUBLE), 0) - 1
          AS taux_croissance
FROM ({inner}) g"""


def ca_growth_sql(grain: str) -> str:
    col = REVENUE_PERIOD_COLUMN[grain]
    return _growth_sql(revenue_sql(grain, False), "chiffre_affaires", col)


CA_GROWTH_BY_YEAR_SQL = ca_growth_sql("year")
CA_GROWTH_BY_MONTH_SQL = ca_growth_sql("month")
CA_GROWTH_BY_WEEK_SQL = ca_growth_sql("week")
CA_GROWTH_BY_DAY_SQL = ca_growth_sql("day")
CA_GROWTH_BY_MONTH_COUNTRY_SQL = _growth_sql(CA_BY_MONTH_COUNTRY_SQL, "chiffre_affaires",
                                             "mois", "pays")
CLIENTS_GROWTH_BY_YEAR_SQL = _growth_sql(CLIENTS_BY_YEAR_COUNTRY_SQL, "nb_clients",
                                         "annee_inscription, pays")
CLIENTS_GROWTH_PER_COUNTRY_SQL = _growth_sql(CLIENTS_BY_YEAR_COUNTRY_SQL, "nb_clients",
                                             "annee_inscription", "pays")
