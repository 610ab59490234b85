"""Presentation orders of the gold tables.

Stored and served tables have no row order; a reader that wants the
listing order of the served tables applies one of these last, or takes the
positions that :func:`listed_tables` gives each row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import REVENUE_PERIOD_COLUMN
from comptoir.session import materialize


def order_year_country(df: DataFrame) -> DataFrame:
    """Customer counts by sign-up year, then country."""
    return df.orderBy(F.asc_nulls_last("annee_inscription"), F.asc_nulls_last("pays"))


def order_period(df: DataFrame, period: str) -> DataFrame:
    """A period table in time order (labels sort as time)."""
    return df.orderBy(F.asc_nulls_last(period))


def order_period_revenue(df: DataFrame, period: str) -> DataFrame:
    """A country revenue table as a league table per period: period
    ascending, revenue descending, country breaking ties."""
    return df.orderBy(F.asc_nulls_last(period), F.desc_nulls_last("chiffre_affaires"),
                      F.asc_nulls_last("pays"))


def served_order(df: DataFrame) -> DataFrame:
    """The listing order of any served table, from its columns."""
    cols = df.columns
    if "annee_inscription" in cols:
        return order_year_country(df)
    for period in REVENUE_PERIOD_COLUMN.values():
        if period in cols:
            if "pays" in cols:
                return order_period_revenue(df, period)
            return order_period(df, period)
    return df


def with_positions(df: DataFrame, within: str, order: list[Column]) -> DataFrame:
    """``df`` with ``position``: each row's place, from 1 and without gaps, among
    the rows with its value of ``within``, in ``order``.

    No task sees a whole group.  The rows are sorted into ranges, one per
    partition, and numbered there; the numbers of rows per range then tell where
    each range begins.  Only these few numbers are added up in one place per group.
    """
    sorted_rows = df.orderBy(within, *order).withColumn("_row", F.monotonically_increasing_id())
    # Written once: sorting again could cut the ranges elsewhere.
    rows = materialize(sorted_rows.withColumn("_range", F.shiftright("_row", 33)), "positions")
    ranges = rows.groupBy(F.col(within).alias("_group"), "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.select("_group", "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col(within).eqNullSafe(F.col("_group")) & (rows["_range"] == begins["_range"])
    return rows.join(begins, same).withColumn("position", F.col("_row") + F.col("_shift")).select(*df.columns, "position")


def listed_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several gold tables in one long table, each with its position
    in its table's listing order: by period, then country revenue from high to low,
    then country."""
    def long(name: str, df: DataFrame) -> DataFrame:
        period = next(c for c in ("annee_inscription", *REVENUE_PERIOD_COLUMN.values()) if c in df.columns)
        value = next(c for c in ("nb_clients", "chiffre_affaires") if c in df.columns)
        league = value == "chiffre_affaires" and "pays" in df.columns
        text = F.col("pays") if "pays" in df.columns else F.lit(None).cast("string")
        rate = F.col("taux_croissance") if "taux_croissance" in df.columns else F.lit(None).cast("double")
        return df.select(F.lit(name).alias("table_name"), F.col(period).cast("string").alias("periode"), text.alias("pays"),
                         F.col(value).cast("double").alias("valeur"), rate.alias("taux_croissance"),
                         (F.col(value) if league else F.lit(None)).cast("double").alias("_league"))

    rows = reduce(DataFrame.unionByName, [long(name, df) for name, df in tables.items()])
    placed = with_positions(rows, "table_name", [F.asc_nulls_last("periode"), F.desc_nulls_last("_league"), F.asc_nulls_last("pays")])
    return placed.select("table_name", "position", "periode", "pays", "valeur", "taux_croissance")
