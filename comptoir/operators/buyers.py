"""Distinct buying customers at any grain from one small state per day and country.

Daily numbers of buyers can't be added up, since a customer can buy on several
days.  The stored state is a sketch of the customers of each day and country.
Sketches merge: those of a month give the month's distinct buyers, and those of
newly landed purchases join the stored ones without a look at older purchases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import GRAINS, period_label, period_start

# 2^15 registers: a standard error of 0.6 %, so one estimate in millions is 3 % off.
# A sketch takes at most 32 KB, and a few bytes for each customer while there are few.
REGISTERS = 15


def daily_buyers(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """(``jour``, ``pays``, ``acheteurs``): the sketch of each day's and country's buyers.

    Purchases are reduced to one row per day and customer before they meet the
    customers, so a customer with very many purchases weighs nothing."""
    pairs = (achats.where(F.col("date_achat").isNotNull() & F.col("id_client").isNotNull())
             .select(F.col("date_achat").alias("jour"), "id_client").distinct())
    return (pairs.join(clients.where(F.col("pays").isNotNull()).select("id_client", "pays"), "id_client")
            .groupBy("jour", "pays").agg(F.hll_sketch_agg("id_client", REGISTERS).alias("acheteurs")))


def merged_buyers(*states: DataFrame) -> DataFrame:
    """One state from several, such as the stored one and that of new purchases."""
    return reduce(DataFrame.unionByName, states).groupBy("jour", "pays").agg(F.hll_union_agg("acheteurs").alias("acheteurs"))


def _estimated(groups) -> DataFrame:
    return groups.agg(F.hll_sketch_estimate(F.hll_union_agg("acheteurs")).cast("double").alias("nb_acheteurs"))


def buyers_by_grain(state: DataFrame) -> DataFrame:
    """Estimated distinct buyers per country and period of every grain."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_label(period_start(F.col("jour"), g), g).alias("periode")) for g in GRAINS]))
    return _estimated(state.select(periods.alias("p"), "pays", "acheteurs").groupBy("p.grain", "p.periode", "pays"))


def buyers_between(state: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct buyers per country from day ``first`` to day ``last``, both included."""
    return _estimated(state.where(F.col("jour").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("pays"))
