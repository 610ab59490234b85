"""Which customers will buy again in the next quarter.

Each quarter is described by what its customers had bought before it began.  A
logistic regression learns from earlier quarters, where the outcome is known, and is
applied to the quarter asked for.  Nothing dated in that quarter or later enters the
scores.

Trade differs from quarter to quarter, and some purchase files come late or not at
all.  So customers are described by how they compare with the others at that time.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize

FEATURES = ("purchases", "last_quarter", "last_year", "recency", "known_for")
QUARTER = 3  # months


def months_before(start: date, months: int) -> date:
    at = start.year * 12 + start.month - 1 - months
    return date(at // 12, at % 12 + 1, start.day)


def described(days: DataFrame, start: date) -> DataFrame:
    """Per customer with a purchase before ``start``: logs of purchases so far, in the
    last quarter and year, and of the days since the last and the first one; and
    whether the customer bought in the quarter from ``start`` on."""
    at, before = F.lit(start), F.col("date_achat") < F.lit(start)

    def since(months: int):
        return F.sum(F.when(before & (F.col("date_achat") >= F.lit(months_before(start, months))), F.col("n")).otherwise(0))

    seen = days.where(F.col("date_achat") < F.lit(months_before(start, -QUARTER))).groupBy("id_client").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("purchases"), since(QUARTER).alias("last_quarter"), since(12).alias("last_year"),
        F.datediff(at, F.max(F.when(before, F.col("date_achat")))).alias("recency"),
        F.datediff(at, F.min(F.when(before, F.col("date_achat")))).alias("known_for"),
        F.max(~before).alias("a_achete"))
    return seen.where(F.col("purchases") > 0).select("id_client", at.alias("start"), "a_achete", *[
        F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def compared(customers: DataFrame) -> DataFrame:
    """Each feature as its distance from the mean of all customers of that quarter, in
    standard deviations."""
    usual = customers.groupBy("start").agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES
                                             for name, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    return customers.join(usual, "start").withColumns({
        c: F.when(F.col(f"spread_{c}") > 1e-9, (F.col(c) - F.col(f"mean_{c}")) / F.col(f"spread_{c}")).otherwise(0.0) for c in FEATURES})


def repurchase_forecast(achats: DataFrame, clients: DataFrame, start: date = date(2025, 10, 1), quarters: int = 4) -> DataFrame:
    """(``id_client``, ``score``, ``a_achete``) for each clean customer with a purchase
    before ``start``: the likelihood of a purchase in the quarter that begins then, and
    whether there was one.

    It is learned from the ``quarters`` quarters before.  If these have customers of
    one kind only, the score goes by the number of purchases instead.
    """
    # One row per customer and day: the customer with very many purchases has few.
    days = materialize(
        achats.where(F.col("date_achat").isNotNull()).join(clients.select("id_client"), "id_client", "left_semi")
        .groupBy("id_client", "date_achat").agg(F.count(F.lit(1)).alias("n")), "purchase-days")
    starts = [months_before(start, QUARTER * i) for i in range(quarters + 1)]
    customers = materialize(compared(reduce(DataFrame.unionByName, [described(days, at) for at in starts])), "repurchases")
    now = customers.where(F.col("start") == F.lit(start))
    past = customers.where(F.col("start") < F.lit(start)).withColumn("label", F.col("a_achete").cast("double"))
    if past.select("label").distinct().count() < 2:
        return now.select("id_client", (1 / (1 + F.exp(-F.col("purchases")))).alias("score"), "a_achete")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.01)]).fit(past)
    return model.transform(now).select("id_client", vector_to_array("probability")[1].alias("score"), "a_achete")
