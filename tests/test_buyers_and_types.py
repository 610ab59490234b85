"""Distinct buyers from merged daily states, and the types of CSV columns, on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.operators import buyers
from comptoir.plans import reports
from tests.conftest import duck
from comptoir.operators.revenue import SILVER_CTE_SQL


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buyers_by_grain_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r[:2]: r[2] for r in duck(data_dir).execute(
        SILVER_CTE_SQL + "SELECT strftime(date_achat, '%Y-%m'), pays, COUNT(DISTINCT id_client) FROM awc "
        "WHERE date_achat IS NOT NULL AND id_client IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = reports.approx_buyers_by_grain(spark, data_dir)
    months = {(r.periode, r.pays): r.nb_acheteurs for r in got.where("grain = 'month'").collect()}
    assert months.keys() == exact.keys() and all(abs(months[k] / n - 1) <= 0.03 for k, n in exact.items())


def test_new_purchases_join_the_stored_state(spark):
    clients = spark.range(20_000).select(F.col("id").alias("id_client"), F.when(F.col("id") % 4 > 0, "France").alias("pays"))
    # Customer 1 buys all the time; the others once in ten days.
    bought = spark.range(200_000).selectExpr("if(id % 3 = 0, 1, id % 20000) AS id_client",
                                             "date_add(date'2024-02-25', cast(id % 10 AS int)) AS date_achat")
    early, late = bought.where("date_achat < '2024-03-01'"), bought.where("date_achat >= '2024-03-01'")
    state = buyers.merged_buyers(buyers.daily_buyers(early, clients), buyers.daily_buyers(late, clients), buyers.daily_buyers(late, clients))
    assert state.count() == 10

    def exact(rows):
        return rows.where("id_client % 4 > 0").select("id_client").distinct().count()

    got = {(r.grain, r.periode): r.nb_acheteurs for r in buyers.buyers_by_grain(state).collect()}
    assert got["year", "2024"] == pytest.approx(exact(bought), rel=0.03)
    assert got["month", "2024-03"] == pytest.approx(exact(late), rel=0.03)
    few = buyers.buyers_between(state, "2024-02-27", "2024-03-02").first()
    assert few.nb_acheteurs == pytest.approx(exact(bought.where("date_achat BETWEEN '2024-02-27' AND '2024-03-02'")), rel=0.03)
