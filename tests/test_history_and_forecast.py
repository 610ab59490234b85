"""Customer versions landing by landing, and forecasts that know nothing of the future."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from comptoir.operators import forecast, history
from comptoir.sources.tables import client_lines

LINES = ("src_file string, src_line long, landed_at timestamp_ntz, id_client string, nom string, email string, "
         "date_inscription string, pays string")


def test_history_grows_by_landings(spark, odd):
    lines = client_lines(spark, odd, with_landing=True)
    whole = history.customer_history(lines)
    cut = sorted(r.landed_at for r in lines.select("landed_at").distinct().collect())[2]
    stored = history.customer_history(lines.where(F.col("landed_at") <= F.lit(cut)))
    grown = history.with_landing(stored, lines.where(F.col("landed_at") > F.lit(cut)))
    assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))
    # As the customers stood at the cut: the versions current in the history until then.
    then = history.customers_at(whole, cut)
    assert sorted(map(str, then.collect())) == sorted(map(str, stored.where("valide_au IS NULL").select(*then.columns).collect()))


def test_versions_open_when_something_changes(spark):
    days = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    rows = [("b", 2, days[0], " 7", "Ann", "a@x.fr", "2024-01-01", "France"), ("a", 9, days[0], "7.0", "Anna", "a@x.fr", "2024-01-01", None),
            ("c", 2, days[1], "7", "Anna", "a@x.fr", "2024-01-01 10:00:00", "NA"), ("d", 2, days[2], "7", "Anna", "a@x.fr", "2024-01-01", "Italie"),
            ("e", 2, days[3], "8", "Bo", "b@x.fr", "bad", "Italie"), ("f", 2, days[4], "7", "Anna", "a@x.fr", "2024-01-01", None)]
    got = history.customer_history(spark.createDataFrame([*rows, rows[3]], LINES)).orderBy("id_client", "valide_du").collect()
    assert [(r.id_client, r.valide_du, r.valide_au, r.nom, r.pays) for r in got] == [
        (7, days[0], days[2], "Anna", None), (7, days[2], days[4], "Anna", "Italie"), (7, days[4], None, "Anna", None),
        (8, days[3], None, "Bo", "Italie")]


def test_forecast_ranks_regular_customers_and_ignores_the_future(spark):
    rng = np.random.default_rng(1)
    start, rows = dt.date(2025, 10, 1), []
    for who in range(600):
        chance = (who % 10 + 1) / 400
        rows += [(who, start + dt.timedelta(days=int(d))) for d in np.flatnonzero(rng.random(1100) < chance) - 1000]
    achats = spark.createDataFrame([*rows, (None, start), (9999, start), (3, None)], "id_client long, date_achat date")
    clients = spark.range(700).withColumnRenamed("id", "id_client")
    got = {r.id_client: r for r in forecast.repurchase_forecast(achats, clients, start).collect()}
    assert set(got) == {who for who, day in rows if day < start} and all(0 <= r.score <= 1 for r in got.values())
    buyers, others = ([r.score for r in got.values() if r.a_achete == kind] for kind in (True, False))
    assert np.mean(np.array(buyers)[:, None] > np.array(others)) > 0.7
    blind = forecast.repurchase_forecast(achats.where(F.col("date_achat") < F.lit(start)), clients, start)
    assert {r.id_client: round(r.score, 9) for r in blind.collect()} == {who: round(r.score, 9) for who, r in got.items()}
    assert forecast.repurchase_forecast(achats.limit(0), clients, start).count() == 0
