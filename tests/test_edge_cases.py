"""Hand-written lines covering each cleaning decision, and properties that
must hold whatever the data: partition-count independence, grain totals
that agree, and pruned plans without Python in the KPI paths."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from comptoir.operators import cleaning, customers, growth, revenue
from comptoir.sources import tables
from comptoir.sources.tables import CLIENT_FIELDS, PURCHASE_FIELDS

# Made-up customer file: repeated ids, a shared address, missing keys, a
# blank line, a bad date, a quoted comma and the country code NA.
CLIENTS_CSV = """id_client,nom,email,date_inscription,pays
1,Ana Ruiz,a@example.org,2022-03-01,France
2,Bo Li,b@example.org,2022-12-31,Spain
2,Bo Bis,c@example.org,2023-01-01,Spain
3,Cy Roy,c@example.org,2023-01-02,France
4,Di Poe,a@example.org,2023-05-05,Italy
4,Di Bis,d@example.org,2023-05-06,Italy
,No Id,e@example.org,2023-06-01,UK
5,No Mail,,2023-07-01,UK
5,Ed Fox,f@example.org,2023-07-02,UK
,,,,
6,Flo Day,g@example.org,not-a-date,France
7,"Gus, Jr",A@example.org,2024-02-29,NA
8,,h@example.org,2023-08-08,France
"""

# Made-up purchase file: a line repeated with the same id, an unknown
# customer, a missing amount, a bad date, lines without a purchase id and a
# negative amount.
ACHATS_CSV = """id_achat,id_client,date_achat,montant,produit
1,1,2023-12-31 23:59:59,100.00,Laptop
2,2,2024-01-01 00:00:00,50.00,Phone
3,1,2024-01-07 12:00:00,150.00,Mouse
3,1,2024-01-07 12:00:00,150.00,Mouse
4,99,2024-01-08 08:00:00,40.00,Webcam
5,3,2024-03-15 10:00:00,,Tablet
6,5,2024-04-01 09:00:00,80.00,Monitor
7,2,bad,30.00,Speaker
,1,2024-04-02 09:00:00,999.00,Charger
,,,,
8,7,2024-12-30 18:00:00,-20.00,Keyboard
"""


def _lines(spark, text, fields, name):
    rows = list(csv.reader(io.StringIO(text)))[1:]
    data = [tuple(v if v != "" else None for v in r) + (name, i + 2) for i, r in enumerate(rows)]
    schema = ", ".join(f"{f} string" for f in fields) + ", src_file string, src_line long"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def lines(spark):
    return (_lines(spark, ACHATS_CSV, PURCHASE_FIELDS, "achats/a.csv"),
            _lines(spark, CLIENTS_CSV, CLIENT_FIELDS, "clients/c.csv"))


@pytest.fixture(scope="module")
def silver(lines):
    achats_lines, client_lines = lines
    return cleaning.silver_achats(achats_lines), cleaning.silver_clients(client_lines)


def test_silver_customers_keep_first_by_id_then_email(silver):
    _, clients = silver
    rows = {r.id_client: r for r in clients.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7, 8]
    assert rows[5].nom == "Ed Fox"
    assert rows[6].date_inscription is None
    assert rows[7].pays is None and rows[7].nom == "Gus, Jr"
    assert rows[8].nom is None


def test_silver_purchases_keep_every_line_with_an_id(silver):
    achats, _ = silver
    assert achats.count() == 9
    assert achats.where(F.col("id_achat") == 3).count() == 2


def test_expected_kpis(spark, silver):
    achats, clients = silver
    # The repeated purchase 3 is a second line with the same id, not a landed
    # copy: its (file, line) differs, so it counts.
    dist = revenue.distribution_global(achats).collect()[0]
    assert tuple(dist) == (9, 580.0, -20.0, 150.0)
    by_year = {tuple(r) for r in customers.clients_by_period(clients, "year").collect()}
    assert by_year == {("2022", 2), ("2023", 3), ("2024", 1)}
    byc = {tuple(r) for r in customers.clients_by_year_country(clients).collect()}
    assert byc == {(2022, "France", 1), (2022, "Spain", 1), (2023, "France", 2), (2023, "UK", 1)}
    ca_year = revenue.revenue_by_period(achats, "year")
    g = {r.annee: (r.chiffre_affaires, r.taux_croissance)
         for r in growth.growth_rate(ca_year, "chiffre_affaires", ["annee"]).collect()}
    assert g == {"2023": (100.0, None), "2024": (450.0, 3.5)}
    weeks = {tuple(r) for r in revenue.revenue_by_period(achats, "week").collect()}
    assert ("2024-12-30/2025-01-05", -20.0) in weeks
    assert ("2024-01-01/2024-01-07", 350.0) in weeks
    months = revenue.revenue_by_period(achats, "month")
    m = {r.mois: r.taux_croissance
         for r in growth.growth_rate(months, "chiffre_affaires", ["mois"]).collect()}
    assert m["2024-03"] == -1.0 and m["2024-04"] is None  # zero revenue in March


def test_landed_copies_count_once(spark, lines):
    achats_lines, _ = lines
    doubled = achats_lines.unionByName(achats_lines)
    assert cleaning.silver_achats(doubled).count() == cleaning.silver_achats(achats_lines).count()


def test_quarantine_covers_every_dropped_line(spark, lines):
    _, client_lines = lines
    q = {(r.src_line, r.reason) for r in cleaning.client_quarantine(client_lines).collect()}
    assert q == {(4, "dup_id"), (6, "dup_email"), (7, "dup_id"), (8, "no_id"),
                 (9, "no_email"), (11, "blank")}


def test_lenient_parsers(spark):
    from comptoir.functions.dates import parse_date_lenient
    from comptoir.functions.numbers import parse_amount, parse_integral_id
    df = spark.createDataFrame(
        [(" 12", "2024-02-29", "10.155"), ("12.0", "2023-02-29", "1,5"), ("0123", "2024-1-05", " 7 "),
         ("-1", "2024-01-01T10:00:00", "-0.125"), ("1.5", "2024-01-01 24:00:00", "1e3"),
         (".0", "2024-01-01 23:59:59", "12.3.4")], "i string, d string, m string")
    got = df.select(parse_integral_id(F.col("i")).alias("i"), parse_date_lenient(F.col("d")).alias("d"),
                    parse_amount(F.col("m")).cast("string").alias("m")).collect()
    assert [r.i for r in got] == [12, 12, 123, -1, None, 0]
    assert [str(r.d) if r.d else None for r in got] == [
        "2024-02-29", None, None, None, None, "2024-01-01"]
    assert [r.m for r in got] == ["10.16", None, "7.00", "-0.13", None, None]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, odd, partitions):
    from comptoir.plans import kpis, silver as silver_plans
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        base_c = sorted(silver_plans.silver_clients(spark, odd).collect())
        base_r = sorted(kpis.ca_by_day_country(spark, odd).collect())
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert sorted(silver_plans.silver_clients(spark, odd).collect()) == base_c
        assert sorted(kpis.ca_by_day_country(spark, odd).collect()) == base_r
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_grain_totals_agree(spark, odd):
    from comptoir.plans import kpis
    rec = kpis.revenue_reconciliation(spark, odd).collect()
    assert len(rec) == 4 and all(r.ecart == 0.0 for r in rec)
    assert len({(r.total_periodes, r.total_pays, r.sans_pays) for r in rec}) == 1


def test_kpi_plans_are_pruned_and_free_of_python(spark, sf0001):
    from comptoir.plans import kpis
    for query in (kpis.ca_by_month, kpis.ca_by_day_country, kpis.clients_by_year_country,
                  kpis.distribution_global):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
    plan = kpis.ca_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "produit" not in plan and "id_client" not in plan


def test_strict_cleaning_fails_on_unreadable_values(spark, lines):
    from pyspark.errors import PySparkException
    achats_lines, _ = lines
    clean = achats_lines.where(F.col("id_achat").isNotNull())
    assert cleaning.silver_achats(clean, strict=True).count() == 9
    # Made-up line with a customer id that is not a number.
    bad = spark.createDataFrame([("9", "abc", "2024-01-01", "1.00", "Dock", "a.csv", 99)],
                                clean.schema)
    with pytest.raises(PySparkException):
        cleaning.silver_achats(clean.unionByName(bad), strict=True).collect()
    assert cleaning.silver_achats(clean.unionByName(bad)).count() == 10


def test_large_purchase_tables_are_dealt_out_by_size(spark, monkeypatch, tmp_path):
    rows = [("x", "1", "2024-01-01", "3.5", "p", "achats/a.csv", i // 2, datetime(2024, 2, 1)) for i in range(400)]
    spark.createDataFrame(rows, "id_client string, id_achat string, date_achat string, montant string, produit string, "
                          "src_file string, src_line long, landed_at timestamp_ntz").write.parquet(f"{tmp_path}/achats_csv.parquet")
    monkeypatch.setattr(tables, "DEAL_FROM", 1, raising=False)
    monkeypatch.setattr(tables, "DEAL_BYTES", 64, raising=False)
    clean = cleaning.silver_achats(tables.purchase_lines(spark, str(tmp_path)))
    tasks = clean.select(F.spark_partition_id()).distinct().count()
    assert clean.count() == 200 and tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
