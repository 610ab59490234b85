"""Files that land again, values on a limit, long chains: literal expected rows,
made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_date_lenient
from comptoir.operators.cleaning import purchase_line_table
from comptoir.operators.components import connected_components
from comptoir.operators.quality import amount_outliers
from comptoir.plans import kpis
from comptoir.plans.incremental import IncrementalPurchases, IncrementalTotals
from comptoir.plans.warehouse import write_noted, write_version
from comptoir.session import new_run_dir
from comptoir.sources.tables import PURCHASE_FIELDS
from comptoir.streaming import purchases

LINES = ("id_achat string, id_client string, date_achat string, montant string, produit string, "
         "src_file string, src_line long")


def purchase(n: int) -> tuple:
    return (str(n), "7", "2024-03-01 10:00:00", "5.00", "Tasse", "achats/a.csv", n + 1)


def test_file_cut_short_lands_again_whole(spark):
    table = IncrementalPurchases(spark, new_run_dir(spark, "landing-again"))
    whole = [purchase(n) for n in range(1, 6)]
    assert table.apply(spark.createDataFrame(whole[:2], LINES), "first")
    assert table.apply(spark.createDataFrame(whole, LINES), "again")
    assert not table.apply(spark.createDataFrame(whole, LINES), "again")
    assert sorted(r.src_line for r in table.table().collect()) == [2, 3, 4, 5, 6]


def test_totals_store_only_the_fields_they_need(spark):
    folder = new_run_dir(spark, "narrow-totals")
    totals = IncrementalTotals(spark, folder, lambda lines: lines.agg(F.sum("montant").alias("total")), ("montant",))
    assert totals.apply(spark.createDataFrame([purchase(1), purchase(2)], LINES), "first")
    assert totals.apply(spark.createDataFrame([purchase(2), purchase(2), purchase(3)], LINES), "again")
    assert totals.partials().agg(F.sum("total")).first()[0] == Decimal("15.00")
    stored = set(spark.read.parquet(f"{folder}/lines").columns)
    assert stored == {"src_file", "src_line", "montant", "landed_at", "bucket", "batch_seq", "attempt"}


def test_cleaned_lines_carry_text_only_of_unreadable_dates(spark):
    lines = [purchase(1), ("2", "7", "2024-02-30", "5.00", "Tasse", "achats/a.csv", 3)]
    table = purchase_line_table(spark.createDataFrame(lines, LINES))
    assert set(table.columns) == {"src_file", "src_line", *PURCHASE_FIELDS, "reason", "unreadable_date"}
    found = {r.src_line: (r.id_achat, r.reason, r.unreadable_date) for r in table.collect()}
    assert found == {2: (1, None, None), 3: (2, "bad_date", "2024-02-30")}


def test_warehouse_tables_are_stored_compactly(spark):
    base = new_run_dir(spark, "compact")
    rows = spark.range(10)
    for path in (write_version(rows, base), write_noted(rows, base, rows)):
        [file, *_] = Path(path.removeprefix("file:")).glob("*.parquet")
        assert ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_amount_on_the_limit_is_no_outlier(spark):
    # Quartiles 10.10 and 20.20: the limits are -20.20 and 50.50.
    amounts = ["10.10"] * 4 + ["20.20"] * 4 + ["-20.20", "50.50", "-20.21", "50.51"]
    rows = [("f", i, Decimal(a), "tasse") for i, a in enumerate(amounts)]
    table = spark.createDataFrame(rows, "src_file string, src_line long, montant decimal(18,2), produit string")
    found = {(str(r.montant), str(r.q1), str(r.q3)) for r in amount_outliers(table).collect()}
    assert found == {("-20.21", "10.10", "20.20"), ("50.51", "10.10", "20.20")}


def test_chain_of_links_is_one_component(spark):
    links = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(9001, 9000), (9000, 9000), (None, 4)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**{n: 0 for n in range(5001)}, 9000: 9000, 9001: 9000}


def test_growth_and_products_by_month(spark, tmp_path):
    stamp = dt.datetime(2024, 5, 1)
    clients = [("1", "A", "a@x.fr", "2024-01-05", "France"), ("2", "B", "b@x.fr", "2024-01-09", "France"),
               ("3", "C", "c@x.fr", "2024-03-01", "France"), ("4", "D", "d@x.fr", "2024-03-02", "Italie")]
    sales = [("1", "1", "2024-01-10 09:00:00", "10.50", "Tasse"), ("2", "9", "2024-01-11 09:00:00", "-2.25", " TASSE "),
             ("3", "1", "2024-02-01 09:00:00", None, "Bol")]
    tail = "src_file string, src_line long, landed_at timestamp"
    for name, rows, fields in (("clients_csv", clients, "id_client string, nom string, email string, date_inscription string, pays string"),
                               ("achats_csv", sales, "id_achat string, id_client string, date_achat string, montant string, produit string")):
        table = spark.createDataFrame([(*r, "f.csv", i + 2, stamp) for i, r in enumerate(rows)], f"{fields}, {tail}")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    growth = sorted(tuple(r) for r in kpis.clients_growth_by_month(spark, str(tmp_path)).collect())
    assert growth == [("2024-01", "France", 2, None), ("2024-03", "France", 1, -0.5), ("2024-03", "Italie", 1, None)]
    products = sorted(tuple(r) for r in kpis.revenue_by_product_month(spark, str(tmp_path)).collect())
    assert products == [("2024-01", "tasse", 8.25), ("2024-02", "bol", 0.0)]


def test_line_break_after_a_date_is_not_a_date(spark):
    row = spark.createDataFrame([("2024-01-01\n", "2024-01-01")], "bad string, good string").select(
        parse_date_lenient(F.col("bad")), parse_date_lenient(F.col("good"))).first()
    assert row[0] is None and str(row[1]) == "2024-01-01"


def test_stream_takes_files_in_any_order_and_again(spark, tmp_path):
    def land(folder: str, file: str, numbers: range, day: int) -> None:
        rows = [(str(n), "7", "2024-03-01 10:00:00", "5.00", "Tasse", file, n + 1, dt.datetime(2024, 3, day))
                for n in numbers]
        landed = spark.createDataFrame(rows, LINES + ", landed_at timestamp_ntz")
        landed.coalesce(1).write.parquet(f"{tmp_path}/landing/{folder}")

    def totals():
        return tuple(purchases.run_distribution_stream(
            spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/progress", files_per_batch=1).first())

    land("new", "achats/b.csv", range(1, 4), 20)
    assert totals() == (3, 15.0, 5.0, 5.0)
    land("cut short, and older", "achats/a.csv", range(1, 3), 2)
    land("whole again", "achats/a.csv", range(1, 6), 25)
    land("replayed", "achats/b.csv", range(1, 4), 28)
    assert totals() == (8, 40.0, 5.0, 5.0)
    assert totals() == (8, 40.0, 5.0, 5.0)


def test_month_closes_on_its_deadline(spark, tmp_path):
    # A January purchase must land before 1 March.
    for folder, line, landed in (("a", 2, dt.datetime(2024, 2, 29, 23)), ("b", 3, dt.datetime(2024, 3, 1))):
        row = (str(line), "7", "2024-01-10", "5.00", "Tasse", "achats/a.csv", line, landed)
        spark.createDataFrame([row], LINES + ", landed_at timestamp_ntz").write.parquet(f"{tmp_path}/landing/{folder}")
    got = purchases.run_monthly_on_time_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/progress")
    assert [tuple(r) for r in got.collect()] == [("2024-01", 5.0, 1)]
