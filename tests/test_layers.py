"""Layer jobs: gold refresh, publishing, metadata, serving reads, CSV export."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pytest

from comptoir.operators import revenue
from comptoir.plans import refresh
from comptoir.plans.gold import DataQualityError, build_gold
from comptoir.plans.publish import publish, published_documents
from comptoir.plans.silver_job import build_silver
from comptoir.plans.warehouse import Warehouse
from comptoir.sources.tables import client_lines, purchase_lines
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (refresh.gold_refresh, refresh.GOLD_REFRESH_SQL),
    (refresh.refresh_metadata, refresh.REFRESH_METADATA_SQL),
    (refresh.gold_build_log, refresh.GOLD_BUILD_LOG_SQL),
    (refresh.metadata_lookup, refresh.METADATA_LOOKUP_SQL),
    (refresh.ca_for_country, refresh.CA_FOR_COUNTRY_SQL),
    (refresh.served_ca_by_grain, refresh.SERVED_CA_BY_GRAIN_SQL),
    (refresh.csv_export, refresh.CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_layer_job_matches_expected_result_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_published_documents_equal_gold_rows(spark, odd):
    docs = refresh.publish_refresh(spark, odd).collect()
    by_collection = {}
    for r in docs:
        by_collection.setdefault(r.collection, []).append(r)
    assert set(by_collection) == set(refresh.SAVED_TABLE_SQL)
    for name, sql in refresh.SAVED_TABLE_SQL.items():
        cur = duck(odd).execute(sql)
        cols = [d[0] for d in cur.description]
        expected = sorted(json.dumps([_plain(v) for v in row]) for row in cur.fetchall())
        rows = by_collection[name]
        assert len({r.doc_id for r in rows}) == len(rows)
        got = []
        for r in rows:
            doc = json.loads(r.document)
            assert list(doc) == cols + ["last_updated"]
            assert doc["last_updated"].startswith("2026-03-01T00:00:00")
            got.append(json.dumps([_plain(doc[c]) for c in cols]))
        assert sorted(got) == expected, name


def _plain(v):
    if isinstance(v, float):
        return round(v, 6)
    if v is not None and not isinstance(v, (int, str)):
        return float(round(float(v), 6))
    return v


def test_document_ids_repeat_across_runs(spark, sf0001):
    first = {(r.collection, r.document): r.doc_id
             for r in refresh.publish_refresh(spark, sf0001).collect()}
    second = {(r.collection, r.document): r.doc_id
              for r in refresh.publish_refresh(spark, sf0001).collect()}
    assert first == second


def test_unknown_table_has_no_metadata(spark, sf0001):
    assert refresh.metadata_lookup(spark, sf0001, "CA_BY_MONTH_COUNTRY").count() == 0


def test_unknown_grain_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        refresh.served_ca_by_grain(spark, sf0001, "week")


def test_strict_gold_build_stops_on_unreadable_dates(spark, sf0001):
    wh = Warehouse(tempfile.mkdtemp(prefix="comptoir-strict-"))
    build_silver(spark, wh, purchase_lines(spark, sf0001), client_lines(spark, sf0001))
    with pytest.raises(DataQualityError):
        build_gold(spark, wh, strict=True)


def test_republish_replaces_collections_and_handles_empty_tables(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="comptoir-empty-"))
    fields = "id_achat string, id_client string, date_achat string, montant string, " \
             "produit string, src_file string, src_line long"
    one = spark.createDataFrame([("1", "1", "2024-01-02", "5.00", "Dock", "a.csv", 2)], fields)
    none = spark.createDataFrame([], "id_client string, nom string, email string, "
                                     "date_inscription string, pays string, src_file string, "
                                     "src_line long")
    build_silver(spark, wh, one, none)
    build_gold(spark, wh, strict=True)
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 2, 1, tzinfo=timezone.utc)
    publish(spark, wh, as_of=t1)
    meta = {r.table: r.nb_documents for r in publish(spark, wh, as_of=t2).collect()}
    assert meta["ca_by_year_country"] == 0 and meta["distribution_global"] == 1
    docs = published_documents(spark, wh).collect()
    assert len(docs) == 2  # distribution_global and ca_growth_by_year
    assert all(json.loads(d.document)["last_updated"].startswith("2026-02-01") for d in docs)


def test_served_scan_returns_the_gold_rows(spark, sf0001):
    docs = refresh.served_scan(spark, sf0001)
    assert docs.columns == ["_id", "mois", "pays", "chiffre_affaires", "last_updated"]
    cur = duck(sf0001).execute(refresh.SAVED_TABLE_SQL["ca_by_month_country"])
    expected = sorted((m, p, round(c, 6)) for m, p, c in cur.fetchall())
    got = sorted((r.mois, r.pays, round(r.chiffre_affaires, 6)) for r in docs.collect())
    assert got == expected


def test_served_reads_switch_to_the_newest_publish(spark, sf0001):
    wh = Warehouse(tempfile.mkdtemp(prefix="comptoir-versions-"))
    build_silver(spark, wh, purchase_lines(spark, sf0001), client_lines(spark, sf0001))
    build_gold(spark, wh, strict=False)
    publish(spark, wh, as_of=datetime(2026, 1, 1, tzinfo=timezone.utc))
    publish(spark, wh, as_of=datetime(2026, 2, 1, tzinfo=timezone.utc))
    from comptoir.plans import serving
    stamps = {r.last_updated.month
              for r in serving.served_ca_by_grain(spark, wh, "month").collect()}
    assert stamps == {2}


def test_gold_build_stops_when_the_country_side_loses_revenue(spark, sf0001, monkeypatch):
    wh = Warehouse(tempfile.mkdtemp(prefix="comptoir-gap-"))
    build_silver(spark, wh, purchase_lines(spark, sf0001), client_lines(spark, sf0001), checks=False)
    whole = revenue.revenue_day_country
    monkeypatch.setattr(revenue, "revenue_day_country", lambda a, c: whole(a, c).where("pays IS NOT NULL"))
    with pytest.raises(DataQualityError):
        build_gold(spark, wh, strict=False)


def test_metadata_takes_the_build_time_from_the_log(spark, sf0001):
    wh = Warehouse(tempfile.mkdtemp(prefix="comptoir-lag-"))
    build_silver(spark, wh, purchase_lines(spark, sf0001), client_lines(spark, sf0001), checks=False)
    build_gold(spark, wh, strict=False, built_at=datetime(2026, 1, 1, tzinfo=timezone.utc), saved=("ca_by_year_country",))
    meta = publish(spark, wh, as_of=datetime(2026, 1, 1, 1, tzinfo=timezone.utc), collections=("ca_by_year_country",))
    assert [r.refresh_lag_s for r in meta.collect()] == [3600.0]
