"""Successive publications, in several formats: what readers get and what changed."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from comptoir.plans import publish as publications
from comptoir.plans import refresh
from comptoir.plans.publish import apply_changes, document_changes, publish, read_collection
from comptoir.plans.warehouse import Warehouse, write_version
from comptoir.sources.bson_files import register_bson
from tests.conftest import assert_same_rows

EARLY, LATE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
NAMES = ("ca_by_year_country", "clients_growth_by_year", "distribution_global")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_published_versions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(refresh.published_versions(spark, data_dir), refresh.PUBLISHED_VERSIONS_SQL, data_dir)


def gold(spark, wh, revenue, growth, totals):
    """Save made-up gold tables."""
    write_version(spark.createDataFrame(revenue, "annee string, pays string, chiffre_affaires double"), wh.gold(NAMES[0]))
    write_version(spark.createDataFrame(growth, "annee_inscription int, pays string, nb_clients long, taux_croissance double"), wh.gold(NAMES[1]))
    write_version(spark.createDataFrame([totals], "total_ventes long, total_chiffre_affaires double, min_depense double, max_depense double"),
                  wh.gold(NAMES[2]))


def contents(spark, wh, *args):
    return {name: sorted(map(str, read_collection(spark, wh, name, *args).collect())) for name in NAMES}


@pytest.mark.parametrize("fmt", ["json", "parquet", "bson"])
def test_changes_between_publications(spark, tmp_path, fmt):
    register_bson(spark)
    wh, again = Warehouse(f"{tmp_path}/wh"), Warehouse(f"{tmp_path}/again")
    first = ([("2024", "Été", 1.25), ("2024", "B", 2.0), ("2025", "B", 3.0)], [(2024, "B", 2**40, None), (2025, "B", 5, 0.5)], (3, 6.25, None, 3.0))
    second = ([("2024", "Été", 1.25), ("2024", "B", 2.5), ("2025", "C", 3.0)], [(2024, "B", 2**40, None)], (3, 6.75, None, 3.0))

    def publish_state(wh, state, as_of):
        gold(spark, wh, *state)
        return publish(spark, wh, as_of=as_of, gold_built_at=EARLY, collections=NAMES, fmt=fmt)

    assert {r.table: r.nb_documents for r in publish_state(wh, first, EARLY).collect()} == dict(zip(NAMES, (3, 2, 1)))
    early = contents(spark, wh)
    publish_state(wh, second, LATE)
    assert contents(spark, wh, EARLY) == early != contents(spark, wh)
    changes = document_changes(spark, wh, EARLY, LATE, NAMES)
    got = {(r.collection, r.periode, r.pays): (r.operation, r.document and json.loads(r.document)) for r in changes.collect()}
    stamp = {"last_updated": "2026-02-01T00:00:00.000Z"}
    assert got == {
        (NAMES[0], "2024", "B"): ("update", {"annee": "2024", "pays": "B", "chiffre_affaires": 2.5} | stamp),
        (NAMES[0], "2025", "B"): ("delete", None),
        (NAMES[0], "2025", "C"): ("insert", {"annee": "2025", "pays": "C", "chiffre_affaires": 3.0} | stamp),
        (NAMES[1], "2025", "B"): ("delete", None),
        (NAMES[2], "", ""): ("update", {"total_ventes": 3, "total_chiffre_affaires": 6.75, "min_depense": None, "max_depense": 3.0} | stamp)}

    # The changes turn the earlier publication into the later one, but for load times.
    publish_state(again, first, EARLY)
    write_version(spark.createDataFrame([("x", EARLY)], "table_name string, built_at timestamp"), again.gold("_build_log"))
    for _ in range(2):
        apply_changes(spark, again, changes, LATE, fmt, NAMES)
        for name in NAMES:
            left, right = (read_collection(spark, w, name) for w in (again, wh))
            assert sorted(map(str, left.drop("last_updated").collect())) == sorted(map(str, right.drop("last_updated").collect()))
        kept = read_collection(spark, again, NAMES[0]).where("pays = 'Été'").first()
        assert kept.last_updated == read_collection(spark, wh, NAMES[0], EARLY).first().last_updated
    states = publications.published_versions(spark, again)
    assert sorted((r.collection, r.statut) for r in states.collect()) == sorted((n, s) for n in NAMES for s in ("courante", "remplacee"))


def test_publish_changes_between_landings(spark, sf0001):
    counts = {r.collection: r for r in refresh.publish_changes(spark, sf0001).groupBy("collection").pivot(
        "operation", ["insert", "delete"]).count().na.fill(0).collect()}
    for r in refresh.published_versions(spark, sf0001).groupBy("collection").pivot("statut", ["courante", "remplacee"]).sum("nb_documents").collect():
        change = counts.get(r.collection)
        assert r.courante - r.remplacee == (change.insert - change.delete if change else 0)
