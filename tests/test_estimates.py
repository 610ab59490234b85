"""Approximate aggregates, identity groups and segments against brute force."""

from __future__ import annotations

import math

import pytest

from comptoir.operators import insights
from comptoir.operators.cleaning import CLIENT_CANDIDATES_SQL, SILVER_ACHATS_SQL
from comptoir.plans import reports
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_buyers_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(m, p): n for m, p, n in duck(data_dir).execute(
        insights.APPROX_BUYERS_EXACT_SQL).fetchall()}
    got = {(r.mois, r.pays): r.nb_acheteurs
           for r in reports.approx_buyers_by_month_country(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.03 * n, (key, got[key], n)


def test_approx_buyers_sketch_within_three_percent(spark, sf001):
    from comptoir.plans.silver import load_silver_achats, load_silver_clients
    exact = {(m, p): n for m, p, n in duck(sf001).execute(
        insights.APPROX_BUYERS_EXACT_SQL).fetchall()}
    est = insights.approx_buyers_by_month_country(load_silver_achats(spark, sf001),
                                                  load_silver_clients(spark, sf001), 0.01)
    for r in est.collect():
        n = exact[(r.mois, r.pays)]
        assert abs(r.nb_acheteurs - n) <= 0.03 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_percentiles_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(f"""
        SELECT strftime(date_achat, '%Y') AS annee, list(CAST(montant AS DOUBLE) ORDER BY montant)
        FROM ({SILVER_ACHATS_SQL}) sa
        WHERE date_achat IS NOT NULL AND montant IS NOT NULL GROUP BY 1""").fetchall()
    exact = {}
    for annee, values in rows:
        n = len(values)
        exact[annee] = (n, *[values[math.ceil(p * n) - 1] for p in (0.5, 0.9, 0.99)])
    got = {r.annee: (r.nb, r.p50, r.p90, r.p99)
           for r in reports.approx_amount_percentiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for annee, (n, *ps) in exact.items():
        assert got[annee][0] == n
        for g, e in zip(got[annee][1:], ps):
            assert abs(g - e) <= 0.02 * abs(e), (annee, g, e)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_buyers_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = dict(duck(data_dir).execute(f"""
        SELECT id_client, COUNT(*) FROM ({SILVER_ACHATS_SQL}) sa
        WHERE id_client IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r.id_client: r.part for r in reports.approx_heavy_buyers(spark, data_dir).collect()}
    for cid, c in counts.items():
        share = c / total
        if share >= 0.012:
            assert cid in got
        if share < 0.008:
            assert cid not in got
        if cid in got:
            assert abs(got[cid] - share) <= 0.1 * share


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, key in pairs:
        find(cid)
        if key in by_key:
            a, b = find(cid), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), set()).add(cid)
    out = {}
    for ids in members.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_groups_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = duck(data_dir).execute(f"""
        SELECT DISTINCT id_client, lower(trim(email)) FROM ({CLIENT_CANDIDATES_SQL}) c""").fetchall()
    expected = _union_find_groups(pairs)
    got = {r.id_client: (r.groupe, r.taille)
           for r in reports.customer_identity_groups(spark, data_dir).collect()}
    assert got == expected
    assert any(size > 1 for _, size in expected.values())


def test_identity_groups_follow_chains(spark):
    # Made-up customers: 1-2 share an address, 2-3 share another (in other
    # case and padding), 4 stands alone.
    lines = spark.createDataFrame(
        [(1, "a@x.org"), (2, "A@x.org "), (2, "b@x.org"), (3, " B@X.ORG"), (4, "d@x.org")],
        "id_client long, email string")
    from comptoir.operators.identity import customer_identity_groups
    got = {r.id_client: (r.groupe, r.taille) for r in customer_identity_groups(lines).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_segments_cover_every_clean_customer(spark, sf0001):
    from comptoir.plans.silver import load_silver_clients
    seg = reports.customer_segments(spark, sf0001)
    n_clients = load_silver_clients(spark, sf0001).count()
    rows = seg.collect()
    assert len(rows) == n_clients == len({r.id_client for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2, 3, 4}
    assert all((r.segment == 0) == (r.recence_jours is None) for r in rows)
