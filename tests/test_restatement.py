"""Figures that change afterwards: against expected-result SQL, and corrected step by
step against a rebuild, with files made up for these tests."""

from __future__ import annotations

import pytest

from comptoir.operators import ordering, revenue


SALES = "src_file string, src_line long, id_achat string, id_client string, date_achat string, montant string, produit string"
PEOPLE = "src_file string, src_line long, id_client string, nom string, email string, date_inscription string, pays string"
SAVED = ("ca_by_day_country",)


def sales(spark, *rows):
    return spark.createDataFrame([(f, n, str(100 * n), who, day, amount, "Bol") for f, n, who, day, amount in rows], SALES)


def people(spark, *rows):
    return spark.createDataFrame([(f, n, who, "X", f"{who}@x.fr", "2024-01-01", pays) for f, n, who, pays in rows], PEOPLE)


def figures(rows) -> set:
    return {(r.jour, r.pays, r.ancien, r.nouveau, r.ecart) for r in rows.collect()}


@pytest.mark.parametrize("parts", [1, 13])
def test_positions_without_gaps(spark, parts):
    rows = [("t" if i % 3 else None, i * 7 % 100) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(parts)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    got = ordering.with_positions(df, "g", [df.v.desc()]).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    for group in ("t", None):
        expected = sorted((v for g, v in rows if g == group), reverse=True)
        assert [r.v for r in sorted((r for r in got if r.g == group), key=lambda r: r.position)] == expected
        assert sorted(r.position for r in got if r.g == group) == list(range(1, len(expected) + 1))


def test_missing_ids_multiply_without_cleaning(spark):
    # A tenth of 3000 purchases and of 200 customer lines has no id.
    days = spark.range(3000).selectExpr("if(id % 10 = 0, null, id % 50) AS id_client", "date'2024-03-01' AS date_achat",
                                        "cast(if(id = 10, null, 0.01) AS decimal(18,2)) AS montant")
    lines = spark.range(200).selectExpr("if(id % 10 = 0, null, id % 50) AS id_client", "if(id % 4 = 0, 'A', 'B') AS pays")
    net = spark.createDataFrame([("2024", "A", 1.0), ("2023", "C", 2.5)], "annee string, pays string, chiffre_affaires double")
    got = {(r.annee, r.pays): r for r in revenue.uncleaned_revenue_gap(days, lines, net).collect()}
    pairs = days.alias("d").join(lines.alias("l"), days.id_client.eqNullSafe(lines.id_client))
    for pays in "AB":
        rows = pairs.where(f"pays = '{pays}'").selectExpr("sum(montant) AS s", "sum(montant) FILTER (WHERE d.id_client IS NULL) AS n").first()
        r = got["2024", pays]
        assert (r.brut, r.sans_id) == (float(rows.s), float(rows.n))
        assert r.ecart == float(rows.s - (1 if pays == "A" else 0)) and r.net == (1.0 if pays == "A" else None)
    assert tuple(got["2023", "C"]) == ("2023", "C", None, None, 2.5, -2.5) and len(got) == 3
