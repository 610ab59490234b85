"""Strict date parsing and presentation orders."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_date_strict
from comptoir.operators import ordering


def test_strict_dates_fail_on_bad_text(spark):
    good = spark.createDataFrame([("2024-01-07 12:00:00",)], "d string")
    assert str(good.select(parse_date_strict(F.col("d"))).first()[0]) == "2024-01-07"
    bad = spark.createDataFrame([("bad",)], "d string")
    with pytest.raises(PySparkException):
        bad.select(parse_date_strict(F.col("d"))).collect()


def test_served_order_is_a_league_table(spark):
    df = spark.createDataFrame([("2024-02", "B", 5.0), ("2024-01", "A", 1.0),
                                ("2024-01", "C", 3.0), ("2024-01", "B", 3.0)],
                               "mois string, pays string, chiffre_affaires double")
    got = [(r.mois, r.pays) for r in ordering.served_order(df).collect()]
    assert got == [("2024-01", "B"), ("2024-01", "C"), ("2024-01", "A"), ("2024-02", "B")]
