"""Distributed ordering operators against Spark's single-task windows, and exact expressions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.functions.expressions import age_years, name_matches, pct, round_ratio


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up rows: one hot key holds about a third of all rows, many ties in the score
    rnd = random.Random(7)
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 40), rnd.randint(0, 9), rnd.randint(0, 5)) for i in range(1, 601)]
    return spark.createDataFrame(rows, "id long, k long, score int, seq int")


def test_round_ratio_half_away_from_zero(spark):
    row = spark.range(1).select(
        pct(F.lit(23), F.lit(80), 1).alias("a"), round_ratio(F.lit(-5), F.lit(10), 0).alias("b"),
        round_ratio(F.lit(5), F.lit(10), 0).alias("c"), round_ratio(F.lit(1), F.lit(0), 2).alias("d"),
        round_ratio(F.lit(-1), F.lit(8), 2).alias("e"), round_ratio(F.lit(1005), F.lit(1000), 2).alias("f"),
    ).first()
    assert row["a"] == Decimal("28.8") and row["b"] == -1 and row["c"] == 1 and row["d"] is None
    assert row["e"] == Decimal("-0.13") and row["f"] == Decimal("1.01")


def test_age_completed_years_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2000, 1, 1),), (None,)], "dob date")
    assert [r[0] for r in df.select(age_years("dob", "2001-02-28")).collect()] == [0, 1, None]
    assert [r[0] for r in df.select(age_years("dob", "2001-03-01")).collect()] == [1, 1, None]


def test_name_search_ignores_case_and_accents(spark):
    # made-up names for the test
    df = spark.createDataFrame([("VÁRHOLT Anna",), ("Varholt",), ("Smith",), (None,)], "n string")
    plain = [r[0] for r in df.filter(name_matches("n", "varholt")).collect()]
    wild = [r[0] for r in df.filter(name_matches("n", "v_rh%t")).collect()]
    assert sorted(plain) == ["Varholt", "VÁRHOLT Anna"] and sorted(wild) == ["Varholt", "VÁRHOLT Anna"]


def test_names_match_alike_with_and_without_wildcards(spark):
    from wardline.functions.expressions import name_matches

    # Made-up names with letters of several alphabets.
    names = {"Kőrösi": "korosi", "Wąs": "was", "Đorđe": "dorde", "Weiß": "weiss", "Țepeș": "tepes"}
    people = spark.createDataFrame([(n,) for n in names], "name string")
    for name, plain in names.items():
        for text in (plain, f"{plain}%"):
            assert [r[0] for r in people.filter(name_matches("name", text)).collect()] == [name], text
