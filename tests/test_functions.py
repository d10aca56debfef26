"""Cell-level rules on small invented values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import text


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw, expected", [
    ("\t x \n", "x"), ("  ", None), ("", None), (None, None), (" a b　", "a b"),
    ("a\nb ", "a\nb"), ("\x1cz\x1f", "z"),
])
def test_clean_text(spark, raw, expected):
    assert _one(spark, text.clean_text, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2021 - 2022", "2021-22"), ("2021/22", "2021-22"), ("2021-22*", "2021-22"), (" 2021-2022 ", "2021-22"),
    ("2022-04-01 00:00:00", "2022-04"), ("2023-04", "2023-04"), ("FALL 2021", "Fall 2021"),
    ("fall2021", "Fall 2021"), ("Summer 2021", "Summer2021"), ("Totals", None), ("nan", None),
    ("  ", None), (None, None), ("2021", "2021"), ("pending", "pending"), ("Fall 20211", "Fall20211"),
])
def test_normalize_period(spark, raw, expected):
    assert _one(spark, text.normalize_period, raw) == expected


def test_normalize_period_is_idempotent(spark):
    values = ["2021 - 2022", "2021/22", "FALL 2023", "Summer 2024", "2023-04-01 00:00:00", "x y", "Fall 2021"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.normalize_period("v").alias("p"))
    twice = once.select(text.normalize_period("p").alias("p2"), "p")
    assert all(r.p == r.p2 for r in twice.collect())


@pytest.mark.parametrize("raw, expected", [
    ("12", 12.0), (" 40 ", 40.0), ("37.5", 37.5), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
    ("1,200", None), ("45*", None), ("~30", None), ("5d", None), ("NaN", None), ("Infinity", None),
    ("1e999", None), ("n/a", None), ("many", None), ("", None), (None, None),
])
def test_coerce_number(spark, raw, expected):
    assert _one(spark, text.coerce_number, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("4,200 all / 900 teen", 4200.0), ("30-40 a week", 30.0), ("77*", 77.0), ("-5", 5.0), ("*", None),
    ("approx. 40", None), ("1.2.3", None), (".", None), ("4112", 4112.0), (None, None), ("2.5k", 2.5),
])
def test_first_number(spark, raw, expected):
    assert _one(spark, text.first_number, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("a", ("a", "a", None)), ("a\nb", ("a", "b", None)), ("a\nb\nc\nd", ("a", "b\nc", "d")),
    (" a \n\n b ", ("a", "b", None)), ("\n \n", (None, None, None)),
])
def test_split_label(spark, raw, expected):
    r = _one(spark, text.split_label, raw)
    assert (r.entity, r.metric, r.student_group) == expected


def test_tag_partner_uses_list_order(spark):
    df = spark.createDataFrame([("BB: AA Annex",), ("aa: Oak",), (None,), ("TOTAL",)], "v string")
    got = [r.p for r in df.select(text.tag_partner("v", ["AA", "BB"]).alias("p")).collect()]
    assert got == ["AA", None, None, None]


@pytest.mark.parametrize("raw, expected", [
    ("2021", "2021"), ("2020-2021", "2020-21"), ("2021 - 2022", "2021-22"), (" 2021-22 ", "2021-22"),
    ("2021/22", None), ("20211", None), ("Fall 2021", None), (None, None),
])
def test_school_year_cell(spark, raw, expected):
    assert _one(spark, text.school_year_cell, raw) == expected


def test_round_half_even(spark):
    df = spark.createDataFrame([(6.25,), (6.35,), (0.05,), (100.0,)], "x double")
    got = [r.r for r in df.select(text.round_half_even_1(F.col("x")).alias("r")).collect()]
    assert got == [6.2, 6.4, 0.0, 100.0]


def test_school_year_of(spark):
    cases = [
        ("2021-22", "2021-22"), ("2023-04", "2022-23"), ("2023-08", "2023-24"), ("2023-07", "2022-23"),
        ("2023-12", "2023-24"), ("2023-01", "2022-23"), ("Fall 2023", "2023-24"), ("Spring2024", "2023-24"),
        ("Summer2024", "2023-24"), ("WINTER2024", "2023-24"), ("2099-00", "2099-00"), ("2021-23", None),
        ("2023-13", None), ("2023-00", None), ("pending", None), ("2021", None), (None, None),
        ("Fall20211", None),
    ]
    df = spark.createDataFrame(cases, "p string, expected string")
    got = {r.p: r.sy for r in df.select("p", text.school_year_of("p").alias("sy")).collect()}
    assert got == dict(cases)


@pytest.mark.parametrize("label, month, year", [
    ("2023-04", True, False), ("2021-22", False, True), ("2011-12", True, True), ("2099-00", False, True),
    ("2021-23", False, False), ("2023-00", False, False), ("Fall 2023", False, False), (None, None, None),
])
def test_months_and_school_years(spark, label, month, year):
    assert _one(spark, text.is_month, label) == month
    assert _one(spark, text.is_school_year, label) == year


@pytest.mark.parametrize("month, year", [("2023-07", "2022-23"), ("2023-08", "2023-24"), ("2003-04", "2002-03"),
                                         ("1999-12", "1999-00"), (None, None)])
def test_school_year_of_month(spark, month, year):
    assert _one(spark, text.school_year_of_month, month) == year
