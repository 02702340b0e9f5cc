"""Edge cases of the column functions: parsing, rounding, run rate, coverage, bands, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockcover.functions import (
    band_fill,
    band_font,
    clean_units,
    coverage_band,
    daily_run_rate,
    days_of_coverage,
    null_if_missing_token,
    parse_number,
    round2,
    stock_bucket,
    stock_value,
    summary_label,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    (" 12 ", 12.0), ("1e3", 1000.0), ("-3", -3.0), ("3.5", 3.5), (".5", 0.5), ("12.", 12.0), ("+7", 7.0),
    ("12.0", 12.0), ("1,200", None), ("12d", None), ("1f", None), ("₹5", None), ("NaN", None), ("inf", None),
    ("", None), ("NA", None), ("12 units", None), ("12.5.1", None), ("\t7", None), (None, None), ("1_000", None),
])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,expected", [("5", 5.0), ("-2", 0.0), ("abc", 0.0), (None, 0.0), (" 7 ", 7.0)])
def test_clean_units(spark, text, expected):
    assert _one(spark, clean_units, text) == expected


@pytest.mark.parametrize("units,days,expected", [
    (1, 8, 0.12), (1, 40, 0.02), (23, 40, 0.57), (1, 200, 0.0), (27, 27, 1.0), (0, 27, 0.0), (-5, 27, 0.0),
])
def test_daily_run_rate(spark, units, days, expected):
    df = spark.createDataFrame([(float(units),)], "u double")
    assert df.select(daily_run_rate("u", days).alias("r")).first().r == expected


def test_rounding_never_gives_negative_zero(spark):
    df = spark.createDataFrame([(-0.001,)], "x double")
    value = df.select(round2("x").alias("r")).first().r
    assert value == 0.0 and str(value) == "0.0"


@pytest.mark.parametrize("stock,drr,expected", [
    (10.0, 0.0, 0.0), (None, 1.0, 0.0), (10.0, 0.04, 250.0), (-5.0, 1.0, -5.0), (10.0, 3.0, 3.33),
])
def test_days_of_coverage(spark, stock, drr, expected):
    df = spark.createDataFrame([(stock, drr)], "s double, d double")
    assert df.select(days_of_coverage("s", "d").alias("r")).first().r == expected


def test_stock_value(spark):
    df = spark.createDataFrame([(0.125, 1.0), (None, 5.0), (2.5, None)], "c double, s double")
    assert [r.v for r in df.select(stock_value("c", "s").alias("v")).collect()] == [0.12, 0.0, 0.0]


BOUNDS = [(0, "critical"), (7, "low"), (15, "optimal"), (30, "monitor"), (45, "high"), (60, "excess"),
          (90, "overstocked")]


@pytest.mark.parametrize("lower,band", BOUNDS)
def test_band_lower_bounds_are_inclusive(spark, lower, band):
    df = spark.createDataFrame([(float(lower),), (lower - 0.01,)], "d double")
    got = [r.b for r in df.select(coverage_band("d").alias("b")).collect()]
    previous = dict(BOUNDS)
    below = None if lower == 0 else [b for lo, b in BOUNDS if lo < lower][-1]
    assert got == [band, below]
    assert previous[lower] == band


def test_band_colours_and_missing(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (95.0,), (35.0,)], "d double")
    got = [(r.b, r.f, r.t) for r in df.select(coverage_band("d").alias("b"), band_fill("d").alias("f"),
                                                 band_font("d").alias("t")).collect()]
    assert got == [("critical", "FF0000", "FFFFFF"), (None, None, None), ("overstocked", "000000", "FFFFFF"),
                   ("monitor", "FFFF00", "000000")]


@pytest.mark.parametrize("doc,bucket", [(-3.0, "critical"), (6.99, "critical"), (7.0, "low"), (14.99, "low"),
                                        (15.0, "optimal"), (30.0, "monitor"), (45.0, "high"), (60.0, "excess"),
                                        (500.0, "excess")])
def test_stock_buckets(spark, doc, bucket):
    df = spark.createDataFrame([(doc,)], "d double")
    assert df.select(stock_bucket("d").alias("b")).first().b == bucket


def test_summary_label(spark):
    df = spark.createDataFrame([("AUREVO", None), (None, "X1"), ("Aurevo ", "x1")], "b string, p string")
    assert [r.l for r in df.select(summary_label("b", "p").alias("l")).collect()] == [
        "AUREVO | nan", "nan | X1", "Aurevo  | x1"]


def test_missing_tokens(spark):
    df = spark.createDataFrame([("NA",), ("",), ("n/a",), ("N.A.",), (" NA",), (None,)], "v string")
    got = [r.r for r in df.select(null_if_missing_token("v").alias("r")).collect()]
    assert got == [None, None, None, "N.A.", " NA", None]


def test_a_line_break_after_a_number_makes_it_text(spark):
    from pyspark.sql import functions as F

    from stockcover.functions.measures import parse_number

    rows = spark.createDataFrame([("12\n",), ("12\r\n",), (" 12 ",)], "v string").select(parse_number(F.col("v")).alias("n"))
    assert [row.n for row in rows.collect()] == [None, None, 12.0]
