"""Lenient parsing, padding and name normalisation on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardbook.functions import parse


def _eval(spark, expr_fn, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_lenient_int_drops_fraction_and_rejects_text(spark):
    got = _eval(spark, parse.lenient_int, ["8.7", "-8.7", ".5", "120 +", "1e3", "3000000000", " 4", "3.0", "+7", "", None, "."])
    assert got == [8, -8, 0, None, None, None, 4, 3, 7, None, None, None]


def test_lenient_int_without_fraction(spark):
    got = _eval(spark, lambda c: parse.lenient_int(c, drop_fraction=False), ["2010", " 2011 ", "2010.0", "N/A"])
    assert got == [2010, 2011, None, None]


def test_lenient_long_reads_large_counts(spark):
    got = _eval(spark, parse.lenient_long, ["3000000000", "Suppressed", None, "-12"])
    assert got == [3000000000, None, None, -12]


def test_lenient_double(spark):
    got = _eval(spark, parse.lenient_double, [" 8 ", "1e3", "$12.50", "1,234.5", "", "NaN", "Infinity", "-2.5E-2", "100"])
    assert got == [8.0, 1000.0, None, None, None, None, None, -0.025, 100.0]


def test_zero_pad_keeps_long_values_and_nulls_empty(spark):
    got = _eval(spark, lambda c: parse.zero_pad(c, 3), ["7", "0", "1234", "-5", "", None, "7.0", " 7"])
    assert got == ["007", "000", "1234", "0-5", None, None, "7.0", "0 7"]


@pytest.mark.parametrize(
    "value,width,expected",
    [("38", 3, "038"), ("38.0", 3, "038"), ("038", 3, "038"), ("0", 2, "00"), ("x", 3, None), (None, 3, None), ("1234", 3, "1234")],
)
def test_padded_integer(spark, value, width, expected):
    assert _eval(spark, lambda c: parse.padded_integer(c, width), [value]) == [expected]


def test_normalise_name(spark):
    got = _eval(spark, parse.normalise_name, ["  Alpha   Hospital ", "ALPHA HOSPITAL", "   ", None, "Beta\tNorth"])
    assert got == ["alpha hospital", "alpha hospital", None, None, "beta north"]


def test_nominal_file_date(spark):
    import datetime as dt

    got = _eval(spark, parse.nominal_file_date, ["discharges_20100108_000000.csv", "other.csv", None])
    assert got == [dt.date(2010, 1, 8), None, None]


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2010, 1, 1, 2, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(parse.utc_date("t")).first()[0] == dt.date(2010, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parsing_ignores_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert _eval(spark, parse.lenient_int, ["120 +", "9"]) == [None, 9]
        assert _eval(spark, parse.lenient_double, ["$1", "2"]) == [None, 2.0]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
