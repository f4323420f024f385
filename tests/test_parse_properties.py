"""Lenient parsing agrees with a plain Python statement of the same rules on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardbook.functions import parse

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_lenient_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
    elif re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", t):
        sign = -1 if t.startswith("-") else 1
        whole = t.lstrip("+-").split(".")[0] or "0"
        v = sign * int(whole)
    else:
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def python_zero_pad(text, width):
    if text is None or text == "":
        return None
    return text if len(text) >= width else "0" * (width - len(text)) + text


pieces = st.sampled_from(["", " ", "0", "7", "12", "-", "+", ".", "5.", ".5", "e3", "$", ",", "x", "99999999999", "2010"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse.lenient_int(F.col("v"))).collect()]
    assert got == [python_lenient_int(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40), st.integers(min_value=1, max_value=4))
def test_zero_pad_matches_python(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse.zero_pad(F.col("v"), width)).collect()]
    assert got == [python_zero_pad(v, width) for v in values]


def python_lenient_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_double_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse.lenient_double(F.col("v"))).collect()]
    assert got == [python_lenient_double(v) for v in values]
