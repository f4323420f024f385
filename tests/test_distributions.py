"""Quantiles, sketches and samples checked against brute force on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from raw_rows import raw_discharges
from wardbook.operators import curate, distributions


def _values(spark):
    # made-up charges: one hot group with most rows, small groups, ties, a NULL group key
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        rows.append(("hot", float(rng.randint(0, 500))))
    for g in ["a", "b"]:
        for i in range(rng.randint(1, 30)):
            rows.append((g, round(rng.uniform(0, 100), 2)))
    rows += [(None, 1.0), (None, 3.0), ("c", 7.0), ("a", None)]
    return spark.createDataFrame(rows, "g string, v double")


def _brute(values, p):
    return float(np.quantile(np.array(sorted(values)), p, method="linear"))


def test_exact_quantiles_match_brute_force(spark):
    df = _values(spark)
    got = {r.g: r for r in distributions.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], accuracy=50).collect()}
    by_group = {}
    for g, v in df.collect():
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g].n == len(vals)
        for i, p in enumerate([0.25, 0.5, 0.9]):
            assert got[g][f"q{i}"] == pytest.approx(_brute(vals, p)), (g, p)


def test_outlier_flags_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        charge = rng.uniform(1000, 2000) if i % 50 else 90000.0
        rows.append(dict(apr_drg_code="5", apr_severity_of_illness_code="2", total_charges=f"{charge:.2f}", line_number=i + 2))
    rows.append(dict(apr_drg_code="5", apr_severity_of_illness_code="2", total_charges="90000.00", line_number=2))
    for i in range(10):
        rows.append(dict(apr_drg_code="9", apr_severity_of_illness_code="1", total_charges="1.00", line_number=1000 + i))
    raw = raw_discharges(spark, rows)
    landed = curate.build_landed_discharge(raw)
    got = {r.line_number: r.upper_fence for r in distributions.charge_outlier_flags(landed).collect()}
    lines = {}
    for r in rows:
        if r["apr_drg_code"] == "5":
            lines[r["line_number"]] = float(r["total_charges"])
    vals = list(lines.values())
    fence = _brute(vals, 0.75) + 3 * (_brute(vals, 0.75) - _brute(vals, 0.25))
    expected = {k for k, v in lines.items() if v > fence}
    assert set(got) == expected and expected
    assert all(f == pytest.approx(fence) for f in got.values())


def test_approx_quantile_ranks_within_tolerance(spark):
    df = _values(spark).where(F.col("g") == "hot").select(F.lit("001").alias("apr_drg_code"), F.col("v").alias("total_charges"))
    row = distributions.approx_charge_quantiles_by_drg(df).first()
    vals = sorted(v for (v,) in df.select("total_charges").collect())
    n = len(vals)
    for value, p in [(row.median_charge, 0.5), (row.p90_charge, 0.9)]:
        lo = vals.index(value) + 1
        hi = n - vals[::-1].index(value)
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in range(lo, hi + 1))


def test_distinct_estimate_is_exact_for_small_counts(spark):
    rows = [dict(zip_code_3_digits="100", facility_id=str(i % 7)) for i in range(500)]
    rows += [dict(zip_code_3_digits=None, facility_id=None), dict(zip_code_3_digits="200", facility_id="x")]
    got = {r.zip_code_3_digits: (r.rows, r.facilities_estimate) for r in distributions.approx_distinct_facilities_by_zip3(raw_discharges(spark, rows)).collect()}
    assert got == {"100": (500, 7), None: (1, 0), "200": (1, 1)}


def test_distinct_estimate_within_five_percent(spark):
    rows = [dict(zip_code_3_digits="300", facility_id=f"f{i}") for i in range(20000)]
    est = distributions.approx_distinct_facilities_by_zip3(raw_discharges(spark, rows)).first().facilities_estimate
    assert abs(est - 20000) <= 0.05 * 20000


def test_heavy_groups(spark):
    rows = [dict(apr_drg_code="7") for _ in range(300)] + [dict(apr_drg_code="007") for _ in range(100)]
    rows += [dict(apr_drg_code=str(100 + i)) for i in range(600)] + [dict(apr_drg_code=None) for _ in range(20)]
    got = {r.apr_drg_code: r.count_estimate for r in distributions.approx_top_drgs_by_volume(raw_discharges(spark, rows)).collect()}
    assert got == {"007": 400}


def test_sample_is_repeatable_and_stratified(spark):
    rows = [dict(apr_severity_of_illness_code=str(1 + i % 4), line_number=i) for i in range(40000)]
    rows += [dict(apr_severity_of_illness_code="2", line_number=5)]
    landed = curate.build_landed_discharge(raw_discharges(spark, rows))
    a = distributions.stratified_discharge_sample(landed, fraction=0.01, seed=3)
    b = distributions.stratified_discharge_sample(landed.repartition(5), fraction=0.01, seed=3)
    ka = sorted((r.source_file, r.line_number) for r in a.collect())
    assert ka == sorted((r.source_file, r.line_number) for r in b.collect())
    assert len(ka) == len(set(ka))
    for sev in range(1, 5):
        n = 10000
        k = a.where(F.col("apr_severity_of_illness_code") == sev).count()
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_exact_quantiles_narrow_wide_brackets(spark):
    df = _values(spark)
    got = {r.g: r for r in distributions.exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], accuracy=20, max_bracket_rows=40, buckets=8).collect()}
    by_group = {}
    for g, v in df.collect():
        if v is not None:
            by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        for i, p in enumerate([0.1, 0.5, 0.75]):
            assert got[g][f"q{i}"] == pytest.approx(_brute(vals, p)), (g, p)


def test_exact_quantiles_with_heavy_ties(spark):
    rows = [("t", 5.0)] * 500 + [("t", 1.0), ("t", 9.0)] + [("u", float(i % 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in distributions.exact_quantiles(df, ["g"], "v", [0.01, 0.5, 0.999], accuracy=20, max_bracket_rows=10, buckets=4).collect()}
    for g in ("t", "u"):
        vals = [v for k, v in rows if k == g]
        for i, p in enumerate([0.01, 0.5, 0.999]):
            assert got[g][f"q{i}"] == pytest.approx(_brute(vals, p)), (g, p)


def test_quantiles_of_many_equal_values(spark):
    df = spark.range(300_000).select(F.lit("a").alias("g"), F.when(F.col("id") < 10, F.col("id")).otherwise(500.0).alias("v"))
    found = distributions.exact_quantiles(df, ["g"], "v", [0.25, 0.75], max_bracket_rows=1000)
    assert [tuple(r) for r in found.collect()] == [("a", 300_000, 500.0, 500.0)]
