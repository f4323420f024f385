"""Check suites: passing and failing verdicts, NULLs, NaN and empty tables."""

from __future__ import annotations

import pytest

from raw_rows import GOLDEN_DISCHARGES, GOLDEN_DRG_BODY, drg_documents, raw_discharges
from wardbook.operators import curate, quality


def _report(df):
    return {r.check_name: r for r in df.collect()}


def test_code_tables_pass_with_their_sizes_and_fail_with_defaults(spark):
    raw = raw_discharges(spark, GOLDEN_DISCHARGES)
    drg = curate.build_drg_code(drg_documents(spark, [GOLDEN_DRG_BODY]))
    mdc = curate.build_mdc_code(raw)
    assert all(r.passed for r in quality.validate_drg_code(drg, 3).collect())
    assert all(r.passed for r in quality.validate_mdc_code(mdc, 4).collect())
    assert not _report(quality.validate_drg_code(drg))["row_count"].passed
    assert _report(quality.validate_drg_code(drg))["mdc_code_length"].null_count == 1


def test_discharge_suite_reports_nulls_and_passes(spark):
    fact = curate.build_discharge(raw_discharges(spark, GOLDEN_DISCHARGES))
    rep = _report(quality.validate_discharge(fact))
    assert all(r.passed for r in rep.values())
    assert rep["total_charges_range"].null_count == 1
    assert rep["apr_drg_code_length"].null_count == 1
    assert rep["total_costs_range"].observed_max == 9000.0


@pytest.mark.parametrize(
    "values,passed",
    [([0.0, 15_000_000.0], True), ([-0.01], False), ([15_000_000.01], False), ([float("nan"), 1.0], False), ([], False), ([None], False)],
)
def test_range_bounds(spark, values, passed):
    df = spark.createDataFrame([(v,) for v in values], "total_charges double")
    rep = _report(quality.run_suite(df, "t", [quality.value_range_check("total_charges", 0.0, 15_000_000.0)]))
    assert rep["total_charges_range"].passed is passed


@pytest.mark.parametrize(
    "values,passed", [(["007", None], True), (["007", "1234"], False), ([None, None], False), ([], False)]
)
def test_exact_length(spark, values, passed):
    df = spark.createDataFrame([(v,) for v in values], "code string")
    rep = _report(quality.run_suite(df, "t", [quality.exact_length_check("code", 3)]))
    assert rep["code_length"].passed is passed


def test_enforce_raises_with_the_report(spark):
    fact = curate.build_discharge(raw_discharges(spark, GOLDEN_DISCHARGES))
    with pytest.raises(quality.ChecksFailed) as err:
        quality.enforce(quality.validate_discharge(fact, max_amount=100.0))
    assert len(err.value.rows) == 4
    assert {r.check_name for r in err.value.rows if not r.passed} == {"total_charges_range", "total_costs_range"}


def test_quarantine_reasons(spark):
    raw = raw_discharges(
        spark,
        [
            dict(length_of_stay="120 +", total_charges="$5", apr_drg_code="1234", apr_mdc_code="01"),
            dict(length_of_stay="3", total_charges="-1", total_costs="20000000", apr_drg_code="7"),
            dict(length_of_stay=None, total_charges=None, apr_drg_code=None),
        ],
    )
    got = {r.line_number: r.reasons for r in quality.quarantined_lines(raw).collect()}
    assert got == {
        2: ["bad_drg_code", "bad_length_of_stay", "bad_total_charges"],
        3: ["charges_out_of_range", "costs_out_of_range"],
    }


def test_referential_integrity_counts(spark):
    raw = raw_discharges(spark, GOLDEN_DISCHARGES)
    from raw_rows import GOLDEN_FACILITIES, raw_facilities

    fact = curate.build_discharge(raw)
    fac = curate.build_medical_facility(raw_facilities(spark, GOLDEN_FACILITIES))
    drg = curate.build_drg_code(drg_documents(spark, [GOLDEN_DRG_BODY]))
    rep = {r.relation: tuple(r)[1:] for r in quality.referential_integrity(fact, fac, drg, curate.build_mdc_code(raw)).collect()}
    assert rep["facility"] == (9, 1, 1, 1)
    assert rep["drg"] == (9, 1, 0, 0)
    assert rep["mdc"] == (9, 0, 0, 0)
