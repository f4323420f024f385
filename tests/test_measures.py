"""Measures and rankings on made-up rows: ties, NULL groups, shares and rollups."""

from __future__ import annotations

import pytest

from raw_rows import raw_discharges, raw_facilities
from wardbook.operators import curate, measures


def test_payer_shares_sum_to_one(spark):
    lines = raw_discharges(
        spark,
        [dict(facility_id="1", payment_typology_1=p) for p in ["Medicare", "Medicare", None, "Self-Pay"]]
        + [dict(facility_id=None, payment_typology_1="Medicaid")],
    )
    rows = measures.payer_mix_by_facility(lines).collect()
    assert sum(r.share for r in rows if r.facility_id == "1") == pytest.approx(1.0)
    assert {(r.facility_id, r.payment_typology_1): r.discharge_count for r in rows} == {
        ("1", "Medicare"): 2, ("1", None): 1, ("1", "Self-Pay"): 1, (None, "Medicaid"): 1,
    }


def test_demographic_levels_tell_rolled_up_from_real_nulls(spark):
    lines = raw_discharges(
        spark,
        [dict(age_group="0 to 17", gender="F", total_charges="1"), dict(age_group="0 to 17", gender=None, total_charges="2"),
         dict(age_group=None, gender="M", total_charges=None)],
    )
    got = {(r.level, r.age_group, r.gender): (r.discharge_count, r.total_charges) for r in
           measures.demographic_charge_summary(curate.build_discharge(lines)).collect()}
    assert got == {
        ("age_gender", "0 to 17", "F"): (1, 1.0),
        ("age_gender", "0 to 17", None): (1, 2.0),
        ("age_gender", None, "M"): (1, None),
        ("age", "0 to 17", None): (2, 3.0),
        ("age", None, None): (1, None),
        ("all", None, None): (3, 3.0),
    }


def test_crosstab_counts_other_risk_labels(spark):
    lines = raw_discharges(
        spark,
        [dict(apr_severity_of_illness_code="1", apr_risk_of_mortality=r) for r in ["Minor", "minor", "Extreme", None, "Major "]],
    )
    row = measures.severity_mortality_crosstab(curate.build_discharge(lines)).first()
    assert (row.minor, row.moderate, row.major, row.extreme, row.other_risk) == (1, 0, 0, 1, 3)
