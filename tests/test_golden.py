"""Builders and analyses on the small golden tables, with hand-checked answers."""

from __future__ import annotations

import pytest

from raw_rows import GOLDEN_DISCHARGES, GOLDEN_DRG_BODY, GOLDEN_FACILITIES, drg_documents, raw_discharges, raw_facilities
from wardbook.operators import curate


@pytest.fixture(scope="module")
def golden(spark):
    raw = raw_discharges(spark, GOLDEN_DISCHARGES)
    fac_raw = raw_facilities(spark, GOLDEN_FACILITIES)
    docs = drg_documents(spark, [GOLDEN_DRG_BODY])
    return {
        "raw": raw,
        "discharge": curate.build_discharge(raw),
        "facility": curate.build_medical_facility(fac_raw),
        "drg": curate.build_drg_code(docs),
        "mdc": curate.build_mdc_code(raw),
    }


def test_discharge_keeps_every_row_and_parses_leniently(golden):
    rows = golden["discharge"].collect()
    assert len(rows) == 9
    assert [r.days_of_stay for r in rows] == [8, 3, None, 2, 1, 4, 5, 2, 1]
    assert rows[5].total_charges is None and rows[5].apr_severity_of_illness_code is None
    assert [r.apr_drg_code for r in rows[:3]] == ["007", "007", "038"]
    assert rows[6].apr_mdc_code == "00"


def test_facility_keeps_zip_text(golden):
    rows = {r.id: r for r in golden["facility"].collect()}
    assert len(rows) == 5
    assert rows["3"].zip_code == "00501" and rows["3"].latitude is None
    assert rows["1"].latitude == 40.5


def test_drg_catalog_matches_by_index(golden):
    got = sorted(tuple(r) for r in golden["drg"].collect())
    assert got == [("007", "Graft", None, "P"), ("038", "Lens", "02", "P"), ("776", "Detox", "20", "M")]


def test_mdc_pairs_are_padded_then_distinct(golden):
    got = sorted(tuple(r) for r in golden["mdc"].collect())
    assert got == [("00", "Ungrouped"), ("01", "Nervous"), ("02", "Eye"), ("20", "Substance")]


def test_catalog_ignores_rows_of_other_columns(spark):
    body = '{"DRG":{"0":7},"Long Description":{"0":"Graft"},"MDC":{"0":1},"Type":{"0":"P"},"Short Description":{"0":"G","9":"X"}}'
    assert curate.build_drg_code(drg_documents(spark, [body])).count() == 1
