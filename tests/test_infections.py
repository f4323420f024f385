"""Infection reports on made-up rows: text-coded counts, repeats and year gaps."""

from __future__ import annotations

from wardbook import schemas
from wardbook.operators import curate, measures


def _reports(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in schemas.RAW_INFECTION.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.RAW_INFECTION.fields))
    return curate.build_infection(spark.createDataFrame(full, schemas.RAW_INFECTION))


def test_typed_counts(spark):
    got = _reports(
        spark,
        [dict(facility_id="1", report_year=" 2009 ", procedure_count="N/A", infections_observed="Suppressed", infections_expected="1.50"),
         dict(facility_id="1", report_year="2009.0", procedure_count="120", infections_observed="3", infections_expected="x")],
    ).collect()
    assert [(r.report_year, r.procedure_count, r.infections_observed, r.infections_expected) for r in got] == [
        (2009, None, None, 1.5),
        (None, 120, 3, None),
    ]


def test_summary_and_year_over_year(spark):
    rows = [
        dict(facility_id="1", report_year="2008", indicator_name="CLABSI", infections_observed="4", infections_expected="2.00"),
        dict(facility_id="1", report_year="2008", indicator_name="CLABSI", infections_observed="4", infections_expected="2.00"),
        dict(facility_id="1", report_year="2009", indicator_name="CLABSI", infections_observed="1", infections_expected=None),
        dict(facility_id="1", report_year="2011", indicator_name="CLABSI", infections_observed="5", infections_expected="0"),
    ]
    infection = _reports(spark, rows)
    summary = {r.report_year: (r.reports, r.observed, r.expected, r.observed_to_expected) for r in
               measures.facility_infection_summary(infection).collect()}
    assert summary == {2008: (2, 8, 4.0, 2.0), 2009: (1, None, None, None), 2011: (1, 5, 0.0, None)}
    yoy = {r.report_year: (r.observed, r.previous_observed, r.change) for r in
           measures.year_over_year_infections(infection).collect()}
    assert yoy == {2008: (8, None, None), 2009: (1, 8, -7), 2011: (5, None, None)}
