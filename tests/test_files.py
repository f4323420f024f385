"""Delivered CSV and JSON files, from files to stored tables and answers, twice."""

from __future__ import annotations

import os

import pytest

from wardbook.operators import quality
from wardbook.plans import warehouse
from wardbook.plans.inputs import LandedFiles
from wardbook.sources.files import read_by_extension, read_csv_text

# Made-up extracts in the delivered layout: header names with spaces, a quoted
# comma, malformed numbers, an orphan facility and a NULL severity.
DISCHARGES_CSV = """Facility ID,Age Group,Gender,Race,Length of Stay,Discharge Year,APR DRG Code,APR MDC Code,APR MDC Description,APR Severity of Illness Code,APR Risk of Mortality,Total Charges,Total Costs
1,18 to 29,M,White,8,2010,7,1,Nervous,2,Minor,100.00,60.00
1,18 to 29,F,Other,3,2010,007,01,Nervous,1,Minor,200.00,90.00
1,50 to 69,F,White,120 +,2010,38,2,Eye,4,Major,1000.00,500.00
2,30 to 49,M,Other,2.9,2010,38,2,Eye,2,Minor,300.00,150.00
2,30 to 49,F,White,1,2010,776,20,Substance,2,Minor,50.00,25.00
3,18 to 29,M,White,4,2010,776,20,Substance,,Minor,$75.00,40.00
4,50 to 69,F,Other,5,2010,7,0,Ungrouped,3,Major,400.00,10.00
99,18 to 29,M,White,2,2010,38,2,Eye,1,Minor,20.00,9000.00
,30 to 49,F,Other,1,2010,,1,Nervous,1,Minor,5.00,5.00
"""

FACILITIES_CSV = "\n".join(
    [
        "Facility ID,Facility Name,Description,Facility Latitude,Facility Longitude,Facility Zip Code,Unused",
        "1,Alpha Hospital,Hospital,40.5,-73.5,10001,x",
        '2,"Beta, North",Hospital,41.0,-74.0,10001,x',
        "3,Gamma Clinic,Clinic / Extension,,,00501,x",
        "4,Delta Hospital,Hospital,42.0,-75.0,12000,x",
        '5,"Empty ""Center""",,43.0,-76.0,13000,x',
    ]
) + "\n"

DRG_JSON = (
    '{"DRG":{"0":7,"10":776,"2":38},"Long Description":{"0":"Graft","10":"Detox","2":"Lens"},'
    '"MDC":{"0":null,"10":20.0,"2":2.0},"Type":{"0":"P","10":"M","2":"P"}}'
)


def _files(tmp_path):
    paths = {}
    for name, text in [("discharges.csv", DISCHARGES_CSV), ("facilities.csv", FACILITIES_CSV), ("drg_codes.json", DRG_JSON)]:
        p = tmp_path / name
        p.write_text(text)
        paths[name] = str(p)
    return paths


def test_csv_headers_quotes_and_extra_columns(spark, tmp_path):
    paths = _files(tmp_path)
    rows = {r.facility_id: r for r in read_csv_text(spark, paths["facilities.csv"]).collect()}
    assert rows["2"].facility_name == "Beta, North"
    assert rows["5"].facility_name == 'Empty "Center"' and rows["5"].description is None
    assert rows["3"].facility_zip_code == "00501" and rows["3"].unused == "x"


def test_a_failed_check_fails_the_load_unless_only_reported(spark, tmp_path, scratch):
    paths = _files(tmp_path)
    inputs = LandedFiles(spark, (paths["discharges.csv"],), (paths["facilities.csv"],), (paths["drg_codes.json"],))
    expect = warehouse.Expectations(drg_rows=4, mdc_rows=4)
    with pytest.raises(quality.ChecksFailed):
        warehouse.load_warehouse(inputs, scratch, expect)
    assert warehouse.load_warehouse(inputs, scratch, expect, strict=False).count() == 9


def test_read_by_extension(spark, tmp_path):
    paths = _files(tmp_path)
    csv = read_by_extension(spark, paths["discharges.csv"])
    assert dict(csv.dtypes)["discharge_year"] == "int"
    docs = read_by_extension(spark, paths["drg_codes.json"])
    assert sorted(r.drg for r in docs.collect()) == [7, 38, 776]


def test_several_extracts_with_other_column_orders(spark, tmp_path):
    # made-up extracts: the second orders its columns differently, adds one and quotes a line break
    first = tmp_path / "a.csv"
    first.write_text("Facility ID,Total Charges,APR DRG Code\n1,10.5,7\n2,$3,38\n")
    second = tmp_path / "b.csv"
    second.write_text('APR DRG Code,Extra,Facility ID,Total Charges,Facility Name\n776,x,3,4e2,"Line\nBreak"\n')
    inputs = LandedFiles(spark, (str(first), str(second)), (), (), multi_line=True)
    rows = {r.facility_id: r for r in inputs.discharge().collect()}
    assert {k: (r.apr_drg_code, r.total_charges) for k, r in rows.items()} == {
        "1": ("007", 10.5),
        "2": ("038", None),
        "3": ("776", 400.0),
    }
    names = {r.facility_id: r.facility_name for r in inputs.raw_discharges().collect()}
    assert names["3"] == "Line\nBreak" and names["1"] is None


def test_inputs_not_delivered_read_as_empty(spark, tmp_path):
    paths = _files(tmp_path)
    inputs = LandedFiles(spark, (paths["discharges.csv"],), (), ())
    assert inputs.raw_facilities().count() == 0 and inputs.infection().count() == 0
    assert inputs.drg_code().count() == 0
    assert inputs.discharge().count() == 9
