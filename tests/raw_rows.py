"""Builders of small landed tables, and made-up rows for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from wardbook import schemas

RECEIVED = dt.datetime(2010, 2, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def raw_discharges(spark: SparkSession, rows: list[dict]):
    """Raw discharge lines from dicts; unnamed text columns are NULL.

    Lines get source_file 'discharges_20100115_000001.csv', increasing line
    numbers from 2 and one landing time unless the dict names them.
    """
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in schemas.RAW_DISCHARGE_TEXT_COLUMNS}
        full["source_file"] = "discharges_20100115_000001.csv"
        full["line_number"] = i + 2
        full["received_at"] = RECEIVED
        full.update(r)
        out.append(tuple(full[f.name] for f in schemas.RAW_DISCHARGE.fields))
    return spark.createDataFrame(out, schemas.RAW_DISCHARGE)


def raw_facilities(spark: SparkSession, rows: list[dict]):
    out = []
    for r in rows:
        full = {f.name: None for f in schemas.RAW_FACILITY.fields}
        full.update(r)
        out.append(tuple(full[f.name] for f in schemas.RAW_FACILITY.fields))
    return spark.createDataFrame(out, schemas.RAW_FACILITY)


# Made-up rows for the tests, shaped like a landed discharge extract: malformed
# numbers, a zero category, a NULL severity, an orphan facility, NULL keys, a
# group that spans two categories and a tie at facility 2.
GOLDEN_DISCHARGES = [
    dict(facility_id="1", age_group="18 to 29", gender="M", race="White", length_of_stay="8", discharge_year="2010",
         apr_drg_code="7", apr_mdc_code="1", apr_mdc_description="Nervous", apr_severity_of_illness_code="2",
         apr_risk_of_mortality="Minor", total_charges="100.00", total_costs="60.00"),
    dict(facility_id="1", age_group="18 to 29", gender="F", race="Other", length_of_stay="3", discharge_year="2010",
         apr_drg_code="007", apr_mdc_code="01", apr_mdc_description="Nervous", apr_severity_of_illness_code="1",
         apr_risk_of_mortality="Minor", total_charges="200.00", total_costs="90.00"),
    dict(facility_id="1", age_group="50 to 69", gender="F", race="White", length_of_stay="120 +", discharge_year="2010",
         apr_drg_code="38", apr_mdc_code="2", apr_mdc_description="Eye", apr_severity_of_illness_code="4",
         apr_risk_of_mortality="Major", total_charges="1000.00", total_costs="500.00"),
    dict(facility_id="2", age_group="30 to 49", gender="M", race="Other", length_of_stay="2.9", discharge_year="2010",
         apr_drg_code="38", apr_mdc_code="2", apr_mdc_description="Eye", apr_severity_of_illness_code="2",
         apr_risk_of_mortality="Minor", total_charges="300.00", total_costs="150.00"),
    dict(facility_id="2", age_group="30 to 49", gender="F", race="White", length_of_stay="1", discharge_year="2010",
         apr_drg_code="776", apr_mdc_code="20", apr_mdc_description="Substance", apr_severity_of_illness_code="2",
         apr_risk_of_mortality="Minor", total_charges="50.00", total_costs="25.00"),
    dict(facility_id="3", age_group="18 to 29", gender="M", race="White", length_of_stay="4", discharge_year="2010",
         apr_drg_code="776", apr_mdc_code="20", apr_mdc_description="Substance", apr_severity_of_illness_code="",
         apr_risk_of_mortality="Minor", total_charges="$75.00", total_costs="40.00"),
    dict(facility_id="4", age_group="50 to 69", gender="F", race="Other", length_of_stay="5", discharge_year="2010",
         apr_drg_code="7", apr_mdc_code="0", apr_mdc_description="Ungrouped", apr_severity_of_illness_code="3",
         apr_risk_of_mortality="Major", total_charges="400.00", total_costs="10.00"),
    dict(facility_id="99", age_group="18 to 29", gender="M", race="White", length_of_stay="2", discharge_year="2010",
         apr_drg_code="38", apr_mdc_code="2", apr_mdc_description="Eye", apr_severity_of_illness_code="1",
         apr_risk_of_mortality="Minor", total_charges="20.00", total_costs="9000.00"),
    dict(facility_id=None, age_group="30 to 49", gender="F", race="Other", length_of_stay="1", discharge_year="2010",
         apr_drg_code=None, apr_mdc_code="1", apr_mdc_description="Nervous", apr_severity_of_illness_code="1",
         apr_risk_of_mortality="Minor", total_charges="5.00", total_costs="5.00"),
]

# Made-up facility register rows: a quoted comma, a slash and a NULL in the
# partition key, a ZIP with leading zeros and a facility with no discharges.
GOLDEN_FACILITIES = [
    dict(facility_id="1", facility_name="Alpha Hospital", description="Hospital", facility_latitude="40.5",
         facility_longitude="-73.5", facility_zip_code="10001"),
    dict(facility_id="2", facility_name="Beta, North", description="Hospital", facility_latitude="41.0",
         facility_longitude="-74.0", facility_zip_code="10001"),
    dict(facility_id="3", facility_name="Gamma Clinic", description="Clinic / Extension", facility_latitude=None,
         facility_longitude=None, facility_zip_code="00501"),
    dict(facility_id="4", facility_name="Delta Hospital", description="Hospital", facility_latitude="42.0",
         facility_longitude="-75.0", facility_zip_code="12000"),
    dict(facility_id="5", facility_name="Empty Center", description=None, facility_latitude="43.0",
         facility_longitude="-76.0", facility_zip_code="13000"),
]

# A made-up column-oriented catalog: indexes whose text order differs from
# their numeric order, float codes and a NULL category.
GOLDEN_DRG_BODY = (
    '{"DRG":{"0":7,"10":776,"2":38},"Long Description":{"0":"Graft","10":"Detox","2":"Lens"},'
    '"MDC":{"0":null,"10":20.0,"2":2.0},"Type":{"0":"P","10":"M","2":"P"}}'
)


def drg_documents(spark: SparkSession, bodies: list[str], names: list[str] | None = None):
    names = names or [f"drg_{i}.json" for i in range(len(bodies))]
    return spark.createDataFrame(
        [(n, RECEIVED, b) for n, b in zip(names, bodies)], schemas.RAW_DRG_DOCUMENT
    )
