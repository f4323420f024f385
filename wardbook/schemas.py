"""Declared schemas of the raw inputs and the curated warehouse tables.

Raw inputs are landed text: every value column is a string and only the
landing metadata (``line_number``, ``received_at``) is typed. Curated tables
carry the documented types, with every field nullable.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_DISCHARGE_TEXT_COLUMNS = (
    "facility_id",
    "facility_name",
    "age_group",
    "zip_code_3_digits",
    "gender",
    "race",
    "ethnicity",
    "length_of_stay",
    "type_of_admission",
    "patient_disposition",
    "discharge_year",
    "ccs_diagnosis_description",
    "apr_drg_code",
    "apr_drg_description",
    "apr_mdc_code",
    "apr_mdc_description",
    "apr_severity_of_illness_code",
    "apr_severity_of_illness_description",
    "apr_risk_of_mortality",
    "payment_typology_1",
    "emergency_department_indicator",
    "total_charges",
    "total_costs",
    "source_file",
)

RAW_DISCHARGE = T.StructType(
    _text(*RAW_DISCHARGE_TEXT_COLUMNS)
    + [
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

RAW_FACILITY = T.StructType(
    _text(
        "facility_id",
        "facility_name",
        "short_description",
        "description",
        "facility_open_date",
        "operating_certificate_number",
        "address_1",
        "address_2",
        "city",
        "county",
        "facility_zip_code",
        "facility_latitude",
        "facility_longitude",
        "ownership_type",
        "operator_name",
    )
)

RAW_DRG_DOCUMENT = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

RAW_INFECTION = T.StructType(
    _text(
        "facility_id",
        "facility_name",
        "report_year",
        "indicator_name",
        "region",
        "procedure_count",
        "infections_observed",
        "infections_expected",
    )
)

PATIENT_LINKS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
        T.StructField("patient_key", T.LongType(), True),
        T.StructField("discharge_date", T.DateType(), True),
    ]
)

DISCHARGE = T.StructType(
    [
        T.StructField("facility_id", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("race", T.StringType(), True),
        T.StructField("days_of_stay", T.IntegerType(), True),
        T.StructField("discharge_year", T.IntegerType(), True),
        T.StructField("apr_drg_code", T.StringType(), True),
        T.StructField("apr_mdc_code", T.StringType(), True),
        T.StructField("apr_severity_of_illness_code", T.IntegerType(), True),
        T.StructField("apr_risk_of_mortality", T.StringType(), True),
        T.StructField("total_charges", T.DoubleType(), True),
        T.StructField("total_costs", T.DoubleType(), True),
    ]
)
DISCHARGE_PARTITION = "apr_severity_of_illness_code"

# The curated fact plus the landing key that names one landed line.
LANDED_DISCHARGE = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.IntegerType(), True),
    ]
    + DISCHARGE.fields
)

MEDICAL_FACILITY = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("zip_code", T.StringType(), True),
    ]
)
MEDICAL_FACILITY_PARTITION = "description"

APR_DRG_CODE = T.StructType(_text("code", "description", "mdc_code", "type"))

APR_MDC_CODE = T.StructType(_text("code", "description"))

INFECTION = T.StructType(
    [
        T.StructField("facility_id", T.StringType(), True),
        T.StructField("report_year", T.IntegerType(), True),
        T.StructField("indicator_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("procedure_count", T.LongType(), True),
        T.StructField("infections_observed", T.LongType(), True),
        T.StructField("infections_expected", T.DoubleType(), True),
    ]
)

CHECK_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("check_name", T.StringType(), True),
        T.StructField("observed_min", T.DoubleType(), True),
        T.StructField("observed_max", T.DoubleType(), True),
        T.StructField("null_count", T.LongType(), True),
        T.StructField("passed", T.BooleanType(), True),
    ]
)

# Columns of the column-oriented diagnosis-group document and their output names.
DRG_DOCUMENT_COLUMNS = {
    "DRG": "drg",
    "Short Description": "short_description",
    "Long Description": "long_description",
    "MDC": "mdc",
    "Type": "type",
}


def snake_case(header: str) -> str:
    """'APR DRG Code' -> 'apr_drg_code': how CSV headers map to raw column names."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")
