"""Builders of the four warehouse tables and the infection table.

Each builder is a lazy ``DataFrame -> DataFrame`` over raw landed columns.
They are single projections (plus one distinct for the category table), so a
load is a scan, one code-generated projection and a write, with no shuffle
unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.parse import (
    integer_value,
    lenient_double,
    lenient_int,
    lenient_long,
    padded_integer,
    zero_pad,
)
from wardbook.schemas import DRG_DOCUMENT_COLUMNS
from wardbook.sources.column_json import column_json_to_rows

DRG_CODE_WIDTH = 3
MDC_CODE_WIDTH = 2


def discharge_columns() -> list:
    """The twelve curated discharge columns as expressions over raw columns."""
    return [
        F.col("facility_id"),
        F.col("age_group"),
        F.col("gender"),
        F.col("race"),
        lenient_int("length_of_stay").alias("days_of_stay"),
        lenient_int("discharge_year").alias("discharge_year"),
        zero_pad("apr_drg_code", DRG_CODE_WIDTH).alias("apr_drg_code"),
        zero_pad("apr_mdc_code", MDC_CODE_WIDTH).alias("apr_mdc_code"),
        lenient_int("apr_severity_of_illness_code").alias("apr_severity_of_illness_code"),
        F.col("apr_risk_of_mortality"),
        lenient_double("total_charges").alias("total_charges"),
        lenient_double("total_costs").alias("total_costs"),
    ]


def build_discharge(raw: DataFrame) -> DataFrame:
    """Curated discharge fact: one row per raw row, none dropped.

    Lengths of stay, years and severities are lenient integers, amounts are
    lenient doubles and the two codes are zero-padded to widths 3 and 2.
    Identifiers and labels keep their raw text.
    """
    return raw.select(*discharge_columns())


def one_per_line(landed: DataFrame, parts: int | None = None) -> DataFrame:
    """One row for each landed line, whose copies are equal.

    Copies meet in one task before any sorting, so tasks do not sort what they read as well.
    ``parts`` fixes the number of these tasks, which Spark chooses otherwise.
    """
    line = ["source_file", "line_number"]
    return landed.repartition(*([parts] if parts else []), *line).dropDuplicates(line)


def build_landed_discharge(raw: DataFrame) -> DataFrame:
    """Curated discharge columns plus the (source_file, line_number) landing key."""
    return raw.select(F.col("source_file"), F.col("line_number"), *discharge_columns())


def build_medical_facility(raw: DataFrame) -> DataFrame:
    """Facility dimension: six renamed columns, one row per raw row.

    Coordinates become lenient doubles; identifiers, names and ZIP codes keep
    their raw text (leading zeros and ZIP+4 forms included).
    """
    return raw.select(
        F.col("facility_id").alias("id"),
        F.col("facility_name").alias("name"),
        F.col("description"),
        lenient_double("facility_latitude").alias("latitude"),
        lenient_double("facility_longitude").alias("longitude"),
        F.col("facility_zip_code").alias("zip_code"),
    )


def drg_document_rows(documents: DataFrame) -> DataFrame:
    """The diagnosis-group document as text rows (file_name, row_index, drg, ...)."""
    return column_json_to_rows(documents, DRG_DOCUMENT_COLUMNS)


def build_drg_code(documents: DataFrame) -> DataFrame:
    """Diagnosis-group catalog: one row per row index of each document.

    Codes are reduced to integers (38, 38.0 and '038' give 38) and padded to
    widths 3 and 2; a zero category becomes '00'. Other columns of the document,
    and row indexes that only they have, are ignored.
    """
    read = {name: column for name, column in DRG_DOCUMENT_COLUMNS.items() if column != "short_description"}
    rows = column_json_to_rows(documents, read)
    return rows.select(
        padded_integer("drg", DRG_CODE_WIDTH).alias("code"),
        F.col("long_description").alias("description"),
        padded_integer("mdc", MDC_CODE_WIDTH).alias("mdc_code"),
        F.col("type"),
    )


def pad_codes_to_widest(documents: DataFrame) -> DataFrame:
    """Pad each document's DRG and MDC codes to the width of its widest code.

    The width is taken per document and per column, over the non-NULL integer
    values. One window per document key; documents are independent.
    """
    rows = drg_document_rows(documents)
    doc = Window.partitionBy("file_name")
    drg_int = F.col("drg_int").cast("string")
    mdc_int = F.col("mdc_int").cast("string")
    return (
        rows.select(
            "file_name",
            "row_index",
            integer_value("drg").alias("drg_int"),
            integer_value("mdc").alias("mdc_int"),
        )
        .select(
            "file_name",
            "row_index",
            F.lpad(drg_int, F.max(F.length(drg_int)).over(doc), "0").alias("code"),
            F.lpad(mdc_int, F.max(F.length(mdc_int)).over(doc), "0").alias("mdc_code"),
        )
    )


def mdc_pairs(raw: DataFrame) -> DataFrame:
    """(code, description) of every raw row, code padded to width 2."""
    return raw.select(
        zero_pad("apr_mdc_code", MDC_CODE_WIDTH).alias("code"),
        F.col("apr_mdc_description").alias("description"),
    )


def build_mdc_code(raw: DataFrame) -> DataFrame:
    """Category dimension: the distinct (padded code, description) pairs.

    NULL pairs are kept and descriptions compare as exact text, so a code with
    two spellings gives two rows. Distinct aggregates partially in every task,
    so the shuffle carries at most one row per pair per task.
    """
    return mdc_pairs(raw).distinct()


def build_infection(raw: DataFrame) -> DataFrame:
    """Typed infection reports: one row per raw row.

    Years and counts accept only (optionally signed) digits, so 'N/A' and
    'Suppressed' give NULL; the expected count is a lenient double.
    """
    return raw.select(
        F.col("facility_id"),
        lenient_int("report_year", drop_fraction=False).alias("report_year"),
        F.col("indicator_name"),
        F.col("region"),
        lenient_long("procedure_count").alias("procedure_count"),
        lenient_long("infections_observed").alias("infections_observed"),
        lenient_double("infections_expected").alias("infections_expected"),
    )


def dedupe_medical_facility(facility: DataFrame) -> DataFrame:
    """One facility row per non-NULL id, so joins no longer multiply facts.

    Keeps the row that sorts first by name, description, zip_code, latitude
    and longitude (ascending, NULLs last). ``min`` over a struct of those
    columns picks the same row as a sort would, with a partial aggregate in
    every task instead of a full window sort.
    """
    order = ["name", "description", "zip_code", "latitude", "longitude"]
    # NULLs sort last: prefix each field with an is-NULL flag
    key = F.struct(
        *[x for c in order for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))]
    )
    best = facility.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(key).alias("best"))
    return best.select("id", *[F.col(f"best.{c}").alias(c) for c in order]).select(
        "id", "name", "description", "latitude", "longitude", "zip_code"
    )
