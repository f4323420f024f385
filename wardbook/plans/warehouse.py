"""Loading the warehouse: the four curated tables, the checks and incremental loads.

Every writer replaces its target (static overwrite), so a rerun after a stop
leaves exactly the tables of an uninterrupted run: Spark's commit protocol
publishes a job's files only when the job commits, and the overwrite removes
whatever a stopped run left behind. Checks always read the tables back from
storage, never the in-memory plans that wrote them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import schemas
from wardbook.operators import curate, quality
from wardbook.plans.curated_sql import (
    DISCHARGE_CTE_SQL,
    DRG_CTE_SQL,
    DRG_ROWS_CTE_SQL,
    FACILITY_CTE_SQL,
    INFECTION_CTE_SQL,
    MDC_CTE_SQL,
    PAD_DRG_SQL,
    PAD_MDC_SQL,
    lenient_double_sql,
    lenient_int_sql,
)
from wardbook.plans.inputs import Inputs
from wardbook.session import new_run_dir
from wardbook.sources.files import read_table, write_table

DISCHARGE_TABLE = "discharge"
FACILITY_TABLE = "medical_facility"
DRG_TABLE = "apr_drg_code"
MDC_TABLE = "apr_mdc_code"
INFECTION_TABLE = "infection"


@dataclass(frozen=True)
class Expectations:
    """What the check suites expect of the loaded tables."""

    drg_rows: int = 334
    mdc_rows: int = 26
    max_amount: float = quality.MAX_AMOUNT


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


# --- single-table loads ---------------------------------------------------


def write_discharge(raw: DataFrame, out_dir: str, balance_files: bool = False) -> str:
    path = f"{out_dir}/{DISCHARGE_TABLE}"
    write_table(curate.build_discharge(raw), path, partition_by=schemas.DISCHARGE_PARTITION, balance_files=balance_files)
    return path


def write_medical_facility(raw: DataFrame, out_dir: str) -> str:
    path = f"{out_dir}/{FACILITY_TABLE}"
    write_table(curate.build_medical_facility(raw), path, partition_by=schemas.MEDICAL_FACILITY_PARTITION)
    return path


def write_drg_code(documents: DataFrame, out_dir: str) -> str:
    path = f"{out_dir}/{DRG_TABLE}"
    write_table(curate.build_drg_code(documents), path)
    return path


def write_mdc_code(raw: DataFrame, out_dir: str) -> str:
    path = f"{out_dir}/{MDC_TABLE}"
    write_table(curate.build_mdc_code(raw), path)
    return path


def write_infection(raw: DataFrame, out_dir: str) -> str:
    path = f"{out_dir}/{INFECTION_TABLE}"
    write_table(curate.build_infection(raw), path)
    return path


def load_discharge_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store (by severity) and read back the curated discharge fact."""
    path = write_discharge(Inputs(spark, source_dir).raw_discharges(), _out(spark, out_dir, "discharge"))
    return read_table(spark, path, schemas.DISCHARGE)


def load_medical_facility_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store (by description) and read back the facility dimension."""
    path = write_medical_facility(Inputs(spark, source_dir).raw_facilities(), _out(spark, out_dir, "facility"))
    return read_table(spark, path, schemas.MEDICAL_FACILITY)


def load_drg_code_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store and read back the diagnosis-group catalog."""
    path = write_drg_code(Inputs(spark, source_dir).drg_documents(), _out(spark, out_dir, "drg"))
    return read_table(spark, path, schemas.APR_DRG_CODE)


def load_mdc_code_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store and read back the category table."""
    path = write_mdc_code(Inputs(spark, source_dir).raw_discharges(), _out(spark, out_dir, "mdc"))
    return read_table(spark, path, schemas.APR_MDC_CODE)


def load_infection_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store and read back the typed infection reports."""
    path = write_infection(Inputs(spark, source_dir).raw_infections(), _out(spark, out_dir, "infection"))
    return read_table(spark, path, schemas.INFECTION)


def dedupe_medical_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility dimension with exactly one row per non-NULL id."""
    return curate.dedupe_medical_facility(Inputs(spark, source_dir).medical_facility())


def column_json_to_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The diagnosis-group documents as text rows, one per (file, row index)."""
    return curate.drg_document_rows(Inputs(spark, source_dir).drg_documents())


def pad_codes_to_widest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' codes padded to their widest value, per document and column."""
    return curate.pad_codes_to_widest(Inputs(spark, source_dir).drg_documents())


# --- checks on stored tables ----------------------------------------------


def validate_stored(spark: SparkSession, out_dir: str, expectations: Expectations = Expectations()) -> DataFrame:
    """The nine checks of the three suites, each suite reading its stored table once."""
    drg = read_table(spark, f"{out_dir}/{DRG_TABLE}", schemas.APR_DRG_CODE)
    mdc = read_table(spark, f"{out_dir}/{MDC_TABLE}", schemas.APR_MDC_CODE)
    fact = read_table(spark, f"{out_dir}/{DISCHARGE_TABLE}", schemas.DISCHARGE)
    return (
        quality.validate_drg_code(drg, expectations.drg_rows)
        .unionByName(quality.validate_mdc_code(mdc, expectations.mdc_rows))
        .unionByName(quality.validate_discharge(fact, expectations.max_amount))
    )


def _checked(report: DataFrame, strict: bool) -> DataFrame:
    """With ``strict``, evaluate the report and raise ``ChecksFailed`` on any failure."""
    if strict:
        quality.enforce(report)
    return report


def validate_drg_code_table(
    spark: SparkSession, source_dir: str, expected_rows: int = 334, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Store the catalog, then check the stored table."""
    path = write_drg_code(Inputs(spark, source_dir).drg_documents(), _out(spark, out_dir, "drg"))
    report = quality.validate_drg_code(read_table(spark, path, schemas.APR_DRG_CODE), expected_rows)
    return _checked(report, strict)


def validate_mdc_code_table(
    spark: SparkSession, source_dir: str, expected_rows: int = 26, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Store the category table, then check the stored table."""
    path = write_mdc_code(Inputs(spark, source_dir).raw_discharges(), _out(spark, out_dir, "mdc"))
    report = quality.validate_mdc_code(read_table(spark, path, schemas.APR_MDC_CODE), expected_rows)
    return _checked(report, strict)


def validate_discharge_table(
    spark: SparkSession,
    source_dir: str,
    max_amount: float = quality.MAX_AMOUNT,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store the discharge fact, then check it in one pass over the stored table."""
    path = write_discharge(Inputs(spark, source_dir).raw_discharges(), _out(spark, out_dir, "discharge"))
    report = quality.validate_discharge(read_table(spark, path, schemas.DISCHARGE), max_amount)
    return _checked(report, strict)


# --- the full reload ------------------------------------------------------


def daily_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    expectations: Expectations = Expectations(),
    strict: bool = False,
) -> DataFrame:
    """Reload all four tables, then check the stored tables.

    Every table is written before any check runs and every check is
    evaluated. With ``strict`` (what a scheduled run uses) the run ends in
    ``ChecksFailed`` carrying the report when any check fails; written tables
    are not rolled back. Without it the report is returned for inspection.
    Rerunning into the same ``out_dir`` replaces every table.
    """
    return load_warehouse(Inputs(spark, source_dir), _out(spark, out_dir, "warehouse"), expectations, strict)


def load_warehouse(
    inputs, out_dir: str, expectations: Expectations = Expectations(), strict: bool = True
) -> DataFrame:
    """The reload over any inputs (landed tables or delivered CSV and JSON files).

    A failed check ends it in ``ChecksFailed``, unless ``strict`` is off.
    """
    write_discharge(inputs.raw_discharges(), out_dir)
    write_medical_facility(inputs.raw_facilities(), out_dir)
    write_drg_code(inputs.drg_documents(), out_dir)
    write_mdc_code(inputs.raw_discharges(), out_dir)
    report = validate_stored(inputs.spark, out_dir, expectations)
    if strict:
        quality.enforce(report)
    return report


def stored_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four warehouse tables as stored in ``out_dir``."""
    return {
        DISCHARGE_TABLE: read_table(spark, f"{out_dir}/{DISCHARGE_TABLE}", schemas.DISCHARGE),
        FACILITY_TABLE: read_table(spark, f"{out_dir}/{FACILITY_TABLE}", schemas.MEDICAL_FACILITY),
        DRG_TABLE: read_table(spark, f"{out_dir}/{DRG_TABLE}", schemas.APR_DRG_CODE),
        MDC_TABLE: read_table(spark, f"{out_dir}/{MDC_TABLE}", schemas.APR_MDC_CODE),
    }


# --- quarantine -----------------------------------------------------------


def quarantine_malformed_discharges(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_amount: float = quality.MAX_AMOUNT
) -> DataFrame:
    """Split landed lines into clean curated rows and a quarantine with reasons.

    Lines without a reason go to the discharge table (by severity); lines
    with reasons go to a quarantine table with all raw columns and the
    reasons. Returns one row per quarantined (source_file, line_number).
    """
    out = _out(spark, out_dir, "quarantine")
    raw = Inputs(spark, source_dir).raw_discharges()
    flagged = quality.with_reasons(raw, max_amount)
    clean = flagged.where(F.size("reasons") == 0).select(*curate.discharge_columns())
    write_table(clean, f"{out}/{DISCHARGE_TABLE}", partition_by=schemas.DISCHARGE_PARTITION)
    write_table(flagged.where(F.size("reasons") > 0), f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/quarantine")
    return stored.select("source_file", "line_number", "reasons").dropDuplicates(["source_file", "line_number"])


# --- reference SQL (DuckDB dialect) over the landed tables -----------------

LOAD_DISCHARGE_TABLE_SQL = f"WITH {DISCHARGE_CTE_SQL} SELECT * FROM discharge"

LOAD_MEDICAL_FACILITY_TABLE_SQL = f"WITH {FACILITY_CTE_SQL} SELECT * FROM medical_facility"

LOAD_DRG_CODE_TABLE_SQL = f"WITH {DRG_CTE_SQL} SELECT * FROM apr_drg_code"

LOAD_MDC_CODE_TABLE_SQL = f"WITH {MDC_CTE_SQL} SELECT * FROM apr_mdc_code"

LOAD_INFECTION_TABLE_SQL = f"WITH {INFECTION_CTE_SQL} SELECT * FROM infection"

DEDUPE_MEDICAL_FACILITY_SQL = f"""WITH {FACILITY_CTE_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, description NULLS LAST,
        zip_code NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS pick
      FROM medical_facility WHERE id IS NOT NULL)
SELECT id, name, description, latitude, longitude, zip_code FROM r WHERE pick = 1"""

COLUMN_JSON_TO_ROWS_SQL = f"""WITH {DRG_ROWS_CTE_SQL}
SELECT file_name, row_index, drg, short_description, long_description, mdc, type FROM drg_rows"""

_INT_TEXT = "CAST(CAST(trunc({}) AS BIGINT) AS VARCHAR)"

PAD_CODES_TO_WIDEST_SQL = f"""WITH {DRG_ROWS_CTE_SQL},
v AS (SELECT file_name, row_index,
             {_INT_TEXT.format(lenient_double_sql('drg'))} AS d, {_INT_TEXT.format(lenient_double_sql('mdc'))} AS m
      FROM drg_rows),
w AS (SELECT *, max(length(d)) OVER (PARTITION BY file_name) AS dw, max(length(m)) OVER (PARTITION BY file_name) AS mw
      FROM v)
SELECT file_name, row_index, lpad(d, CAST(dw AS INTEGER), '0') AS code, lpad(m, CAST(mw AS INTEGER), '0') AS mdc_code
FROM w"""


def _length_check_sql(table: str, name: str, column: str, width: int, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{name}' AS check_name,
       CAST(min(length({column})) AS DOUBLE) AS observed_min, CAST(max(length({column})) AS DOUBLE) AS observed_max,
       count(*) - count({column}) AS null_count,
       coalesce(min(length({column})) = {width} AND max(length({column})) = {width}, false) AS passed
FROM {source}"""


def _range_check_sql(name: str, column: str, high: float) -> str:
    return f"""SELECT 'discharge' AS table_name, '{name}' AS check_name,
       min({column}) AS observed_min, max({column}) AS observed_max, count(*) - count({column}) AS null_count,
       coalesce(min({column}) >= 0 AND max({column}) <= {high} AND NOT isnan(max({column})), false) AS passed
FROM discharge"""


def _count_check_sql(table: str, expected: int, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'row_count' AS check_name, CAST(count(*) AS DOUBLE) AS observed_min,
       CAST(count(*) AS DOUBLE) AS observed_max, 0::BIGINT AS null_count, count(*) = {expected} AS passed
FROM {source}"""


_DRG_CHECKS_SQL = f"""{_count_check_sql('apr_drg_code', 334, 'apr_drg_code')}
UNION ALL {_length_check_sql('apr_drg_code', 'code_length', 'code', 3, 'apr_drg_code')}
UNION ALL {_length_check_sql('apr_drg_code', 'mdc_code_length', 'mdc_code', 2, 'apr_drg_code')}"""

_MDC_CHECKS_SQL = f"""{_count_check_sql('apr_mdc_code', 26, 'apr_mdc_code')}
UNION ALL {_length_check_sql('apr_mdc_code', 'code_length', 'code', 2, 'apr_mdc_code')}"""

DISCHARGE_CHECKS_SQL = f"""{_range_check_sql('total_charges_range', 'total_charges', 15000000.0)}
UNION ALL {_range_check_sql('total_costs_range', 'total_costs', 15000000.0)}
UNION ALL {_length_check_sql('discharge', 'apr_drg_code_length', 'apr_drg_code', 3, 'discharge')}
UNION ALL {_length_check_sql('discharge', 'apr_mdc_code_length', 'apr_mdc_code', 2, 'discharge')}"""

VALIDATE_DRG_CODE_TABLE_SQL = f"WITH {DRG_CTE_SQL} {_DRG_CHECKS_SQL}"

VALIDATE_MDC_CODE_TABLE_SQL = f"WITH {MDC_CTE_SQL} {_MDC_CHECKS_SQL}"

VALIDATE_DISCHARGE_TABLE_SQL = f"WITH {DISCHARGE_CTE_SQL} {DISCHARGE_CHECKS_SQL}"

DAILY_WAREHOUSE_LOAD_SQL = f"""WITH {DISCHARGE_CTE_SQL}, {DRG_CTE_SQL}, {MDC_CTE_SQL}
{_DRG_CHECKS_SQL}
UNION ALL {_MDC_CHECKS_SQL}
UNION ALL {DISCHARGE_CHECKS_SQL}"""


def _reasons_sql() -> str:
    t = {
        "days": lenient_int_sql("length_of_stay"),
        "sev": lenient_int_sql("apr_severity_of_illness_code"),
        "ch": lenient_double_sql("total_charges"),
        "co": lenient_double_sql("total_costs"),
        "drg": PAD_DRG_SQL,
        "mdc": PAD_MDC_SQL,
    }
    items = [
        f"CASE WHEN length_of_stay IS NOT NULL AND {t['days']} IS NULL THEN 'bad_length_of_stay' END",
        f"CASE WHEN apr_severity_of_illness_code IS NOT NULL AND {t['sev']} IS NULL THEN 'bad_severity' END",
        f"CASE WHEN total_charges IS NOT NULL AND {t['ch']} IS NULL THEN 'bad_total_charges' END",
        f"CASE WHEN total_costs IS NOT NULL AND {t['co']} IS NULL THEN 'bad_total_costs' END",
        f"CASE WHEN {t['ch']} < 0 OR {t['ch']} > 15000000 THEN 'charges_out_of_range' END",
        f"CASE WHEN {t['co']} < 0 OR {t['co']} > 15000000 THEN 'costs_out_of_range' END",
        f"CASE WHEN {t['drg']} IS NOT NULL AND length({t['drg']}) <> 3 THEN 'bad_drg_code' END",
        f"CASE WHEN {t['mdc']} IS NOT NULL AND length({t['mdc']}) <> 2 THEN 'bad_mdc_code' END",
    ]
    return f"list_sort(list_distinct(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)))"


REASONS_SQL = _reasons_sql()

QUARANTINE_MALFORMED_DISCHARGES_SQL = f"""SELECT DISTINCT source_file, line_number, {REASONS_SQL} AS reasons
FROM discharge_records WHERE len({REASONS_SQL}) > 0"""
