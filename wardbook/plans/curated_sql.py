"""The curated tables restated in plain SQL, for cross-checking with DuckDB.

These common table expressions define the curated discharge, facility,
catalog, category and infection tables over the landed tables with the same
rules as :mod:`wardbook.operators.curate`. The cross-check queries of the jobs
start from them, so an independent engine can check every job's answer.
"""

from __future__ import annotations


def _lenient_int(x: str, fraction: bool = True, type_name: str = "INTEGER") -> str:
    t = f"trim({x})"
    whole = f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {type_name})"
    if fraction:
        whole += (
            f" WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)')"
            f" THEN try_cast(regexp_replace({t}, '^([+-]?)([0-9]*)\\..*$', '\\10\\2') AS {type_name})"
        )
    return f"(CASE {whole} END)"


def _lenient_double(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN try_cast({t} AS DOUBLE) END)"
    )


def _pad(x: str, width: int) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL WHEN length({x}) >= {width} THEN {x}"
        f" ELSE lpad({x}, {width}, '0') END)"
    )


def _padded_integer(x: str, width: int) -> str:
    n = f"CAST(CAST(trunc({_lenient_double(x)}) AS BIGINT) AS VARCHAR)"
    return f"(CASE WHEN {n} IS NULL THEN NULL ELSE lpad({n}, CAST(greatest(length({n}), {width}) AS INTEGER), '0') END)"


LENIENT_YEAR_SQL = _lenient_int("discharge_year")

CURATED_DISCHARGE_COLUMNS_SQL = f"""
    facility_id, age_group, gender, race,
    {_lenient_int('length_of_stay')} AS days_of_stay,
    {_lenient_int('discharge_year')} AS discharge_year,
    {_pad('apr_drg_code', 3)} AS apr_drg_code,
    {_pad('apr_mdc_code', 2)} AS apr_mdc_code,
    {_lenient_int('apr_severity_of_illness_code')} AS apr_severity_of_illness_code,
    apr_risk_of_mortality,
    {_lenient_double('total_charges')} AS total_charges,
    {_lenient_double('total_costs')} AS total_costs"""

DISCHARGE_CTE_SQL = f"discharge AS (SELECT {CURATED_DISCHARGE_COLUMNS_SQL} FROM discharge_records)"

LANDED_DISCHARGE_CTE_SQL = (
    f"landed AS (SELECT source_file, line_number, {CURATED_DISCHARGE_COLUMNS_SQL} FROM discharge_records)"
)

FACILITY_CTE_SQL = f"""medical_facility AS (
  SELECT facility_id AS id, facility_name AS name, description,
         {_lenient_double('facility_latitude')} AS latitude,
         {_lenient_double('facility_longitude')} AS longitude,
         facility_zip_code AS zip_code
  FROM facility_info)"""

MDC_CTE_SQL = (
    f"apr_mdc_code AS (SELECT DISTINCT {_pad('apr_mdc_code', 2)} AS code,"
    " apr_mdc_description AS description FROM discharge_records)"
)

# One row per (file_name, row key) with the five document columns as text.
DRG_ROWS_CTE_SQL = """doc AS (SELECT file_name, CAST(body AS JSON) AS j FROM drg_documents),
doc_keys AS (
  SELECT DISTINCT file_name, j, k FROM (
    SELECT file_name, j, unnest(coalesce(json_keys(j, '$."DRG"'), [])) AS k FROM doc
    UNION ALL SELECT file_name, j, unnest(coalesce(json_keys(j, '$."Short Description"'), [])) FROM doc
    UNION ALL SELECT file_name, j, unnest(coalesce(json_keys(j, '$."Long Description"'), [])) FROM doc
    UNION ALL SELECT file_name, j, unnest(coalesce(json_keys(j, '$."MDC"'), [])) FROM doc
    UNION ALL SELECT file_name, j, unnest(coalesce(json_keys(j, '$."Type"'), [])) FROM doc)),
drg_rows AS (
  SELECT file_name, try_cast(k AS BIGINT) AS row_index,
         json_extract_string(j, '$."DRG"."' || k || '"') AS drg,
         json_extract_string(j, '$."Short Description"."' || k || '"') AS short_description,
         json_extract_string(j, '$."Long Description"."' || k || '"') AS long_description,
         json_extract_string(j, '$."MDC"."' || k || '"') AS mdc,
         json_extract_string(j, '$."Type"."' || k || '"') AS type
  FROM doc_keys)"""

DRG_CTE_SQL = f"""{DRG_ROWS_CTE_SQL},
apr_drg_code AS (
  SELECT {_padded_integer('drg', 3)} AS code, long_description AS description,
         {_padded_integer('mdc', 2)} AS mdc_code, type
  FROM drg_rows)"""

INFECTION_CTE_SQL = f"""infection AS (
  SELECT facility_id,
         {_lenient_int('report_year', fraction=False)} AS report_year,
         indicator_name, region,
         {_lenient_int('procedure_count', fraction=False, type_name='BIGINT')} AS procedure_count,
         {_lenient_int('infections_observed', fraction=False, type_name='BIGINT')} AS infections_observed,
         {_lenient_double('infections_expected')} AS infections_expected
  FROM infection_reports)"""

lenient_double_sql = _lenient_double
lenient_int_sql = _lenient_int

PAD_MDC_SQL = _pad("apr_mdc_code", 2)
PAD_DRG_SQL = _pad("apr_drg_code", 3)
