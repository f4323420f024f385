"""Report jobs over the landed tables: measures, integrity, profiling, arrivals.

Each job reads a folder of landed tables and returns a DataFrame; the
``*_SQL`` constants restate the answer in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import arrivals, curate, measures, profiling, quality
from wardbook.plans.curated_sql import (
    CURATED_DISCHARGE_COLUMNS_SQL,
    DISCHARGE_CTE_SQL,
    DRG_CTE_SQL,
    DRG_ROWS_CTE_SQL,
    FACILITY_CTE_SQL,
    INFECTION_CTE_SQL,
    LANDED_DISCHARGE_CTE_SQL,
    LENIENT_YEAR_SQL,
    MDC_CTE_SQL,
    PAD_MDC_SQL,
    lenient_double_sql,
)
from wardbook.schemas import RAW_DISCHARGE
from wardbook.plans.inputs import Inputs
from wardbook.sources.column_json import logical_row_counts

# --- measures over the fact -----------------------------------------------


def charges_by_severity_and_mdc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges, charges and costs per category and severity."""
    return measures.charges_by_severity_and_mdc(Inputs(spark, source_dir).discharge())


CHARGES_BY_SEVERITY_AND_MDC_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT apr_mdc_code, apr_severity_of_illness_code, count(*) AS discharge_count,
       sum(total_charges) AS total_charges, sum(total_costs) AS total_costs
FROM discharge GROUP BY ALL"""


def average_charge_by_drg_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean charge and stay per group and severity."""
    return measures.average_charge_by_drg_severity(Inputs(spark, source_dir).discharge())


AVERAGE_CHARGE_BY_DRG_SEVERITY_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT apr_drg_code, apr_severity_of_illness_code, count(*) AS discharge_count,
       avg(total_charges) AS mean_charges, avg(days_of_stay) AS mean_days_of_stay
FROM discharge GROUP BY ALL"""


def cost_to_charge_ratio_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total costs over total charges per facility."""
    return measures.cost_to_charge_ratio_by_facility(Inputs(spark, source_dir).discharge())


COST_TO_CHARGE_RATIO_BY_FACILITY_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT facility_id, count(*) AS rows_used, sum(total_charges) AS total_charges, sum(total_costs) AS total_costs,
       CASE WHEN sum(total_charges) <> 0 THEN sum(total_costs) / sum(total_charges) END AS cost_to_charge_ratio
FROM discharge WHERE total_charges IS NOT NULL AND total_costs IS NOT NULL GROUP BY ALL"""


def length_of_stay_percentiles_by_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile stay per group."""
    return measures.length_of_stay_percentiles_by_drg(Inputs(spark, source_dir).discharge())


LENGTH_OF_STAY_PERCENTILES_BY_DRG_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT apr_drg_code, count(*) AS stays,
       quantile_cont(days_of_stay, 0.5) AS median_days, quantile_cont(days_of_stay, 0.9) AS p90_days,
       max(days_of_stay) AS max_days
FROM discharge WHERE days_of_stay IS NOT NULL GROUP BY ALL"""


def demographic_charge_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges and charges by age group and gender with subtotals."""
    return measures.demographic_charge_summary(Inputs(spark, source_dir).discharge())


DEMOGRAPHIC_CHARGE_SUMMARY_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT CASE grouping(age_group, gender) WHEN 0 THEN 'age_gender' WHEN 1 THEN 'age' ELSE 'all' END AS level,
       age_group, gender, count(*) AS discharge_count, sum(total_charges) AS total_charges
FROM discharge GROUP BY ROLLUP (age_group, gender)"""


def severity_mortality_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharges by severity against mortality risk."""
    return measures.severity_mortality_crosstab(Inputs(spark, source_dir).discharge())


SEVERITY_MORTALITY_CROSSTAB_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT apr_severity_of_illness_code,
       count(*) FILTER (WHERE apr_risk_of_mortality = 'Minor') AS minor,
       count(*) FILTER (WHERE apr_risk_of_mortality = 'Moderate') AS moderate,
       count(*) FILTER (WHERE apr_risk_of_mortality = 'Major') AS major,
       count(*) FILTER (WHERE apr_risk_of_mortality = 'Extreme') AS extreme,
       count(*) FILTER (WHERE apr_risk_of_mortality IS NULL
                        OR apr_risk_of_mortality NOT IN ('Minor', 'Moderate', 'Major', 'Extreme')) AS other_risk
FROM discharge GROUP BY ALL"""


def payer_mix_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each facility's discharges by primary payer."""
    return measures.payer_mix_by_facility(Inputs(spark, source_dir).raw_discharges())


PAYER_MIX_BY_FACILITY_SQL = """SELECT facility_id, payment_typology_1, count(*) AS discharge_count,
       count(*) / sum(count(*)) OVER (PARTITION BY facility_id) AS share
FROM discharge_records GROUP BY facility_id, payment_typology_1"""


def emergency_share_by_zip3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of discharges through the emergency department per patient ZIP area."""
    return measures.emergency_share_by_zip3(Inputs(spark, source_dir).raw_discharges())


EMERGENCY_SHARE_BY_ZIP3_SQL = """SELECT zip_code_3_digits, count(*) AS discharges,
       count(*) FILTER (WHERE emergency_department_indicator = 'Y') AS emergency,
       count(*) FILTER (WHERE emergency_department_indicator = 'Y') / count(*) AS emergency_share
FROM discharge_records GROUP BY ALL"""


def charge_per_day_by_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges per day of stay per group."""
    return measures.charge_per_day_by_drg(Inputs(spark, source_dir).discharge())


CHARGE_PER_DAY_BY_DRG_SQL = f"""WITH {DISCHARGE_CTE_SQL}
SELECT apr_drg_code, count(*) AS rows, sum(total_charges) AS total_charges,
       CAST(sum(days_of_stay) AS BIGINT) AS total_days, sum(total_charges) / sum(days_of_stay) AS charge_per_day
FROM discharge WHERE total_charges IS NOT NULL AND days_of_stay > 0 GROUP BY ALL"""


def cumulative_charges_by_received_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges landed per day and the running total."""
    raw = Inputs(spark, source_dir).raw_discharges()
    landed = raw.select("received_at", *curate.discharge_columns())
    return measures.cumulative_charges_by_received_day(landed)


CUMULATIVE_CHARGES_BY_RECEIVED_DAY_SQL = f"""WITH landed AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, {CURATED_DISCHARGE_COLUMNS_SQL}
  FROM discharge_records),
d AS (SELECT received_date, count(*) AS day_rows, coalesce(sum(total_charges), 0.0) AS day_charges
      FROM landed GROUP BY ALL)
SELECT received_date, day_rows, day_charges,
       sum(day_charges) OVER (ORDER BY received_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_charges
FROM d"""


def category_description_consensus(spark: SparkSession, source_dir: str) -> DataFrame:
    """One description per category code, chosen by majority."""
    return measures.category_description_consensus(Inputs(spark, source_dir).raw_discharges())


CATEGORY_DESCRIPTION_CONSENSUS_SQL = f"""WITH p AS (
  SELECT {PAD_MDC_SQL} AS code, apr_mdc_description AS description, count(*) AS rows
  FROM discharge_records WHERE {PAD_MDC_SQL} IS NOT NULL AND apr_mdc_description IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY rows DESC, description) AS pick,
             count(*) OVER (PARTITION BY code) AS variants FROM p)
SELECT code, description, rows, variants FROM r WHERE pick = 1"""


def mdc_description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category codes that carry several descriptions in the discharge lines."""
    return measures.mdc_description_conflicts(Inputs(spark, source_dir).raw_discharges())


MDC_DESCRIPTION_CONFLICTS_SQL = f"""WITH c AS (
  SELECT {PAD_MDC_SQL} AS code, apr_mdc_description AS description FROM discharge_records)
SELECT code, count(DISTINCT description) AS description_count,
       list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)) AS descriptions,
       count(*) AS row_count
FROM c WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT description) >= 2"""


# --- infections -----------------------------------------------------------


def facility_infection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed against expected infections per facility and year."""
    return measures.facility_infection_summary(Inputs(spark, source_dir).infection())


FACILITY_INFECTION_SUMMARY_SQL = f"""WITH {INFECTION_CTE_SQL}
SELECT facility_id, report_year, count(*) AS reports,
       CAST(sum(infections_observed) FILTER (WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL) AS BIGINT) AS observed,
       sum(infections_expected) FILTER (WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL) AS expected,
       CASE WHEN sum(infections_expected) FILTER (WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL) <> 0
            THEN sum(infections_observed) FILTER (WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL)
                 / sum(infections_expected) FILTER (WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL) END
         AS observed_to_expected
FROM infection GROUP BY ALL"""


def year_over_year_infections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in observed infections per facility and indicator from year to year."""
    return measures.year_over_year_infections(Inputs(spark, source_dir).infection())


YEAR_OVER_YEAR_INFECTIONS_SQL = f"""WITH {INFECTION_CTE_SQL},
o AS (SELECT facility_id, indicator_name, report_year, CAST(sum(infections_observed) AS BIGINT) AS observed
      FROM infection WHERE facility_id IS NOT NULL AND indicator_name IS NOT NULL AND report_year IS NOT NULL
      GROUP BY ALL)
SELECT o.facility_id, o.indicator_name, o.report_year, o.observed, p.observed AS previous_observed,
       o.observed - p.observed AS change
FROM o LEFT JOIN o p ON o.facility_id = p.facility_id AND o.indicator_name = p.indicator_name
                     AND o.report_year - 1 = p.report_year"""


# --- integrity ------------------------------------------------------------


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows whose facility, group or category key is NULL or has no dimension row."""
    i = Inputs(spark, source_dir)
    return quality.referential_integrity(i.discharge(), i.medical_facility(), i.drg_code(), i.mdc_code())


def _integrity_sql(name: str, key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{name}' AS relation, count(*) AS fact_rows,
       count(*) FILTER (WHERE d.{key} IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE d.{key} IS NOT NULL AND d.{key} NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT d.{key}) FILTER (WHERE d.{key} IS NOT NULL AND d.{key} NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL)) AS orphan_keys
FROM discharge d"""


REFERENTIAL_INTEGRITY_REPORT_SQL = f"""WITH {DISCHARGE_CTE_SQL}, {FACILITY_CTE_SQL}, {DRG_CTE_SQL}, {MDC_CTE_SQL}
{_integrity_sql('facility', 'facility_id', 'medical_facility', 'id')}
UNION ALL {_integrity_sql('drg', 'apr_drg_code', 'apr_drg_code', 'code')}
UNION ALL {_integrity_sql('mdc', 'apr_mdc_code', 'apr_mdc_code', 'code')}"""


def drg_mdc_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count discharges whose category differs from the catalog's category for their group."""
    i = Inputs(spark, source_dir)
    return quality.drg_mdc_mismatch(i.discharge(), i.drg_code())


DRG_MDC_MISMATCH_SQL = f"""WITH {DISCHARGE_CTE_SQL}, {DRG_CTE_SQL}
SELECT d.apr_drg_code, g.mdc_code AS catalog_mdc_code, d.apr_mdc_code AS discharge_mdc_code, count(*) AS rows
FROM discharge d JOIN apr_drg_code g ON d.apr_drg_code = g.code
WHERE g.mdc_code IS DISTINCT FROM d.apr_mdc_code GROUP BY ALL"""


def drg_catalog_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group codes used but missing from the catalog, and catalog codes never used."""
    i = Inputs(spark, source_dir)
    return quality.drg_catalog_coverage(i.discharge(), i.drg_code())


DRG_CATALOG_COVERAGE_SQL = f"""WITH {DISCHARGE_CTE_SQL}, {DRG_CTE_SQL},
u AS (SELECT apr_drg_code AS code, count(*) AS n FROM discharge WHERE apr_drg_code IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT code FROM apr_drg_code WHERE code IS NOT NULL)
SELECT coalesce(u.code, c.code) AS code, c.code IS NOT NULL AS in_catalog, coalesce(u.n, 0) AS discharge_rows
FROM u FULL OUTER JOIN c ON u.code = c.code WHERE u.code IS NULL OR c.code IS NULL"""


def facility_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List facility ids listed more than once, which multiply discharges in joins."""
    return quality.facility_id_duplicates(Inputs(spark, source_dir).raw_facilities())


FACILITY_ID_DUPLICATES_SQL = """WITH w AS (SELECT *, count(*) AS n FROM facility_info WHERE facility_id IS NOT NULL GROUP BY ALL)
SELECT facility_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows FROM w GROUP BY facility_id HAVING sum(n) >= 2"""


# --- profiling ------------------------------------------------------------


def input_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per input and in total, counting catalog documents by their logical rows."""
    i = Inputs(spark, source_dir)
    return profiling.input_row_counts(
        {
            "discharges": profiling.plain_row_count(i.raw_discharges()),
            "facilities": profiling.plain_row_count(i.raw_facilities()),
            "drg_codes": logical_row_counts(i.drg_documents()),
            "infections": profiling.plain_row_count(i.raw_infections()),
        }
    )


INPUT_ROW_COUNTS_SQL = f"""WITH {DRG_ROWS_CTE_SQL},
c AS (SELECT 'discharges' AS dataset, count(*) AS row_count FROM discharge_records
      UNION ALL SELECT 'facilities', count(*) FROM facility_info
      UNION ALL SELECT 'drg_codes', count(*) FROM doc_keys
      UNION ALL SELECT 'infections', count(*) FROM infection_reports)
SELECT * FROM c UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM c"""


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw discharge column."""
    return profiling.raw_null_profile(Inputs(spark, source_dir).raw_discharges())


def _profile_sql(name: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if text else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,"
        f" {blank}::BIGINT AS blank_count, count(DISTINCT {name}) AS distinct_count FROM discharge_records"
    )


RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_sql(f.name, f.dataType.typeName() == "string") for f in RAW_DISCHARGE.fields
)


def preview_raw_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first landed rows in landing order."""
    return profiling.preview_raw_rows(Inputs(spark, source_dir).raw_discharges(), n=n)


PREVIEW_RAW_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY received_at, source_file, line_number) AS INTEGER) AS position,
       source_file, line_number, facility_id, apr_drg_code, total_charges, received_at
FROM discharge_records ORDER BY received_at, source_file, line_number LIMIT 5"""


def facility_discharge_sample(spark: SparkSession, source_dir: str, facility_id: str = "7031", n: int = 50) -> DataFrame:
    """Up to fifty raw lines of one facility, matching the id as a number."""
    return profiling.facility_discharge_sample(Inputs(spark, source_dir).raw_discharges(), facility_id, n=n)


FACILITY_DISCHARGE_SAMPLE_SQL = f"""WITH m AS (SELECT * FROM discharge_records WHERE {lenient_double_sql('facility_id')} = 7031)
SELECT CAST(row_number() OVER (ORDER BY received_at, source_file, line_number) AS INTEGER) AS position,
       facility_id, facility_name, age_group, gender, length_of_stay, apr_drg_code, apr_mdc_code,
       total_charges, total_costs, source_file, line_number, received_at
FROM m ORDER BY received_at, source_file, line_number LIMIT 50"""


# --- arrivals -------------------------------------------------------------


def duplicate_discharge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose lines landed more than once."""
    return arrivals.duplicate_discharge_lines(Inputs(spark, source_dir).raw_discharges())


DUPLICATE_DISCHARGE_LINES_SQL = """WITH l AS (SELECT source_file, line_number, count(*) AS n FROM discharge_records GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS total_rows, count(line_number) AS distinct_lines,
       count(*) FILTER (WHERE n > 1) AS repeated_lines, (sum(n) - count(line_number))::BIGINT AS extra_rows
FROM l GROUP BY source_file HAVING count(*) FILTER (WHERE n > 1) > 0"""


def late_file_arrivals(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Files that landed well after the date their name carries."""
    return arrivals.late_file_arrivals(Inputs(spark, source_dir).raw_discharges(), days=days)


_NOMINAL_SQL = "strptime(regexp_extract(source_file, 'discharges_([0-9]{8})', 1), '%Y%m%d')::DATE"

LATE_FILE_ARRIVALS_SQL = f"""WITH f AS (
  SELECT source_file, {_NOMINAL_SQL} AS nominal_date, min(received_at) AS first_received_at, count(*) AS rows
  FROM discharge_records GROUP BY source_file),
s AS (SELECT *, epoch_us(first_received_at) / 1e6 - epoch(nominal_date::TIMESTAMP) AS delay FROM f)
SELECT source_file, nominal_date, first_received_at, CAST(floor(delay / 86400) AS INTEGER) AS delay_days, rows
FROM s WHERE delay > 7 * 86400"""


def late_reported_discharges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discharge years against landing months, flagging years reported after they closed."""
    return arrivals.late_reported_discharges(Inputs(spark, source_dir).raw_discharges())


LATE_REPORTED_DISCHARGES_SQL = f"""WITH r AS (
  SELECT date_trunc('month', CAST(timezone('UTC', received_at) AS DATE))::DATE AS received_month,
         {LENIENT_YEAR_SQL} AS discharge_year FROM discharge_records)
SELECT received_month, discharge_year, count(*) AS rows, discharge_year < year(received_month) AS late
FROM r GROUP BY ALL"""


def discharges_by_nominal_date(spark: SparkSession, source_dir: str, late_days: int = 14) -> DataFrame:
    """On-time and late lines per nominal file date, as files land."""
    return arrivals.discharges_by_nominal_date(Inputs(spark, source_dir).raw_discharges(), late_days=late_days)


DISCHARGES_BY_NOMINAL_DATE_SQL = f"""WITH r AS (
  SELECT {_NOMINAL_SQL} AS nominal_date,
         epoch_us(received_at) / 1e6 - epoch({_NOMINAL_SQL}::TIMESTAMP) > 14 * 86400 AS late
  FROM discharge_records)
SELECT nominal_date, count(*) FILTER (WHERE late IS NOT TRUE) AS on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY ALL"""


# --- month and region views ------------------------------------------------


def monthly_facility_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct landed lines and charges per facility and month, against the month before."""
    return measures.monthly_facility_volume(Inputs(spark, source_dir).landed_discharge())


MONTHLY_FACILITY_VOLUME_SQL = f"""WITH {LANDED_DISCHARGE_CTE_SQL},
l AS (SELECT DISTINCT * FROM landed),
m AS (SELECT facility_id, date_trunc('month', {_NOMINAL_SQL})::DATE AS month, count(*) AS discharges,
             sum(total_charges) AS total_charges
      FROM l GROUP BY ALL)
SELECT m.facility_id, m.month, m.discharges, m.total_charges, p.discharges AS previous_discharges,
       m.discharges - p.discharges AS change
FROM m LEFT JOIN m p ON m.facility_id IS NOT DISTINCT FROM p.facility_id
                     AND m.month IS NOT DISTINCT FROM (p.month + INTERVAL 1 MONTH)::DATE"""


def infection_ratio_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed against expected infections per region, year and indicator."""
    return measures.infection_ratio_by_region(Inputs(spark, source_dir).infection())


INFECTION_RATIO_BY_REGION_SQL = f"""WITH {INFECTION_CTE_SQL},
b AS (SELECT * FROM infection WHERE infections_observed IS NOT NULL AND infections_expected IS NOT NULL),
g AS (SELECT grouping(region, report_year, indicator_name) AS gid, region, report_year, indicator_name,
             count(*) AS reports, CAST(sum(infections_observed) AS BIGINT) AS observed,
             sum(infections_expected) AS expected
      FROM b GROUP BY ROLLUP (region, report_year, indicator_name))
SELECT CASE WHEN gid = 0 THEN 'indicator' ELSE 'region_year' END AS level, region, report_year, indicator_name,
       reports, observed, expected, CASE WHEN expected <> 0 THEN observed / expected END AS observed_to_expected
FROM g WHERE gid <= 1"""


def facility_drg_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each diagnosis group's share of a facility's discharges, month by month."""
    return measures.facility_drg_trend(Inputs(spark, source_dir).landed_discharge())


FACILITY_DRG_TREND_SQL = f"""WITH {LANDED_DISCHARGE_CTE_SQL},
l AS (SELECT DISTINCT * FROM landed),
g AS (SELECT facility_id, date_trunc('month', {_NOMINAL_SQL})::DATE AS month, apr_drg_code, count(*) AS discharges
      FROM l GROUP BY facility_id, month, apr_drg_code)
SELECT facility_id, month, apr_drg_code, discharges,
       discharges / sum(discharges) OVER (PARTITION BY facility_id, month) AS share
FROM g"""
