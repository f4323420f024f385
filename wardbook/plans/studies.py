"""Study jobs: distributions, sketches, samples, identity and learned models.

Each job reads a folder of landed tables and returns a DataFrame; where the
answer is exact, a ``*_SQL`` constant restates it in plain SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook import schemas
from wardbook.operators import distributions, entities, models
from wardbook.plans import analyses
from wardbook.plans.curated_sql import LANDED_DISCHARGE_CTE_SQL
from wardbook.plans.inputs import Inputs
from wardbook.session import new_run_dir
from wardbook.sources.files import read_table, write_table


def enriched_discharges(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide star join partitioned by severity, replacing it, and read it back."""
    path = f"{out_dir.rstrip('/') if out_dir else new_run_dir(spark, 'enriched')}/enriched_discharge"
    df = analyses.enriched_discharges_frame(spark, source_dir)
    write_table(df, path, partition_by=schemas.DISCHARGE_PARTITION)
    return read_table(spark, path, df.schema)


# the stored wide table holds exactly the rows of the star join
ENRICHED_DISCHARGES_SQL = analyses.ENRICHED_DISCHARGES_SQL


def charge_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose charges exceed q3 + 3 IQR of their group and severity (exact quantiles)."""
    return distributions.charge_outlier_flags(Inputs(spark, source_dir).landed_discharge())


CHARGE_OUTLIER_FLAGS_SQL = f"""WITH {LANDED_DISCHARGE_CTE_SQL},
l AS (SELECT DISTINCT * FROM landed),
g AS (SELECT apr_drg_code, apr_severity_of_illness_code,
             quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.75) AS q3
      FROM l WHERE apr_drg_code IS NOT NULL AND apr_severity_of_illness_code IS NOT NULL AND total_charges IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 20)
SELECT l.source_file, l.line_number, l.apr_drg_code, l.apr_severity_of_illness_code, l.total_charges,
       g.q3 + 3 * (g.q3 - g.q1) AS upper_fence
FROM l JOIN g ON l.apr_drg_code = g.apr_drg_code AND l.apr_severity_of_illness_code = g.apr_severity_of_illness_code
WHERE l.total_charges > g.q3 + 3 * (g.q3 - g.q1)"""


def approx_charge_quantiles_by_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile charge per group."""
    return distributions.approx_charge_quantiles_by_drg(Inputs(spark, source_dir).discharge())


def approx_distinct_facilities_by_zip3(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct facilities per patient ZIP area."""
    return distributions.approx_distinct_facilities_by_zip3(Inputs(spark, source_dir).raw_discharges())


def approx_top_drgs_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups holding at least one percent of all discharges."""
    return distributions.approx_top_drgs_by_volume(Inputs(spark, source_dir).raw_discharges())


def stratified_discharge_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable one-percent sample of distinct lines within each severity."""
    return distributions.stratified_discharge_sample(
        Inputs(spark, source_dir).landed_discharge(), fraction=fraction, seed=seed
    )


def facility_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match unknown facility ids to facilities by normalised name."""
    i = Inputs(spark, source_dir)
    return entities.facility_name_reconciliation(i.raw_discharges(), i.raw_facilities())


_NORMALISED = "nullif(lower(trim(regexp_replace({0}, '\\s+', ' ', 'g'))), '')"

FACILITY_NAME_RECONCILIATION_SQL = f"""WITH u AS (
  SELECT facility_id, {_NORMALISED.format('facility_name')} AS normalised_name FROM discharge_records d
  WHERE facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facility_info WHERE facility_id IS NOT NULL)),
n AS (SELECT {_NORMALISED.format('facility_name')} AS normalised_name, min(facility_id) AS matched_facility_id
      FROM facility_info WHERE facility_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT facility_id) = 1)
SELECT u.facility_id, u.normalised_name, count(*) AS rows, any_value(n.matched_facility_id) AS matched_facility_id
FROM u LEFT JOIN n ON u.normalised_name = n.normalised_name GROUP BY u.facility_id, u.normalised_name"""


def facility_entity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of facility ids sharing a certificate or normalised name."""
    return entities.facility_entity_groups(Inputs(spark, source_dir).raw_facilities())


def expected_charge_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line scored by the expected-charge model."""
    return models.expected_charge_model(Inputs(spark, source_dir).raw_discharges())


def long_stay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line scored by the long-stay risk model."""
    return models.long_stay_risk_model(Inputs(spark, source_dir).raw_discharges())


def facility_location_clusters(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of facility coordinates."""
    from wardbook.operators.curate import dedupe_medical_facility

    return models.facility_location_clusters(dedupe_medical_facility(Inputs(spark, source_dir).medical_facility()), k=k)


