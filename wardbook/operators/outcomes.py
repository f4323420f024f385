"""Outcomes of care: readmissions, and deaths against what patients' risks let expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.parse import zero_pad
from wardbook.operators.curate import DRG_CODE_WIDTH

LINE = ["source_file", "line_number"]
DEATH = "Expired"


def readmission_candidates(raw: DataFrame, links: DataFrame, days: int = 30) -> DataFrame:
    """Discharges whose patient left the same facility at most ``days`` calendar days before.

    ``links`` names the patient and the date of each landed line. Repeated lines count once
    in both tables, and lines without a patient, date or facility are left out. One patient's
    discharges from a facility are in order of date, file and line, and each is compared with
    the one just before it. ``same_profile`` tells whether age group, gender and ZIP area agree.
    """
    profile = ["age_group", "gender", "zip_code_3_digits"]
    known = links.where("patient_key is not null and discharge_date is not null").dropDuplicates(LINE)
    lines = raw.where("facility_id is not null").select(*LINE, "facility_id", F.struct(*profile).alias("profile")).dropDuplicates(LINE)
    order = Window.partitionBy("patient_key", "facility_id").orderBy("discharge_date", *LINE)
    before = F.lag(F.struct("discharge_date", *LINE, "profile")).over(order)
    found = lines.join(known.select(*LINE, "patient_key", "discharge_date"), LINE).withColumn("before", before)
    return found.withColumn("days_between", F.date_diff("discharge_date", "before.discharge_date")).where(F.col("days_between") <= days).select(
        *LINE,
        "patient_key",
        "facility_id",
        "discharge_date",
        F.col("before.source_file").alias("previous_source_file"),
        F.col("before.line_number").alias("previous_line_number"),
        "days_between",
        F.col("profile").eqNullSafe(F.col("before.profile")).alias("same_profile"),
    )


def risk_adjusted_mortality(raw: DataFrame) -> DataFrame:
    """Each facility's deaths against those expected from its patients' diagnosis groups and mortality risks.

    A discharge's expected death is the share of deaths among all discharges with its group
    and risk, over all facilities. Repeated lines count once; NULL is a group, risk and
    facility of its own. After one aggregation only counts per facility, group and risk are
    left. ``observed_to_expected`` is NULL where no death is expected.
    """
    stratum = ["apr_drg_code", "apr_risk_of_mortality"]
    lines = raw.dropDuplicates(LINE).select(
        "facility_id",
        zero_pad("apr_drg_code", DRG_CODE_WIDTH).alias("apr_drg_code"),
        "apr_risk_of_mortality",
        F.coalesce(F.col("patient_disposition") == DEATH, F.lit(False)).alias("died"),
    )
    counts = lines.groupBy("facility_id", *stratum).agg(F.count("*").alias("n"), F.count_if("died").alias("died"))
    over = Window.partitionBy(*stratum)
    expected = F.col("n") * F.sum("died").over(over) / F.sum("n").over(over)
    return (
        counts.withColumn("expected", expected)
        .groupBy("facility_id")
        .agg(F.sum("n").alias("discharges"), F.sum("died").alias("deaths"), F.sum("expected").alias("expected_deaths"))
        .withColumn("observed_to_expected", F.when(F.col("expected_deaths") > 0, F.col("deaths") / F.col("expected_deaths")))
    )
