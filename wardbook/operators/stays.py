"""Hospital stays as spans of days: episodes of care, and how full each facility was.

A stay is a landed discharge line whose day of leaving is known from the patient links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.money import partial_total, total
from wardbook.functions.parse import lenient_double, lenient_int
from wardbook.operators.curate import one_per_line

LINE = ["source_file", "line_number"]
#: How the extracts write the longest stays, and the days that these count for.
LONGEST_TEXT = r"^\s*120 \+\s*$"
LONGEST_DAYS = 120
#: Longer stays are taken for typing errors.
MOST_DAYS = 36_500
#: Lines that meet their links in one task. A task sorts them all, so this bounds its memory.
LINES_PER_TASK = 1_000_000


def stays(raw: DataFrame, links: DataFrame) -> DataFrame:
    """``patient_key, facility_id, begin, discharge_date, total_charges``: one row per distinct landed line.

    Repeated lines count once in both tables. Lines without a day of leaving are left out,
    and so are those whose length is missing, negative or above ``MOST_DAYS``.
    """
    days = F.when(F.col("length_of_stay").rlike(LONGEST_TEXT), LONGEST_DAYS).otherwise(lenient_int("length_of_stay"))
    lines = raw.select(*LINE, "facility_id", days.alias("days"), lenient_double("total_charges").alias("total_charges"))
    known = links.where("discharge_date is not null").select(*LINE, "patient_key", "discharge_date")
    lengths = lines.where(F.col("days").between(0, MOST_DAYS))
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, (raw.count() + links.count()) // LINES_PER_TASK + 1)
    return one_per_line(lengths, parts).join(one_per_line(known, parts), LINE).select(
        "patient_key", "facility_id", F.date_sub("discharge_date", F.col("days")).alias("begin"), "discharge_date", "total_charges"
    )


def care_episodes(stays: DataFrame) -> DataFrame:
    """Stays of one patient that overlap or follow each other without a free day, as one episode.

    Both the first and the last day belong to a stay. Stays without a patient are left out.
    Stays that begin on one day in one facility are added up first, so what is put in order
    for a patient is bounded by days and facilities, however many lines carry one key.
    """
    begun = (
        stays.where("patient_key is not null")
        .groupBy("patient_key", "facility_id", "begin")
        .agg(F.max("discharge_date").alias("end"), F.count("*").alias("stays"), partial_total("total_charges").alias("charges"))
    )
    order = Window.partitionBy("patient_key").orderBy("begin", "facility_id")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(before.isNull() | (F.col("begin") > F.date_add(before, 1)), F.col("begin"))
    placed = begun.withColumn("first", first).withColumn("start_date", F.max("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.groupBy("patient_key", "start_date").agg(
        F.max("end").alias("end_date"),
        F.sum("stays").alias("stays"),
        F.count_distinct("facility_id").alias("facilities"),
        total("charges").alias("total_charges"),
    ).select("patient_key", "start_date", "end_date", "stays", "facilities", "total_charges")


def daily_bed_census(stays: DataFrame) -> DataFrame:
    """Patients in each facility on every day with any, and their share of the facility's busiest day.

    A stay fills a bed on each day before the day of leaving. Stays are never spread out into
    days: arrivals and departures are added up per day, and their running sum is the census.
    """
    change = F.explode(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("by")), F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("by"))))
    changes = stays.where("begin < discharge_date").select("facility_id", change.alias("c")).groupBy("facility_id", "c.day").agg(F.sum("c.by").alias("by"))
    order = Window.partitionBy("facility_id").orderBy("day")
    spans = changes.select("facility_id", "day", F.lead("day").over(order).alias("next"), F.sum("by").over(order).alias("patients"))
    peak = F.max("patients").over(Window.partitionBy("facility_id"))
    filled = spans.where("patients > 0").withColumn("share_of_peak", F.col("patients") / peak)
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return filled.select("facility_id", days.alias("census_date"), "patients", "share_of_peak")
