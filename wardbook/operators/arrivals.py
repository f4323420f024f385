"""How discharge files land: repeats, late files and late-reported years.

Landed lines carry ``source_file``, ``line_number`` and ``received_at``. A
file's name carries the date it stands for ('discharges_YYYYMMDD_NNNNNN.csv'),
and copies of one line are identical, so (source_file, line_number) names one
line's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parse import (
    SECONDS_PER_DAY,
    lenient_int,
    nominal_file_date,
    utc_date,
    utc_midnight_seconds,
)


def duplicate_discharge_lines(raw: DataFrame) -> DataFrame:
    """Files in which some line number occurs in more than one row."""
    per_line = raw.groupBy("source_file", "line_number").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("n").alias("total_rows"),
        F.count("line_number").alias("distinct_lines"),
        F.count_if(F.col("n") > 1).alias("repeated_lines"),
    )
    return per_file.where(F.col("repeated_lines") > 0).select(
        "source_file",
        "total_rows",
        "distinct_lines",
        "repeated_lines",
        (F.col("total_rows") - F.col("distinct_lines")).alias("extra_rows"),
    )


def seconds_after_nominal_midnight(received_at: Column, nominal: Column) -> Column:
    """Seconds (with fraction) from midnight UTC of the nominal date to the landing."""
    return F.unix_micros(received_at) / 1_000_000 - utc_midnight_seconds(nominal)


def late_file_arrivals(raw: DataFrame, days: int = 7) -> DataFrame:
    """Files whose first landing is more than ``days`` days after their nominal date."""
    per_file = raw.groupBy("source_file").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("rows")
    )
    nominal = nominal_file_date("source_file")
    out = per_file.withColumn("nominal_date", nominal)
    delay = seconds_after_nominal_midnight(F.col("first_received_at"), F.col("nominal_date"))
    return out.where(delay > days * SECONDS_PER_DAY).select(
        "source_file",
        "nominal_date",
        "first_received_at",
        F.floor(delay / SECONDS_PER_DAY).cast("int").alias("delay_days"),
        "rows",
    )


def late_reported_discharges(raw: DataFrame) -> DataFrame:
    """Rows per (landing month, discharge year), flagging years closed before landing."""
    month = F.trunc(utc_date("received_at"), "month")
    year = lenient_int("discharge_year")
    per = raw.groupBy(month.alias("received_month"), year.alias("discharge_year")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per.withColumn("late", F.col("discharge_year") < F.year("received_month"))


def is_late_line(received_at: Column, source_file: Column, late_days: int) -> Column:
    """True when a line landed more than ``late_days`` days after its file's date."""
    delay = seconds_after_nominal_midnight(received_at, nominal_file_date(source_file))
    return delay > late_days * SECONDS_PER_DAY


def discharges_by_nominal_date(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """On-time and late rows per nominal file date."""
    late = is_late_line(F.col("received_at"), F.col("source_file"), late_days)
    return raw.groupBy(nominal_file_date("source_file").alias("nominal_date")).agg(
        F.count_if(~late | late.isNull()).alias("on_time_rows"),
        F.count_if(late).alias("late_rows"),
    )
