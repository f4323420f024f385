"""Measures over the discharge fact alone, and over the infection reports.

These are single aggregations: Spark aggregates partially inside every task
before the shuffle, so the shuffle carries at most one row per group per task
and skewed groups (one facility may hold a tenth of all rows) cost no more
than small ones. Windows, where used, run over the aggregated result, whose
size is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import money
from wardbook.functions.parse import nominal_file_date, utc_date, zero_pad


def charges_by_severity_and_mdc(discharge: DataFrame) -> DataFrame:
    """Discharges, charges and costs per (category code, severity)."""
    return discharge.groupBy("apr_mdc_code", "apr_severity_of_illness_code").agg(
        F.count(F.lit(1)).alias("discharge_count"),
        money.total("total_charges").alias("total_charges"),
        money.total("total_costs").alias("total_costs"),
    )


def average_charge_by_drg_severity(discharge: DataFrame) -> DataFrame:
    """Mean charge and mean length of stay per (diagnosis group, severity)."""
    return discharge.groupBy("apr_drg_code", "apr_severity_of_illness_code").agg(
        F.count(F.lit(1)).alias("discharge_count"),
        F.avg("total_charges").alias("mean_charges"),
        F.avg("days_of_stay").alias("mean_days_of_stay"),
    )


def cost_to_charge_ratio_by_facility(discharge: DataFrame) -> DataFrame:
    """Total costs over total charges per facility, over rows with both amounts."""
    used = discharge.where(F.col("total_charges").isNotNull() & F.col("total_costs").isNotNull())
    per = used.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("rows_used"),
        money.total("total_charges").alias("total_charges"),
        money.total("total_costs").alias("total_costs"),
    )
    return per.withColumn(
        "cost_to_charge_ratio",
        F.when(F.col("total_charges") != 0, F.col("total_costs") / F.col("total_charges")),
    )


def length_of_stay_percentiles_by_drg(discharge: DataFrame) -> DataFrame:
    """Exact median and 90th percentile length of stay per diagnosis group.

    Spark's exact ``percentile`` keeps a count per distinct value, and stays
    take few distinct values, so its buffer is bounded whatever the group's
    size and it merges partially like any other aggregate.
    """
    stays = discharge.where(F.col("days_of_stay").isNotNull())
    pct = F.percentile(F.col("days_of_stay"), F.array(F.lit(0.5), F.lit(0.9)))
    return (
        stays.groupBy("apr_drg_code")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            pct.alias("p"),
            F.max("days_of_stay").alias("max_days"),
        )
        .select(
            "apr_drg_code",
            "stays",
            F.col("p")[0].alias("median_days"),
            F.col("p")[1].alias("p90_days"),
            "max_days",
        )
    )


def demographic_charge_summary(discharge: DataFrame) -> DataFrame:
    """Rows and charges by (age group, gender), per age group and overall."""
    out = discharge.rollup("age_group", "gender").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("discharge_count"),
        money.total("total_charges").alias("total_charges"),
    )
    level = F.when(F.col("gid") == 0, "age_gender").when(F.col("gid") == 1, "age").otherwise("all")
    return out.select(level.alias("level"), "age_group", "gender", "discharge_count", "total_charges")


RISK_LEVELS = {"minor": "Minor", "moderate": "Moderate", "major": "Major", "extreme": "Extreme"}


def severity_mortality_crosstab(discharge: DataFrame) -> DataFrame:
    """Rows per severity, one count column per risk-of-mortality label.

    The labels are fixed, so the pivot is written as conditional counts and
    needs no extra job to discover its columns.
    """
    risk = F.col("apr_risk_of_mortality")
    counts = [F.count_if(risk == label).alias(name) for name, label in RISK_LEVELS.items()]
    other = F.count_if(risk.isNull() | ~risk.isin(list(RISK_LEVELS.values()))).alias("other_risk")
    return discharge.groupBy("apr_severity_of_illness_code").agg(*counts, other)


def payer_mix_by_facility(raw: DataFrame) -> DataFrame:
    """Share of each facility's rows by primary payer; shares sum to 1."""
    per = raw.groupBy("facility_id", "payment_typology_1").agg(F.count(F.lit(1)).alias("discharge_count"))
    total = F.sum("discharge_count").over(Window.partitionBy("facility_id"))
    return per.withColumn("share", F.col("discharge_count") / total)


def emergency_share_by_zip3(raw: DataFrame) -> DataFrame:
    """Share of rows that came through the emergency department, per patient ZIP area."""
    return (
        raw.groupBy("zip_code_3_digits")
        .agg(
            F.count(F.lit(1)).alias("discharges"),
            F.count_if(F.col("emergency_department_indicator") == "Y").alias("emergency"),
        )
        .withColumn("emergency_share", F.col("emergency") / F.col("discharges"))
    )


def charge_per_day_by_drg(discharge: DataFrame) -> DataFrame:
    """Total charges over total days per diagnosis group (stays above 0 days)."""
    used = discharge.where(F.col("total_charges").isNotNull() & (F.col("days_of_stay") > 0))
    return (
        used.groupBy("apr_drg_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money.total("total_charges").alias("total_charges"),
            F.sum(F.col("days_of_stay").cast("bigint")).alias("total_days"),
        )
        .withColumn("charge_per_day", F.col("total_charges") / F.col("total_days"))
    )


def cumulative_charges_by_received_day(landed: DataFrame) -> DataFrame:
    """Charges landed per UTC day and the running total since the first day.

    The running sum is a window over the per-day rows (one per calendar
    day), not over discharges.
    """
    per_day = landed.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.coalesce(money.total("total_charges"), F.lit(0.0)).alias("day_charges"),
    )
    running = Window.orderBy("received_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_charges", F.sum(F.col("day_charges").try_cast(money.EXACT)).over(running).cast("double"))


def _mdc_code(raw: DataFrame) -> DataFrame:
    return raw.select(zero_pad("apr_mdc_code", 2).alias("code"), F.col("apr_mdc_description").alias("description"))


def category_description_consensus(raw: DataFrame) -> DataFrame:
    """One description per category code: the most frequent, ties to the smallest."""
    pairs = (
        _mdc_code(raw)
        .where(F.col("code").isNotNull() & F.col("description").isNotNull())
        .groupBy("code", "description")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # the smallest (-rows, description) is the most frequent description, ties to the smallest text
    best = pairs.groupBy("code").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("description"))).alias("best"),
        F.count(F.lit(1)).alias("variants"),
    )
    return best.select(
        "code",
        F.col("best.description").alias("description"),
        (-F.col("best.neg_rows")).alias("rows"),
        "variants",
    )


def mdc_description_conflicts(raw: DataFrame) -> DataFrame:
    """Category codes carrying two or more distinct descriptions.

    The distinct descriptions of a code are few, so listing them is bounded.
    """
    coded = _mdc_code(raw).where(F.col("code").isNotNull())
    per_pair = coded.groupBy("code", "description").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy("code").agg(
        F.count("description").alias("description_count"),
        F.array_sort(F.collect_list("description")).alias("descriptions"),
        F.sum("n").alias("row_count"),
    )
    return out.where(F.col("description_count") >= 2)


# --- infections -----------------------------------------------------------


def facility_infection_summary(infection: DataFrame) -> DataFrame:
    """Observed against expected infections per (facility, report year)."""
    both = F.col("infections_observed").isNotNull() & F.col("infections_expected").isNotNull()
    out = infection.groupBy("facility_id", "report_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(both, F.col("infections_observed"))).alias("observed"),
        F.sum(F.when(both, F.col("infections_expected"))).alias("expected"),
    )
    return out.withColumn(
        "observed_to_expected",
        F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")),
    )


def year_over_year_infections(infection: DataFrame) -> DataFrame:
    """Observed infections per facility, indicator and year, against the year before."""
    keys = ["facility_id", "indicator_name", "report_year"]
    cond = F.col("facility_id").isNotNull() & F.col("indicator_name").isNotNull() & F.col("report_year").isNotNull()
    per = infection.where(cond).groupBy(*keys).agg(F.sum("infections_observed").alias("observed"))
    prev = per.select(
        "facility_id",
        "indicator_name",
        (F.col("report_year") + 1).alias("report_year"),
        F.col("observed").alias("previous_observed"),
    )
    return per.join(prev, keys, "left").select(
        *keys,
        "observed",
        "previous_observed",
        (F.col("observed") - F.col("previous_observed")).alias("change"),
    )


def monthly_facility_volume(landed: DataFrame) -> DataFrame:
    """Distinct landed lines and charges per facility and nominal month, against the month before.

    The month is the one the landed file stands for. Copies of a line count
    once: they are removed by a partial aggregation on the landing key before
    the shuffle. The previous month is matched by calendar month, so a month
    with no discharges leaves the next month's comparison NULL.
    """
    lines = landed.dropDuplicates(["source_file", "line_number"])
    month = F.trunc(nominal_file_date("source_file"), "month")
    per = lines.groupBy("facility_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("discharges"), money.total("total_charges").alias("total_charges")
    )
    prev = per.select(
        F.col("facility_id").alias("prev_facility_id"),
        F.add_months("month", 1).alias("prev_month"),
        F.col("discharges").alias("previous_discharges"),
    )
    cond = F.col("facility_id").eqNullSafe(F.col("prev_facility_id")) & F.col("month").eqNullSafe(F.col("prev_month"))
    return per.join(prev, cond, "left").select(
        "facility_id",
        "month",
        "discharges",
        "total_charges",
        "previous_discharges",
        (F.col("discharges") - F.col("previous_discharges")).alias("change"),
    )


def infection_ratio_by_region(infection: DataFrame) -> DataFrame:
    """Observed against expected infections per region, year and indicator, with region-year totals.

    Only rows with both counts are used. ``level`` is 'indicator' for one
    indicator and 'region_year' for the total over indicators.
    """
    both = infection.where(F.col("infections_observed").isNotNull() & F.col("infections_expected").isNotNull())
    out = both.rollup("region", "report_year", "indicator_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("reports"),
        F.sum("infections_observed").alias("observed"),
        F.sum("infections_expected").alias("expected"),
    )
    return out.where(F.col("gid") <= 1).select(
        F.when(F.col("gid") == 0, "indicator").otherwise("region_year").alias("level"),
        "region",
        "report_year",
        "indicator_name",
        "reports",
        "observed",
        "expected",
        F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")).alias("observed_to_expected"),
    )


def facility_drg_trend(landed: DataFrame) -> DataFrame:
    """Distinct landed lines per facility, diagnosis group and nominal month, with each group's share.

    The share is the group's lines over all lines of the facility in that
    month, to watch how a hospital's case mix moves. Copies of a line count
    once; the window runs over the aggregated (facility, month) groups.
    """
    lines = landed.dropDuplicates(["source_file", "line_number"])
    month = F.trunc(nominal_file_date("source_file"), "month")
    per = lines.groupBy("facility_id", month.alias("month"), "apr_drg_code").agg(
        F.count(F.lit(1)).alias("discharges")
    )
    total = F.sum("discharges").over(Window.partitionBy("facility_id", "month"))
    return per.withColumn("share", F.col("discharges") / total)
