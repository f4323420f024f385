"""Data-quality checks and integrity reports.

A check suite is one aggregation over its table, however many checks it
holds, so the table is scanned once. The single result row is unpivoted into a
report with one row per check:

    (table_name, check_name, observed_min, observed_max, null_count, passed)

A count check puts the count in both observed columns. NULL values never fail
a check by themselves, but a column with no non-NULL value has NULL
observations and fails, as does NaN.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parse import lenient_double, lenient_int, zero_pad

MAX_AMOUNT = 15_000_000.0


@dataclass(frozen=True)
class Check:
    """One check: aggregates that observe a table and the rule over them.

    ``rule`` receives the observed minimum and maximum columns and returns
    whether the check passes; a NULL verdict counts as a failure.
    """

    name: str
    observed_min: Column
    observed_max: Column
    null_count: Column
    rule: Callable[[Column, Column], Column]


def row_count_check(expected: int) -> Check:
    n = F.count(F.lit(1)).cast("double")
    return Check("row_count", n, n, F.lit(0).cast("bigint"), lambda lo, hi: lo == F.lit(float(expected)))


def exact_length_check(column: str, width: int, name: str | None = None) -> Check:
    length = F.length(F.col(column)).cast("double")

    def rule(lo: Column, hi: Column) -> Column:
        return (lo == F.lit(float(width))) & (hi == F.lit(float(width)))

    return Check(name or f"{column}_length", F.min(length), F.max(length), F.count_if(F.col(column).isNull()), rule)


def value_range_check(column: str, low: float, high: float, name: str | None = None) -> Check:
    v = F.col(column).cast("double")

    def rule(lo: Column, hi: Column) -> Column:
        # Spark orders NaN above every number, so a NaN shows up as the maximum
        return (lo >= F.lit(low)) & (hi <= F.lit(high)) & ~F.isnan(lo) & ~F.isnan(hi)

    return Check(name or f"{column}_range", F.min(v), F.max(v), F.count_if(F.col(column).isNull()), rule)


def observations(checks: Sequence[Check]) -> list[Column]:
    """The aggregate columns of a suite: min{i}, max{i} and nulls{i} per check."""
    aggs = []
    for i, c in enumerate(checks):
        aggs += [
            c.observed_min.cast("double").alias(f"min{i}"),
            c.observed_max.cast("double").alias(f"max{i}"),
            c.null_count.cast("bigint").alias(f"nulls{i}"),
        ]
    return aggs


def report_from_observations(observed: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Unpivot a one-row frame of observations into one report row per check."""
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c.name).alias("check_name"),
                F.col(f"min{i}").alias("observed_min"),
                F.col(f"max{i}").alias("observed_max"),
                F.col(f"nulls{i}").alias("null_count"),
                F.coalesce(c.rule(F.col(f"min{i}"), F.col(f"max{i}")), F.lit(False)).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return observed.select(F.inline(rows))


def run_suite(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check in one aggregation; one report row per check."""
    return report_from_observations(df.agg(*observations(checks)), table_name, checks)


def validate_drg_code(drg: DataFrame, expected_rows: int = 334) -> DataFrame:
    """Catalog: expected row count, codes of 3 characters, category codes of 2."""
    return run_suite(
        drg,
        "apr_drg_code",
        [
            row_count_check(expected_rows),
            exact_length_check("code", 3, "code_length"),
            exact_length_check("mdc_code", 2, "mdc_code_length"),
        ],
    )


def validate_mdc_code(mdc: DataFrame, expected_rows: int = 26) -> DataFrame:
    """Category table: expected row count and codes of exactly 2 characters."""
    return run_suite(
        mdc, "apr_mdc_code", [row_count_check(expected_rows), exact_length_check("code", 2, "code_length")]
    )


def discharge_checks(max_amount: float = MAX_AMOUNT) -> list[Check]:
    return [
        value_range_check("total_charges", 0.0, max_amount),
        value_range_check("total_costs", 0.0, max_amount),
        exact_length_check("apr_drg_code", 3),
        exact_length_check("apr_mdc_code", 2),
    ]


def validate_discharge(discharge: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Fact: amounts within [0, max_amount], codes of 3 and 2 characters."""
    return run_suite(discharge, "discharge", discharge_checks(max_amount))


class ChecksFailed(Exception):
    """Raised when a check suite fails; carries the collected report rows."""

    def __init__(self, rows: list):
        self.rows = rows
        failed = [f"{r['table_name']}.{r['check_name']}" for r in rows if not r["passed"]]
        super().__init__(f"{len(failed)} check(s) failed: {', '.join(failed)}")


def enforce(report: DataFrame) -> list:
    """Collect a report (a handful of rows) and raise when any check failed."""
    rows = report.collect()
    if any(not r["passed"] for r in rows):
        raise ChecksFailed(rows)
    return rows


# --- integrity reports ----------------------------------------------------


def referential_integrity(
    discharge: DataFrame, facility: DataFrame, drg: DataFrame, mdc: DataFrame
) -> DataFrame:
    """Per relation: fact rows, NULL-key rows, orphan rows and orphan keys.

    The fact is reduced once to counts per (facility, group, category) key;
    the three relations read that one reduction, which Spark computes once
    and reuses.
    """
    keys = discharge.groupBy("facility_id", "apr_drg_code", "apr_mdc_code").agg(F.count(F.lit(1)).alias("n"))

    def relation(name: str, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
        per_key = keys.groupBy(F.col(fact_key).alias("k")).agg(F.sum("n").alias("n"))
        known = dim.select(F.col(dim_key).alias("k")).where(F.col("k").isNotNull()).distinct()
        known = known.withColumn("known", F.lit(True))
        j = per_key.join(known, "k", "left")
        orphan = F.col("k").isNotNull() & F.col("known").isNull()
        return j.agg(
            F.lit(name).alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        )

    return (
        relation("facility", "facility_id", facility, "id")
        .unionByName(relation("drg", "apr_drg_code", drg, "code"))
        .unionByName(relation("mdc", "apr_mdc_code", mdc, "code"))
    )


def drg_mdc_mismatch(discharge: DataFrame, drg: DataFrame) -> DataFrame:
    """Joined rows whose category differs from the catalog's category for the group."""
    fact = (
        discharge.where(F.col("apr_drg_code").isNotNull())
        .groupBy("apr_drg_code", "apr_mdc_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = drg.select(F.col("code").alias("apr_drg_code"), F.col("mdc_code").alias("catalog_mdc_code"))
    j = fact.join(catalog, "apr_drg_code", "inner").where(
        ~F.col("catalog_mdc_code").eqNullSafe(F.col("apr_mdc_code"))
    )
    return j.groupBy(
        "apr_drg_code", "catalog_mdc_code", F.col("apr_mdc_code").alias("discharge_mdc_code")
    ).agg(F.sum("n").alias("rows"))


def drg_catalog_coverage(discharge: DataFrame, drg: DataFrame) -> DataFrame:
    """Codes used by discharges but missing from the catalog, and unused catalog codes."""
    used = (
        discharge.where(F.col("apr_drg_code").isNotNull())
        .groupBy(F.col("apr_drg_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("discharge_rows"))
    )
    listed = drg.select("code").where(F.col("code").isNotNull()).distinct().withColumn("listed", F.lit(True))
    j = used.join(listed, "code", "full_outer")
    return j.where(F.col("listed").isNull() | F.col("discharge_rows").isNull()).select(
        "code",
        F.col("listed").isNotNull().alias("in_catalog"),
        F.coalesce(F.col("discharge_rows"), F.lit(0)).cast("bigint").alias("discharge_rows"),
    )


def facility_id_duplicates(raw_facility: DataFrame) -> DataFrame:
    """Facility ids listed in two or more rows, with their distinct whole rows."""
    whole = raw_facility.where(F.col("facility_id").isNotNull()).groupBy(*raw_facility.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        whole.groupBy("facility_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


# --- quarantine -----------------------------------------------------------


def parsed_values(raw: DataFrame) -> DataFrame:
    """Raw lines with the parsed values the quarantine rules look at (``_p_*`` columns)."""
    return raw.select(
        "*",
        lenient_int("length_of_stay").alias("_p_days"),
        lenient_int("apr_severity_of_illness_code").alias("_p_severity"),
        lenient_double("total_charges").alias("_p_charges"),
        lenient_double("total_costs").alias("_p_costs"),
        zero_pad("apr_drg_code", 3).alias("_p_drg"),
        zero_pad("apr_mdc_code", 2).alias("_p_mdc"),
    )


def reasons_from_parsed(max_amount: float = MAX_AMOUNT) -> Column:
    """The sorted reasons of a line, from the columns of :func:`parsed_values`.

    The rules are listed in the alphabetical order of their reasons and each
    names a different reason, so dropping the NULLs leaves a sorted list of
    distinct reasons with no sort.
    """

    def unparsed(raw_col: str, parsed: str) -> Column:
        return F.col(raw_col).isNotNull() & F.col(parsed).isNull()

    def outside(parsed: str) -> Column:
        return (F.col(parsed) < 0) | (F.col(parsed) > max_amount)

    def wrong_length(parsed: str, width: int) -> Column:
        return F.col(parsed).isNotNull() & (F.length(F.col(parsed)) != width)

    rules = {
        "bad_drg_code": wrong_length("_p_drg", 3),
        "bad_length_of_stay": unparsed("length_of_stay", "_p_days"),
        "bad_mdc_code": wrong_length("_p_mdc", 2),
        "bad_severity": unparsed("apr_severity_of_illness_code", "_p_severity"),
        "bad_total_charges": unparsed("total_charges", "_p_charges"),
        "bad_total_costs": unparsed("total_costs", "_p_costs"),
        "charges_out_of_range": outside("_p_charges"),
        "costs_out_of_range": outside("_p_costs"),
    }
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def with_reasons(raw: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """Raw lines plus their ``reasons``, each value parsed once."""
    parsed = parsed_values(raw)
    return parsed.select(*raw.columns, reasons_from_parsed(max_amount).alias("reasons"))


def quarantined_lines(raw: DataFrame, max_amount: float = MAX_AMOUNT) -> DataFrame:
    """(source_file, line_number, reasons) of every landed line with a reason.

    Copies of a line are identical, so they carry the same reasons; the
    de-duplication runs after the filter, on the few quarantined lines only.
    """
    flagged = with_reasons(raw, max_amount).where(F.size("reasons") > 0)
    return flagged.select("source_file", "line_number", "reasons").dropDuplicates(["source_file", "line_number"])
