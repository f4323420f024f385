"""Profiling of landed inputs: row counts, column profiles, previews, samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.functions.parse import lenient_double

LANDING_ORDER = ("received_at", "source_file", "line_number")


def input_row_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per input and a 'total' row.

    ``counts`` maps each input's name to a DataFrame with a ``rows`` column
    whose sum is that input's row count (one row per document for
    column-oriented JSON, or a single ``count`` for plain tables). Names are
    tagged and unioned before the roll-up, so an empty input still gets a row
    with 0.
    """
    parts = []
    for name, df in counts.items():
        parts.append(
            df.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("dataset"), "row_count"
            )
        )
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    total = tagged.agg(F.lit("total").alias("dataset"), F.sum("row_count").cast("bigint").alias("row_count"))
    return tagged.unionByName(total)


def plain_row_count(df: DataFrame) -> DataFrame:
    """A ``rows`` column for :func:`input_row_counts`: one row per input row."""
    return df.select(F.lit(1).cast("bigint").alias("rows"))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank texts and exact distinct non-NULL values.

    The table is unpivoted to (column, value) cells and reduced to distinct
    cells with counts; the partial aggregation in each task collapses repeated
    values before the shuffle, so a column with few values costs little and
    no column's values ever meet in one task unless they are equal.
    """
    cols = raw.columns
    text = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    # the local text of a timestamp repeats when clocks are set back
    times = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.TimestampType)}
    value = {c: (F.unix_micros(c) if c in times else F.col(c)).cast("string") for c in cols}
    cells = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), value[c].alias("value")) for c in cols])
        ).alias("cell")
    ).select("cell.*")
    distinct_cells = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # blankness depends on the value only, so it is tested once per distinct value
    blank = F.col("column_name").isin(sorted(text)) & F.col("value").rlike(r"^\s*$")
    per_column = distinct_cells.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    # every column gets a row, with zeros when the table is empty
    names = raw.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
    )


def _numbered(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """The first n rows by ``order``, numbered from 1 (a top-n, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *columns)


def preview_raw_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n landed rows in landing order, numbered from 1."""
    order = [F.col(c).asc_nulls_last() for c in LANDING_ORDER]
    cols = ["source_file", "line_number", "facility_id", "apr_drg_code", "total_charges", "received_at"]
    return _numbered(raw, order, n, cols)


def facility_discharge_sample(raw: DataFrame, facility_id: str, n: int = 50) -> DataFrame:
    """Up to n raw lines of one facility, matching the id as a number.

    '07031' and '7031' match each other; NULL or non-numeric ids never match.
    A numeric match cannot be pushed into the scan, so the first pass reads
    only the id and the landing-order columns to find the first n lines; the
    second reads whole rows of just those files, with the file names pushed
    into the Parquet scan, and keeps the same n lines.
    """
    wanted = lenient_double(F.lit(facility_id))
    matches = lenient_double("facility_id") == wanted
    order = [F.col(c).asc_nulls_last() for c in LANDING_ORDER]
    first = raw.where(matches).select(*LANDING_ORDER).orderBy(*order).limit(n).collect()
    cols = [
        "facility_id",
        "facility_name",
        "age_group",
        "gender",
        "length_of_stay",
        "apr_drg_code",
        "apr_mdc_code",
        "total_charges",
        "total_costs",
        "source_file",
        "line_number",
        "received_at",
    ]
    near = raw.where(matches)
    if all(r.source_file is not None and r.line_number is not None for r in first):
        # every line of the first n is among these files and line numbers, and any
        # other matching line there sorts after them
        files = sorted({r.source_file for r in first})
        lines = sorted({r.line_number for r in first})
        near = near.where(F.col("source_file").isin(files) & F.col("line_number").isin(lines))
    return _numbered(near, order, n, cols)
