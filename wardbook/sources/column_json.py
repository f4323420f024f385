"""Column-oriented JSON documents: ``{column: {row index: value}}``.

Such a document is what a pandas ``to_json()`` export writes. Reading it with
an inferred schema gives one struct field per row index, so the schema grows
with the data. Here a document is parsed as ``map<string, map<string,
string>>`` instead: the schema is fixed, and a cell that holds a JSON number
keeps the number's own text (38 stays '38', 20.0 stays '20.0').

Reshaping explodes every document into (column, row index, value) cells and
regroups them by row index. Cells are matched by index, never by position, so a
column that lacks an index gets NULL there instead of shifting its later
values. The work is linear in the number of cells, and the regrouping spreads
the cells of one document over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parse import INTEGER_TEXT, NUMBER_TEXT

DOCUMENT_TYPE = "map<string, map<string, string>>"


def parse_document(body: Column | str) -> Column:
    """Parse a column-oriented JSON text into a map of column maps."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, DOCUMENT_TYPE)


def document_cells(documents: DataFrame, body: str = "body", key: str = "file_name") -> DataFrame:
    """One row per cell: (key, column, row_key, value); NULL cells kept."""
    return (
        documents.select(F.col(key), F.explode(parse_document(body)).alias("column", "cells"))
        .select(key, "column", F.explode("cells").alias("row_key", "value"))
    )


def column_json_to_rows(
    documents: DataFrame,
    columns: Mapping[str, str] | None,
    body: str = "body",
    key: str = "file_name",
) -> DataFrame:
    """One row per (document key, row index present in any column).

    ``columns`` maps JSON column names to output names; other JSON columns are
    ignored. With ``None`` every column found in the documents is kept, under
    its snake-cased name. Values stay text; an absent cell is NULL.
    ``row_index`` is the index read as an integer.
    """
    cells = document_cells(documents, body=body, key=key)
    if columns is None:
        from wardbook.schemas import snake_case

        names = [r[0] for r in cells.select("column").distinct().orderBy("column").collect()]
        columns = {n: snake_case(n) for n in names}
    if not columns:
        # no column to keep: no cells, so no rows
        return documents.where(F.lit(False)).select(F.col(key), F.lit(None).cast("bigint").alias("row_index"))
    wanted = list(columns)
    cells = cells.where(F.col("column").isin(wanted))
    out = cells.groupBy(key, "row_key").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(o) for c, o in columns.items()]
    )
    return out.select(
        F.col(key),
        F.col("row_key").try_cast("bigint").alias("row_index"),
        *[F.col(o) for o in columns.values()],
    )


def logical_row_counts(documents: DataFrame, body: str = "body", key: str = "file_name") -> DataFrame:
    """(key, rows): distinct row indexes present in any column of each document."""
    doc = parse_document(body)
    all_keys = F.aggregate(
        F.map_values(doc),
        F.array().cast("array<string>"),
        lambda acc, m: F.array_union(acc, F.coalesce(F.map_keys(m), F.array().cast("array<string>"))),
    )
    return documents.select(
        F.col(key), F.coalesce(F.size(all_keys), F.lit(0)).cast("bigint").alias("rows")
    )


def infer_cell_types(rows: DataFrame, keep: tuple[str, ...] = ("file_name", "row_index")) -> DataFrame:
    """Give each text column the narrowest of bigint, double and string that fits.

    One aggregation decides all columns; NULLs fit every type.
    """
    text_cols = [c for c in rows.columns if c not in keep]
    if not text_cols:
        return rows
    checks = []
    for c in text_cols:
        v = F.trim(F.col(c))
        checks.append(F.bool_and(v.isNull() | v.rlike(INTEGER_TEXT)).alias(f"{c}__int"))
        checks.append(F.bool_and(v.isNull() | v.rlike(NUMBER_TEXT)).alias(f"{c}__num"))
    fits = rows.agg(*checks).first()
    out = []
    for c in text_cols:
        if fits[f"{c}__int"]:
            out.append(F.trim(F.col(c)).try_cast("bigint").alias(c))
        elif fits[f"{c}__num"]:
            out.append(F.trim(F.col(c)).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*[F.col(k) for k in keep if k in rows.columns], *out)
