"""Pairs every job that has reference SQL with it, and compares their answers."""

from __future__ import annotations

import math

import duckdb

from wardbook.plans import  reports
TABLES = ["discharge_records", "facility_info", "drg_documents", "infection_reports", "patient_links"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def differences(df, rel) -> list[str]:
    """Empty when the Spark result and the DuckDB relation hold the same rows."""
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        problems.append(f"columns {df.columns} != {rel.columns}")
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row {g} != {w}")
            break
    return problems
