"""Stored tables: round trips, reruns, the full reload and incremental loads."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from raw_rows import GOLDEN_DISCHARGES, raw_discharges
from wardbook import schemas
from wardbook.operators import curate, quality
from wardbook.plans import warehouse
from wardbook.sources.files import read_table, write_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_discharge_round_trip_keeps_types_order_and_null_partition(spark, scratch):
    raw = raw_discharges(spark, GOLDEN_DISCHARGES)
    path = warehouse.write_discharge(raw, scratch)
    stored = read_table(spark, path, schemas.DISCHARGE)
    assert stored.schema == schemas.DISCHARGE
    assert _rows(stored) == _rows(curate.build_discharge(raw))
    assert stored.where(F.col("apr_severity_of_illness_code").isNull()).count() == 1


def test_free_text_partition_values_survive(spark, scratch):
    fac = spark.createDataFrame(
        [("1", "A", "Clinic / Extension", 1.0, 2.0, "00501"), ("2", "B", None, None, None, None), ("3", "C", "Has space ", 0.0, 0.0, "1"), ("4", "D", "", 0.0, 0.0, "1")],
        schemas.MEDICAL_FACILITY,
    )
    write_table(fac, f"{scratch}/f", partition_by="description")
    stored = read_table(spark, f"{scratch}/f", schemas.MEDICAL_FACILITY)
    assert _rows(stored) == _rows(fac)
    assert {r["id"]: r["description"] for r in stored.where("id in ('2', '4')").collect()} == {"2": None, "4": ""}
    assert any("description_folder=Has space" in unquote(file) for file in spark.read.parquet(f"{scratch}/f").inputFiles())


def test_rewrite_replaces_partial_output(spark, scratch):
    raw = raw_discharges(spark, GOLDEN_DISCHARGES)
    warehouse.write_discharge(raw.where(F.col("facility_id") == "1"), scratch)
    extra = f"{scratch}/discharge/apr_severity_of_illness_code=2"
    curate.build_discharge(raw).drop("apr_severity_of_illness_code").write.mode("append").parquet(extra)
    path = warehouse.write_discharge(raw, scratch)
    assert _rows(read_table(spark, path, schemas.DISCHARGE)) == _rows(curate.build_discharge(raw))


def test_daily_load_reports_nine_checks_and_strict_mode_fails(spark, data_dir, scratch):
    report = warehouse.daily_warehouse_load(spark, f"{data_dir}/sf0.001", out_dir=scratch)
    rows = report.collect()
    assert len(rows) == 9
    first = {t: _rows(df) for t, df in warehouse.stored_tables(spark, scratch).items()}
    with pytest.raises(quality.ChecksFailed):
        warehouse.daily_warehouse_load(spark, f"{data_dir}/sf0.001", out_dir=scratch, strict=True)
    second = {t: _rows(df) for t, df in warehouse.stored_tables(spark, scratch).items()}
    assert first == second
    loose = warehouse.Expectations(drg_rows=334, mdc_rows=10**9, max_amount=1e12)
    assert sum(not r.passed for r in warehouse.daily_warehouse_load(spark, f"{data_dir}/sf0.001", out_dir=scratch, expectations=loose).collect()) >= 1


def _landing(day, lines, copies=1):
    # made-up landed lines of one file
    return [
        dict(source_file=f"discharges_201001{day:02d}_000001.csv", line_number=n, facility_id=str(n % 3),
             total_charges=str(10 * n), apr_severity_of_illness_code=str(1 + n % 2),
             received_at=dt.datetime(2010, 1, day, 8, tzinfo=dt.timezone.utc))
        for n in lines
        for _ in range(copies)
    ]
