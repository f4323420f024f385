"""Partitioned tables are written without sorting their rows, and the session keeps its settings."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from wardbook.operators.curate import one_per_line
from wardbook.session import stored_copy
from wardbook.sources.files import OPEN_FILES, OPEN_FILES_SETTING, open_partitions, write_table


def test_tables_are_written_with_a_file_open_per_partition(spark, scratch, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        seen.append(spark.conf.get(OPEN_FILES_SETTING))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(OPEN_FILES_SETTING)
    many = spark.range(1000).selectExpr("id", f"int(id % {3 * OPEN_FILES}) as part")
    write_table(many, f"{scratch}/many", partition_by="part")
    assert seen == [str(OPEN_FILES)] and spark.conf.get(OPEN_FILES_SETTING) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/many").collect())) == [(n, n % (3 * OPEN_FILES)) for n in range(1000)]


def test_a_limit_of_the_session_stays(spark):
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, 5)
    try:
        with open_partitions(spark):
            assert spark.conf.get(OPEN_FILES_SETTING) == "5"
        assert spark.conf.get(OPEN_FILES_SETTING) == "5"
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def test_copies_of_a_line_meet_before_they_are_sorted(spark):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 2, "x"), ("a", None, "y"), (None, 2, "z")], "source_file string, line_number int, text string")
    once = one_per_line(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Sort [") < plan.index("Exchange hashpartitioning")
    kept = stored_copy(once)
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.distinct().collect()))
    assert kept.schema == rows.schema
