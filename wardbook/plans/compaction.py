"""Merging the small files that incremental loads leave behind.

A compaction writes the whole table and its ledger into a new folder and then publishes
that folder in one step. Until then readers and loads use the old files, so a compaction
that stops changes nothing and the next one starts afresh. The old files stay where they
are for readers that still have them open; nothing lists them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import schemas
from wardbook.functions.money import total
from wardbook.plans import increments
from wardbook.plans.increments import LOAD_BATCH, NOMINAL_DATE
from wardbook.plans.layout import MAX_ROWS, PART, with_parts
from wardbook.plans.publish import publish
from wardbook.session import cut_lineage
from wardbook.sources.files import open_partitions

SEVERITY = schemas.DISCHARGE_PARTITION


def stored_files(stored: DataFrame) -> DataFrame:
    """``severity, row_count, total_charges, files`` of a table as it is read from its folder."""
    return stored.groupBy(SEVERITY).agg(
        F.count("*").alias("row_count"),
        total("total_charges").alias("total_charges"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )


def compact(spark: SparkSession, table_dir: str, max_rows: int = MAX_ROWS, before_publishing=None) -> DataFrame | None:
    """Rewrite the incremental fact in the fewest files of at most ``max_rows`` rows, each of one severity.

    Returns a row per severity with its rows and charges after the compaction and its
    number of files before and after, or None if nothing has been loaded. The ledger is
    rebuilt from the stored lines, those of stopped batches included, so a file that is
    delivered again adds no rows and a stopped batch can still be rerun.

    Loads have to wait meanwhile. If one ran all the same, the new files are not published
    and the compaction fails. ``before_publishing`` is called when all files are written.
    """
    root = table_dir.rstrip("/")
    current = increments.current_dir(spark, root)
    stored = increments.read_loaded(spark, current)
    if stored is None:
        return None
    marks = increments.marks(spark, current)
    before = cut_lineage(stored_files(stored))
    name = f"compacted-{uuid.uuid4().hex[:12]}"
    target = f"{root}/_{name}"
    # all rows of a part meet in one task, which writes them as one file
    parts = with_parts(stored.drop(LOAD_BATCH), SEVERITY, max_rows).repartition(SEVERITY, PART)
    named = parts.withColumn(LOAD_BATCH, F.concat_ws("-", F.lit(name), PART)).drop(PART)
    with open_partitions(spark):
        named.write.partitionBy(SEVERITY, LOAD_BATCH).parquet(target)
    written = increments.read_loaded(spark, target)
    ledger = increments.ledger_lines(written.withColumn(LOAD_BATCH, F.lit(name)))
    ledger.hint("rebalance", NOMINAL_DATE).write.partitionBy(NOMINAL_DATE, LOAD_BATCH).parquet(f"{target}/{increments.LEDGER}")
    if before_publishing:
        before_publishing()
    if increments.marks(spark, current) != marks:
        raise RuntimeError(f"{root} was loaded while it was compacted; compact it again")
    publish(spark, root, f"_{name}")
    old = before.select(F.col(SEVERITY).alias("_severity"), F.col("files").alias("files_before"))
    after = stored_files(written).withColumnRenamed("files", "files_after")
    report = after.join(old, F.col(SEVERITY).eqNullSafe(F.col("_severity")))
    return report.select(SEVERITY, "row_count", "total_charges", "files_before", "files_after")
