"""Checking deliveries against the months before them as they land."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.drift import SUMMARY, delivery_drift, delivery_summaries
from wardbook.session import cut_lineage


class DeliveriesDrifted(Exception):
    """Raised when deliveries fail the drift check; ``rows`` holds the whole report."""

    def __init__(self, rows: list):
        self.rows = rows
        failed = sorted(str(r["source_file"]) for r in rows if r["passed"] is False)
        super().__init__(f"charges unlike those before: {', '.join(failed)}")


def known_deliveries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The summaries of all deliveries so far; none before the first."""
    try:
        return spark.read.schema(SUMMARY).parquet(summary_dir)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY)


def check_deliveries(raw: DataFrame, summary_dir: str, days: int = 90, strict: bool = True) -> DataFrame:
    """Judge the deliveries in ``raw`` by their charges, and keep their summaries for later ones.

    Only ``raw`` and the summaries are read. A delivery that is known already keeps its first
    summary, so a rerun gives the same report. With ``strict`` a failed delivery raises
    :class:`DeliveriesDrifted`.
    """
    known = cut_lineage(known_deliveries(raw.sparkSession, summary_dir))
    arrived = cut_lineage(delivery_summaries(raw))
    names = known.select(F.col("source_file").alias("_file"))
    fresh = arrived.join(names, F.col("source_file").eqNullSafe(F.col("_file")), "left_anti")
    so_far = known.unionByName(fresh)
    here = arrived.select(F.col("source_file").alias("_file"))
    judged = so_far.join(here, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi")
    report = cut_lineage(delivery_drift(judged, so_far, days))
    fresh.write.mode("append").parquet(summary_dir)
    if strict and report.where("not passed").count():
        raise DeliveriesDrifted(report.collect())
    return report
