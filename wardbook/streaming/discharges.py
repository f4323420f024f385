"""Structured Streaming jobs over discharge files as they land.

Landed files are read with the declared raw schema from a landing folder;
Spark's file source tracks which files it has processed in the checkpoint, so
a restarted query resumes where it stopped. Sinks are idempotent per
micro-batch: a batch that is replayed after a failure rewrites exactly what
its first attempt wrote.

* ``ingest`` appends curated lines to the incremental fact once per landed
  line (same table layout as :mod:`wardbook.plans.increments`).
* Aggregations whose state is bounded by a key domain (facilities, codes,
  check observations, nominal dates) keep their state in the checkpoint and
  write the complete, current result after every batch.
* Daily intake windows and per-file quality keep no state: each batch logs its
  own counts under its batch id. Reading adds those of a file up; windows are
  added up when they close. Nothing is too late to be counted.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook import schemas
from wardbook.functions.parse import SECONDS_PER_DAY, utc_date, utc_midnight_seconds
from wardbook.functions.money import partial_total, total
from wardbook.operators import analytics, arrivals, curate, quality
from wardbook.plans.increments import load_increment
from wardbook.session import cut_lineage
from wardbook.sources.files import write_table

log = logging.getLogger(__name__)

BATCH = "batch_id"
DAY = "day"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw discharge lines as a stream of landed Parquet files, oldest first."""
    reader = spark.readStream.schema(schemas.RAW_DISCHARGE).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, mode: str, checkpoint: str, sink: Callable[[DataFrame, int], None], name: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log_batch(df: DataFrame, log_dir: str, batch_id: int, *above: str) -> None:
    """Write the rows a batch changed under its batch id, below those of the columns ``above``, replacing a replayed batch."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*above, BATCH)
        .parquet(log_dir)
    )


# --- exactly-once ingestion -----------------------------------------------


def ingest(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append curated lines to the severity-partitioned fact, once per landed line.

    Batches are named after the stream's own id, which its checkpoint keeps, so
    several streams can load one table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = batch.sparkSession.read.text(f"{checkpoint}/metadata")
        stream_id = kept.select(F.get_json_object("value", "$.id")).first()[0]
        load_increment(batch, table_dir, f"stream-{stream_id}-{batch_id:09d}")

    return _start(stream, "append", checkpoint, sink, "discharge_ingest", available_now)


# --- bounded-state aggregations, complete results -------------------------


def zip_costs(
    stream: DataFrame, facility: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-ZIP costs kept current: state per facility id, ZIPs rolled up per batch.

    ``facility`` is the stored facility table; it is materialised once and
    reused by every batch.

    Distinct counts are not supported on streams, and they are not needed:
    the stream keeps one state row per facility id (bounded by the number of
    facilities), and each batch joins that small complete state to the static
    facility table and rolls it up to ZIP codes.
    """
    facility = cut_lineage(facility)
    per_facility = (
        curate.build_discharge(stream)
        .where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("n"), partial_total("total_costs").alias("costs"))
    )

    def sink(state: DataFrame, batch_id: int) -> None:
        dim = facility.select(F.col("id").alias("facility_id"), "zip_code").where(F.col("facility_id").isNotNull())
        out = state.join(dim, "facility_id").groupBy("zip_code").agg(
            F.count_distinct("facility_id").alias("number_of_facilities"),
            F.sum("n").alias("discharge_count"),
            total("costs").alias("zip_code_total_costs"),
        )
        write_table(out, out_dir)

    return _start(per_facility, "complete", checkpoint, sink, "zip_costs", available_now)


def facility_drg_counts(
    stream: DataFrame,
    drg: DataFrame,
    mdc: DataFrame,
    facility: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts per (facility, group) after the star join, with each facility's top group.

    ``drg``, ``mdc`` and ``facility`` are the stored dimension tables; they are
    materialised once and reused by every batch.

    State is one row per (facility, group, category) key; each batch joins the
    complete state to the static dimensions and marks the top group.
    """
    drg, mdc, facility = (cut_lineage(d) for d in (drg, mdc, facility))
    keys = ["facility_id", "apr_drg_code", "apr_mdc_code"]
    state = (
        curate.build_discharge(stream)
        .where(F.col("facility_id").isNotNull() & F.col("apr_drg_code").isNotNull() & F.col("apr_mdc_code").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), partial_total("total_charges").alias("charges"))
    )

    def sink(counts: DataFrame, batch_id: int) -> None:
        per = analytics.star_counts_from_partials(counts, drg, mdc, facility)
        top = Window.partitionBy("facility_id").orderBy(F.col("discharge_count").desc(), F.col("apr_drg_code").asc())
        out = per.select(
            "facility_id",
            "apr_drg_code",
            "discharge_count",
            (F.row_number().over(top) == 1).alias("is_top"),
        )
        write_table(out, out_dir)

    return _start(state, "complete", checkpoint, sink, "facility_drg_counts", available_now)


def discharge_checks(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_amount: float = quality.MAX_AMOUNT,
    alert: Callable[[list], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The discharge fact checks, kept current over every streamed row.

    The running minima, maxima and NULL counts are streaming aggregation
    state, so a restart keeps them. After each batch the report is written
    and ``alert`` is called with the failed rows as soon as any check fails.
    """
    checks = quality.discharge_checks(max_amount)
    fact = curate.build_discharge(stream)
    running = fact.agg(*quality.observations(checks))
    notify = alert or (lambda rows: log.error("discharge checks failed: %s", rows))

    def sink(state: DataFrame, batch_id: int) -> None:
        report = quality.report_from_observations(state, "discharge", checks)
        write_table(report, out_dir)
        failed = [r for r in report.where(~F.col("passed")).collect()]
        if failed:
            notify(failed)

    return _start(running, "complete", checkpoint, sink, "discharge_checks", available_now)


def nominal_date_counts(
    stream: DataFrame, out_dir: str, checkpoint: str, late_days: int = 14, available_now: bool = True
) -> StreamingQuery:
    """On-time and late rows per nominal file date, kept current."""
    counts = arrivals.discharges_by_nominal_date(stream, late_days=late_days)

    def sink(state: DataFrame, batch_id: int) -> None:
        write_table(state, out_dir)

    return _start(counts, "complete", checkpoint, sink, "nominal_date_counts", available_now)


# --- time and file keyed counts, logged per batch --------------------------


def intake_windows(
    stream: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Landed rows per facility in daily windows (UTC) of landing time, each written once it closes.

    Each batch logs its own counts by day. A window closes when a row lands ``lateness_days``
    or more after its end; its totals then go to the table of closed windows, a partition per
    day. If a row of a closed window lands even later, its day is written again, so that
    nothing is lost. A replayed batch finds the windows that its first attempt left open.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.where("received_at is not null")
            .groupBy(utc_date("received_at").alias(DAY), "facility_id", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        _log_batch(counts, f"{out_dir}/log", batch_id, DAY)
        spark = batch.sparkSession
        log = _read_log(spark, f"{out_dir}/log")
        touched = [r[0] for r in log.where(F.col(BATCH) == int(batch_id)).select(DAY).distinct().collect()]
        if not touched:
            return
        closed = closed_days(spark, out_dir)
        limit = max([max(touched) - dt.timedelta(days=lateness_days), *[day + dt.timedelta(days=1) for day in closed]])
        due = F.col(DAY).isin(touched) | ~F.col(DAY).isin(closed)
        (
            _window_totals(log.where((F.col(DAY) < F.lit(limit)) & due))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(f"{out_dir}/closed")
        )

    return _start(stream, "append", checkpoint, sink, "intake_windows", available_now)


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"facility_id string, source_file string, rows bigint, {DAY} date, {BATCH} bigint").parquet(folder)


def _window_totals(log: DataFrame) -> DataFrame:
    return log.groupBy(DAY, "facility_id").agg(F.sum("rows").alias("rows"), F.count_distinct("source_file").alias("files"))


def _read_closed(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = f"facility_id string, rows bigint, files bigint, {DAY} date"
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/closed")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def closed_days(spark: SparkSession, out_dir: str) -> list[dt.date]:
    """The days whose windows have closed."""
    return [r[0] for r in _read_closed(spark, out_dir).select(DAY).distinct().collect()]


def read_intake_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every (window, facility) with its rows and files: final ones where ``closed``, the others so far."""
    is_open = ~F.col(DAY).isin(closed_days(spark, out_dir))
    still_open = _window_totals(_read_log(spark, f"{out_dir}/log").where(is_open)).withColumn("closed", F.lit(False))
    windows = _read_closed(spark, out_dir).withColumn("closed", F.lit(True)).unionByName(still_open)
    start = utc_midnight_seconds(DAY)
    return windows.select(
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + SECONDS_PER_DAY).alias("window_end"),
        "facility_id",
        "rows",
        "files",
        "closed",
    )


def file_quality(
    stream: DataFrame,
    log_dir: str,
    checkpoint: str,
    max_amount: float = quality.MAX_AMOUNT,
    available_now: bool = True,
) -> StreamingQuery:
    """Per landed file: rows, first landing and lines that would be quarantined.

    Each batch logs its own counts, so no state is kept and a file may be
    delivered again at any time. :func:`read_file_quality` adds them up.
    """

    def has(*names: str):
        return F.exists("reasons", lambda r: r.isin(list(names)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = quality.with_reasons(batch, max_amount)
        counts = flagged.groupBy("source_file").agg(
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.size("reasons") > 0).alias("bad_rows"),
            F.count_if(has("bad_total_charges", "charges_out_of_range")).alias("bad_charges"),
            F.count_if(has("bad_drg_code", "bad_mdc_code")).alias("bad_codes"),
        )
        _log_batch(counts, log_dir, batch_id)

    return _start(stream, "append", checkpoint, sink, "file_quality", available_now)


def read_file_quality(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current quality counts per file, over all batches."""
    return spark.read.parquet(log_dir).groupBy("source_file").agg(
        F.min("first_received_at").alias("first_received_at"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "bad_rows", "bad_charges", "bad_codes")],
    )
