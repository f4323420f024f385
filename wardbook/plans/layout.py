"""Storing the discharge fact in partitions of a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.plans.inputs import Inputs
from wardbook.plans.warehouse import write_discharge
from wardbook.session import new_run_dir, stored_copy
from wardbook.sources.files import open_partitions, read_table

MAX_ROWS = 1_000_000
PART = "part"
SEVERITY = schemas.DISCHARGE_PARTITION


def with_parts(df: DataFrame, key: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """``df`` with ``part``: rows of one ``key`` in the fewest parts of at most ``max_rows`` rows, about equal in size.

    Rows are numbered within each key across all tasks: a task's rows start after those of
    the tasks before it. So a frequent key is numbered by many tasks, none of which holds
    more of it than it read. NULL is a key of its own.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    # the order of rows has to stay the same between counting and numbering
    placed = stored_copy(df.withColumn("_id", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id()))
    within = Window.partitionBy(key, "_task").orderBy("_id")
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(F.col(key).alias("_key"), F.col("_task").alias("_block")).count()
    starts = sizes.select(
        "_key",
        "_block",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy("_key")).alias("_total"),
    )
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    joined = numbered.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_task") == F.col("_block")))
    part = F.expr(f"((_before + _row) * ((_total + {max_rows - 1}) div {max_rows})) div _total")
    return joined.select(*df.columns, part.cast("int").alias(PART))


def write_bounded(df: DataFrame, path: str, max_rows: int = MAX_ROWS) -> None:
    """Replace the table at ``path``: one folder per severity and part, none with more than ``max_rows`` rows."""
    writer = with_parts(df, SEVERITY, max_rows).write.mode("overwrite").option("partitionOverwriteMode", "static")
    with open_partitions(df.sparkSession):
        writer.partitionBy(SEVERITY, PART).parquet(path)


def read_bounded(spark: SparkSession, path: str) -> DataFrame:
    """The repartitioned fact with the declared columns, in their order."""
    return read_table(spark, path, schemas.DISCHARGE)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``partition_name, apr_severity_of_illness_code, row_count`` of every stored partition."""
    stored = spark.read.schema(T.StructType([*schemas.DISCHARGE.fields, T.StructField(PART, T.IntegerType())])).parquet(path)
    name = F.concat_ws("/", F.concat(F.lit(f"{SEVERITY}="), F.coalesce(F.col(SEVERITY).cast("string"), F.lit("null"))), F.concat(F.lit(f"{PART}="), PART))
    counts = stored.groupBy(SEVERITY, PART).agg(F.count("*").alias("row_count"))
    return counts.select(name.alias("partition_name"), SEVERITY, "row_count")


def repartition_discharge_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Store the discharge fact, rewrite it in partitions that can be downloaded one by one, and list them."""
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "repartition")
    stored = read_table(spark, write_discharge(Inputs(spark, source_dir).raw_discharges(), out), schemas.DISCHARGE)
    write_bounded(stored, f"{out}/discharge_parts", max_rows)
    return partition_sizes(spark, f"{out}/discharge_parts")
