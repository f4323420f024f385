"""Finding and mending what a faulty load did to the stored discharge fact.

The landed lines are the truth. Both sides are reduced to one row per line in a single
shuffle, which carries a digest of the curated values instead of the values. Only the
partitions that hold a damaged line, or should hold one, are written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.functions.money import EXACT, total
from wardbook.operators.curate import build_landed_discharge
from wardbook.session import cut_lineage

SEVERITY = schemas.DISCHARGE_PARTITION
LINE = ["source_file", "line_number"]
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored lines of a fact that is partitioned by severity; none before the first load."""
    try:
        stored = spark.read.schema(schemas.LANDED_DISCHARGE).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schemas.LANDED_DISCHARGE)
    return stored.select([f.name for f in schemas.LANDED_DISCHARGE.fields])


def _digest() -> Column:
    """A number for the curated values of a row, in which NULL differs from every value and place."""
    names = [f.name for f in schemas.DISCHARGE.fields]
    return F.xxhash64(*names, *[F.col(name).isNull() for name in names])


def compare_lines(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per damaged line, and one per undamaged one, with what is wrong with it.

    ``landed`` holds curated lines, repeats of a delivery included. A line is ``missing``
    when it is not stored, ``repeated`` when it is stored more than once, ``changed`` when
    a stored copy differs from it in any column, and ``unknown`` when it never landed.
    ``partitions`` names the severities under which it is or should be stored.
    """
    severity = F.coalesce(F.col(SEVERITY).cast("string"), F.lit(NO_VALUE)).alias("severity")
    charges = F.col("total_charges").try_cast(EXACT).alias("charges")
    sides = [df.select(*LINE, F.lit(is_stored).alias("stored"), _digest().alias("digest"), severity, charges) for df, is_stored in ((landed, False), (stored, True))]
    here, there = F.col("stored"), ~F.col("stored")
    lines = sides[0].unionByName(sides[1]).groupBy(*LINE).agg(
        F.count_if(here).alias("copies"),
        F.max(F.when(there, F.col("digest"))).alias("right"),
        F.min(F.when(here, F.col("digest"))).alias("low"),
        F.max(F.when(here, F.col("digest"))).alias("high"),
        F.max(F.when(there, F.col("charges"))).alias("landed_charges"),
        F.sum(F.when(here, F.col("charges"))).alias("stored_charges"),
        F.collect_set("severity").alias("partitions"),
    )
    return lines.select(
        *LINE,
        (F.col("copies") == 0).alias("missing"),
        (F.col("right").isNotNull() & (F.col("copies") > 1)).alias("repeated"),
        F.coalesce((F.col("low") != F.col("right")) | (F.col("high") != F.col("right")), F.lit(False)).alias("changed"),
        F.col("right").isNull().alias("unknown"),
        "landed_charges",
        "stored_charges",
        "partitions",
    )


def findings(lines: DataFrame) -> DataFrame:
    """Compared lines per file: how many are missing, repeated, changed or unknown, and both sums of charges.

    Files without damage are left out.
    """
    kinds = {f"{kind}_lines": F.count_if(F.col(kind)).alias(f"{kind}_lines") for kind in ("missing", "repeated", "changed", "unknown")}
    sums = [total(side).alias(side) for side in ("landed_charges", "stored_charges")]
    return lines.groupBy("source_file").agg(*kinds.values(), *sums).where(" + ".join(kinds) + " > 0")


def repair(landed: DataFrame, table_dir: str) -> DataFrame:
    """Mend the stored fact from the raw landed lines; returns what was wrong, by file.

    Afterwards each landed line is stored once, with its right values, in the damaged
    partitions as in the others. A partition is replaced as a whole, so after a stop the
    next run finds and mends what is left.
    """
    spark = landed.sparkSession
    curated = build_landed_discharge(landed)
    lines = compare_lines(curated, read_lines(spark, table_dir))
    # taken before mending, as the table changes then
    lines = cut_lineage(lines)
    found = cut_lineage(findings(lines))
    damaged = lines.where("missing or repeated or changed or unknown")
    names = [r[0] for r in damaged.select(F.explode("partitions")).distinct().collect()]  # a handful of severities
    once = curated.dropDuplicates(LINE).withColumn("_partition", F.coalesce(F.col(SEVERITY).cast("string"), F.lit(NO_VALUE)))
    right = once.where(F.col("_partition").isin(names)).drop("_partition")
    if names:
        right = cut_lineage(right)
        right.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SEVERITY).parquet(table_dir)
    filled = {r[0] for r in right.select(F.coalesce(F.col(SEVERITY).cast("string"), F.lit(NO_VALUE))).distinct().collect()} if names else set()
    for name in set(names) - filled:
        # no landed line belongs here, so the partition becomes an empty one
        empty = T.StructType([f for f in schemas.LANDED_DISCHARGE.fields if f.name != SEVERITY])
        spark.createDataFrame([], empty).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{SEVERITY}={name}")
    return found
