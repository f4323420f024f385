"""Every version of each facility's attributes, across reloads of the register.

A delivery of the register is taken up by comparing it with the versions that are open.
The history that results is written into a folder of its own, named after the delivery's
day, and published in one step, so a stopped run changes nothing and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.curate import dedupe_medical_facility
from wardbook.plans.publish import latest_folder, publish, versions
from wardbook.sources.files import read_table, write_table

ATTRIBUTES = ["id", "name", "description", "latitude", "longitude", "zip_code"]
HISTORY = "id string, name string, description string, latitude double, longitude double, zip_code string, valid_from date, valid_to date"


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions: a facility had these attributes from ``valid_from`` until before ``valid_to``, NULL if it still has."""
    latest = latest_folder(spark, root)
    none = spark.createDataFrame([], HISTORY)
    return read_table(spark, f"{root.rstrip('/')}/{latest}", none.schema) if latest else none


def with_delivery(history: DataFrame, facilities: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the whole register was delivered as ``facilities`` on ``day``.

    A version stays open while all attributes are equal, NULL to NULL. Facilities that changed
    or are missing end theirs, and those that changed or are new begin one. Of repeated ids
    one row counts, and rows without an id are left out.
    """
    is_open = F.col("valid_to").isNull()
    delivered = dedupe_medical_facility(facilities).select(*[F.col(c).alias(f"_{c}") for c in ATTRIBUTES])
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTRIBUTES])
    begins, ends = F.col("id").isNull(), F.col("_id").isNull()
    now = history.where(is_open).join(delivered, same, "full_outer").select(
        *[F.when(begins, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        F.when(begins, F.lit(day)).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(ends, F.lit(day)).alias("valid_to"),
    )
    return history.where(~is_open).unionByName(now)


def take_up(facilities: DataFrame, root: str, day: dt.date) -> None:
    """Add the register delivered on ``day`` to the history in ``root``.

    A day that was taken up before changes nothing. Deliveries come in order, so any other day
    before the latest is refused.
    """
    spark = facilities.sparkSession
    folder = f"until-{day.isoformat()}"
    taken = {r["folder"] for r in versions(spark, root).collect()}  # one per delivery
    if folder in taken:
        return
    if taken and folder < max(taken):
        raise ValueError(f"the register of {day} comes after that of {max(taken).removeprefix('until-')}")
    write_table(with_delivery(read_history(spark, root), facilities, day), f"{root.rstrip('/')}/{folder}")
    publish(spark, root, folder)
