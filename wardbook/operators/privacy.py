"""Discharges that can be shared: every patient profile is that of several discharges."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["facility_id", "zip_code_3_digits", "race", "age_group", "gender"]
#: What each round of coarsening leaves out.
HIDDEN = [[], ["zip_code_3_digits"], ["zip_code_3_digits", "race"], ["zip_code_3_digits", "race", "facility_id"]]
LEAST_SHARED = 11


def release_rounds(discharges: DataFrame, k: int = LEAST_SHARED) -> DataFrame:
    """``PROFILE, n, round``: how many discharges have each profile, and which round releases them.

    A round looks at the discharges that none before it released. It hides some columns of
    their profiles and releases those whose profile then occurs ``k`` times or more. Profiles
    that no round releases have ``round`` NULL. All rounds work on counts per profile, not on
    discharges. NULL is a value of its own.
    """
    counts = discharges.groupBy(*PROFILE).agg(F.count("*").alias("n")).withColumn("round", F.lit(None).cast("int"))
    for number, hidden in enumerate(HIDDEN, 1):
        seen = [c for c in PROFILE if c not in hidden]
        waiting = F.col("round").isNull()
        # released profiles are a group of their own
        shared = F.sum("n").over(Window.partitionBy(*seen, waiting))
        counts = counts.withColumn("round", F.when(waiting & (shared >= k), number).otherwise(F.col("round")))
    return counts


def round_report(rounds: DataFrame) -> DataFrame:
    """``round, discharges``: how many each round released; those withheld have ``round`` NULL."""
    return rounds.groupBy("round").agg(F.sum("n").alias("discharges"))


def _same_profile(other: DataFrame) -> Column:
    return functools.reduce(Column.__and__, [F.col(c).eqNullSafe(other[f"_{c}"]) for c in PROFILE])


def share_safe(discharges: DataFrame, rounds: DataFrame) -> DataFrame:
    """The released ``discharges``, their profile columns hidden as their round did; other columns stay."""
    released = rounds.where("round is not null").select(*[F.col(c).alias(f"_{c}") for c in PROFILE], F.col("round").alias("_round"))
    kept = discharges.join(released, _same_profile(released))

    def shown(column: str) -> Column:
        hidden_from = next((i for i, hidden in enumerate(HIDDEN, 1) if column in hidden), None)
        return F.col(column) if hidden_from is None else F.when(F.col("_round") < hidden_from, F.col(column)).alias(column)

    return kept.select([shown(c) for c in discharges.columns])
