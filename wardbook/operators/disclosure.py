"""Counts for wide access, in which small numbers are hidden and cannot be worked out from totals."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.money import EXACT, partial_total

KEYS = ["facility_id", "apr_mdc_code", "apr_drg_code"]
LEVELS = ["all", "facility", "category", "group"]
LEAST_SHOWN = 11


def _hidden_children(rows: DataFrame, parent: list[str], key: str, k: int) -> Column:
    """Whether a row must be hidden although its parent is shown.

    Small rows are. If those of one parent add up to fewer than ``k``, the total would give
    them away, so the smallest of the others goes too.
    """
    small = F.col("n") < k
    siblings = Window.partitionBy(*parent)
    together = F.sum(F.when(small, F.col("n"))).over(siblings)
    first = F.row_number().over(siblings.orderBy(small, "n", F.col(key).asc_nulls_last())) == 1
    return small | (first & F.coalesce(together < k, F.lit(False)))


def public_counts(discharges: DataFrame, k: int = LEAST_SHOWN) -> DataFrame:
    """Discharges and charges in total, per facility, per category in it and per diagnosis group in that.

    Rows with fewer than ``k`` discharges are hidden, with everything below them, and so is
    one more where a total would give them away. Hidden rows have ``hidden`` true and no
    measures. NULL is a key of its own; the keys below a row's ``level`` are NULL. Without
    discharges there are no rows. All levels are worked out from the counts of the lowest.
    """
    counted = [discharges.groupBy(*KEYS).agg(F.count("*").alias("n"), partial_total("total_charges").alias("charges"))]
    for depth in (2, 1, 0):
        below = counted[0].groupBy(*KEYS[:depth]) if depth else counted[0].groupBy(F.lit(0).alias("_all"))
        counted.insert(0, below.agg(F.sum("n").alias("n"), F.sum("charges").cast(EXACT).alias("charges")))
    above = counted[0].withColumn("hidden", F.col("n") < k)
    levels = [above]
    for depth in (1, 2, 3):
        parent = KEYS[: depth - 1] or ["_all"]
        rows = counted[depth].withColumn("_all", F.lit(0))
        rows = rows.withColumn("_hide", _hidden_children(rows, parent, KEYS[depth - 1], k))
        over = above.select(*[F.col(c).alias(f"_over_{c}") for c in parent], F.col("hidden").alias("_over"))
        same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_over_{c}")) for c in parent])
        above = rows.join(over, same).withColumn("hidden", F.col("_over") | F.col("_hide"))
        levels.append(above)
    shown = [
        rows.select(
            F.lit(level).alias("level"),
            *[F.col(c) if i < depth else F.lit(None).cast("string").alias(c) for i, c in enumerate(KEYS)],
            "hidden",
            F.when(~F.col("hidden"), F.col("n")).alias("discharges"),
            F.when(~F.col("hidden"), F.col("charges").cast("double")).alias("total_charges"),
        )
        for depth, (level, rows) in enumerate(zip(LEVELS, levels))
    ]
    return functools.reduce(DataFrame.unionByName, shown)
