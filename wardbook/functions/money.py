"""Sums of money that do not depend on the order in which rows are added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Room for totals of 32 digits before the point.
EXACT = "decimal(38,6)"


def partial_total(amount: str) -> Column:
    """The exact sum of an amount column, to be added up further."""
    return F.sum(F.col(amount).try_cast(EXACT))


def total(amount: str) -> Column:
    """The exact sum of an amount column or of partial totals, as a double."""
    return partial_total(amount).cast("double")
