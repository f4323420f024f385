"""Column expressions that turn landed text into typed values.

Every function here returns a ``Column`` built from Spark's own expressions, so
it stays inside whole-stage code generation and never leaves the JVM. Malformed
text becomes NULL instead of failing the job, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed whole number, e.g. '12', '-3', '+0007'.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optionally signed plain decimal with at least one digit, e.g. '8.7', '-.5', '3.'.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"
# Decimal number with an optional exponent, e.g. '18240.75', '1e3', '-2.5E-2'.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, drop_fraction: bool = True, type_name: str = "int") -> Column:
    """Text to an integer, NULL when it does not read as one.

    The text is trimmed. With ``drop_fraction`` a plain decimal loses its
    fraction toward zero ('8.7' gives 8, '-8.7' gives -8, '.5' gives 0).
    Values outside the target type, exponents and any other text give NULL.
    """
    t = F.trim(_col(c))
    whole = F.when(t.rlike(INTEGER_TEXT), t)
    if drop_fraction:
        # keep the sign and the integer digits; a literal 0 covers '.5' and '-.5'
        whole = whole.when(
            t.rlike(DECIMAL_TEXT), F.regexp_replace(t, r"^([+-]?)([0-9]*)\..*$", "$10$2")
        )
    return whole.try_cast(type_name)


def lenient_long(c: Column | str, drop_fraction: bool = False) -> Column:
    """Like :func:`lenient_int`, into a 64-bit integer."""
    return lenient_int(c, drop_fraction=drop_fraction, type_name="bigint")


def lenient_double(c: Column | str) -> Column:
    """Trimmed text that reads as a decimal number (exponent allowed) to double.

    Currency signs, thousands separators, 'NaN' and 'Infinity' give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t).try_cast("double")


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad text with '0' to ``width``.

    NULL and empty text give NULL, longer text is kept whole and nothing is
    trimmed, so a bad code stays visible to the length checks.
    """
    v = _col(c)
    return (
        F.when(v.isNull() | (v == ""), F.lit(None).cast("string"))
        .when(F.length(v) >= width, v)
        .otherwise(F.lpad(v, width, "0"))
    )


def integer_value(c: Column | str) -> Column:
    """A JSON number or numeric text reduced to a 64-bit integer.

    38, 38.0 and '038' all give 38; a fraction is dropped; NULL and
    non-numeric text give NULL.
    """
    return lenient_double(c).try_cast("bigint")


def padded_integer(c: Column | str, width: int | Column) -> Column:
    """:func:`integer_value` written in decimal and left-padded to ``width``."""
    n = integer_value(c).cast("string")
    w = width if isinstance(width, Column) else F.lit(width)
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(
        F.lpad(n, F.greatest(F.length(n), w), "0")
    )


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space and fold case.

    Empty results give NULL so that blank names never match each other.
    """
    v = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def nominal_file_date(c: Column | str) -> Column:
    """The date a landed file stands for, from 'discharges_YYYYMMDD_...' names."""
    digits = F.regexp_extract(_col(c), r"discharges_([0-9]{8})", 1)
    return F.when(digits == "", F.lit(None).cast("date")).otherwise(
        F.try_to_date(digits, "yyyyMMdd")
    )


SECONDS_PER_DAY = 86_400


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_midnight_seconds(d: Column | str) -> Column:
    """Seconds since the epoch at midnight UTC of a date."""
    return F.unix_date(_col(d)).cast("bigint") * SECONDS_PER_DAY
