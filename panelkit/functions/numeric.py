"""Numeric parsing, rounding and error expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as scraped pages write it: optional sign, digits with at
# most one point (leading or trailing point allowed), optional exponent, and
# surrounding spaces tolerated.
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[-+]?[0-9]+\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(col) -> Column:
    """Text to double; '' or anything that is not a number gives null."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).cast("double"))


def parse_int(col) -> Column:
    """Text holding a whole number (spaces around allowed) to bigint, else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def truncate_toward_zero(col) -> Column:
    """Drop the fractional part, towards zero, keeping a double (no overflow)."""
    c = _c(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def round_half_even(col, digits: int = 2) -> Column:
    """Scale, round half to even, scale back (binary double semantics)."""
    scale = float(10 ** digits)
    return F.rint(_c(col) * scale) / scale


def exact_mean_rounded(col, digits: int = 2) -> Column:
    """Aggregate: mean rounded half to even, summed as exact decimals.

    Means of short decimals often land exactly on a rounding boundary, where
    the order of a floating-point sum would decide the result; decimal
    arithmetic makes the answer independent of partitioning.
    """
    dec = _c(col).cast("decimal(24,8)")
    return F.bround(F.avg(dec), digits).cast("double")


def rmsle(actual, predicted) -> Column:
    """Aggregate: root mean squared log error of absolute values."""
    a, p = _c(actual), _c(predicted)
    return F.sqrt(F.avg(F.pow(F.log1p(F.abs(a)) - F.log1p(F.abs(p)), 2)))
