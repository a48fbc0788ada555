"""Numeric expressions that avoid overflow and runtime errors, with or without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BASE = 10**13
_FRACTION_DIGITS = 4


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if the total is 0."""
    return F.try_divide(part * 100.0, total)


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to a 38-digit decimal, for products that would overflow 64 bits."""
    return count.cast("decimal(38,0)")


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum(
        (condition.eqNullSafe(True).cast("int") for condition in conditions), F.lit(0)
    )


def is_non_constant(column: Column | str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value.

    Compares min and max because the computed variance of a constant column can exceed 0.
    """
    return F.min(column) < F.max(column)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact array sort key for a fraction, which must be between 0 and 1.

    Distinct fractions can round to the same double. Long division to 52 decimal places
    distinguishes all fractions with denominators below 10^25.
    """
    digits = []
    remainder = to_wide_decimal(numerator)
    for _ in range(_FRACTION_DIGITS):
        shifted = remainder * _FRACTION_BASE
        digits.append(F.call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return F.when(denominator > 0, F.array(*digits))
