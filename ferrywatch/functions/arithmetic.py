"""Rounding, percentage and sum expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrywatch.functions.logic import ColumnOrName, as_column


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even at the given number of decimals, using double-precision arithmetic.

    Flags compare rounded rates, so the last digit matters. Spark's ``round`` and ``bround`` convert
    to decimal and resolve near-ties differently: they round the double 1.015 to 1.02, while this gives 1.01.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return F.rint(as_column(value) * scale) / scale + 0.0


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``numerator / denominator * 100``, optionally rounded; null if the denominator is zero."""
    percentage = F.try_divide(numerator, denominator) * 100
    return percentage if decimals is None else round_half_even(percentage, decimals)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change rounded to one decimal; null if ``previous`` is zero."""
    return round_half_even((F.try_divide(current, previous) - 1) * 100, 1)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate each column with ``sum_or_zero``, keeping its name."""
    return [sum_or_zero(name).alias(name) for name in names]


def stddev_or_null(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null if the group has fewer than two distinct values."""
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value))
