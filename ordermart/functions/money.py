"""Exact money arithmetic.

Money arrives as doubles holding two-decimal values.  Summing doubles makes half-cent
ties depend on the order of addition, so sums are taken over ``decimal(38, 10)`` (a
double's shortest decimal form converts exactly) and rounded half-up once at the end.
Means are rounded with exact integer division, never through a rounded intermediate.
Values of 1e28 and more do not fit that type. They are summed apart, as doubles, and added
to the result, which then has a double's precision. NaN stands for no value and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_value(c: str | Column) -> Column:
    """The value as an exact decimal; NaN and infinities become NULL."""
    return _col(c).try_cast(EXACT_TYPE)


def large_sum(c: str | Column) -> Column:
    """Aggregate: sum of the values too large for ``exact_sum`` (NULL when there are none)."""
    return F.sum(F.when(exact_value(c).isNull() & ~F.isnan(_col(c)), _col(c)))


def total_of(exact: Column, large: Column, places: int = 2) -> Column:
    """The rounded total of an ``exact_sum`` and a ``large_sum``, as a double."""
    rounded = round_decimal(exact, places)
    return F.when(large.isNull(), rounded).otherwise(F.coalesce(rounded, F.lit(0.0)) + large)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact decimal sum of the column (NULL when every value is NULL)."""
    return F.sum(exact_value(c))


def round_decimal(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half-up (away from zero) and return a double."""
    return F.round(c, places).cast("double")


def rounded_sum(c: str | Column, places: int = 2) -> Column:
    """Aggregate: exact sum rounded half-up to ``places`` decimals, as a double."""
    return total_of(exact_sum(c), large_sum(c), places)


def rounded_mean(c: str | Column, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, computed exactly and rounded half-up."""
    return mean_of_parts(exact_sum(c), exact_count(c), large_sum(c), places)


def exact_count(c: str | Column) -> Column:
    """Aggregate: how many values ``exact_sum`` and ``large_sum`` add up."""
    return F.count(F.when(~F.isnan(_col(c)), _col(c)))


def mean_of_parts(total: Column, count: Column, large: Column, places: int = 2) -> Column:
    """The exact mean ``total / count`` rounded half-up (away from zero), as a double.

    With exact sum ``s`` over ``k`` values the result is
    ``sign(s) * ((2 * |s| * 10^places + k) div (2 * k)) / 10^places``. The division is made exact by
    taking the remainder off first, since ``div`` would give a bigint and overflow. A
    ``large`` sum that is not NULL is added, and the mean is then a double's.  Partial sums and counts (for
    instance per order) can be added up first and passed here.
    """
    scale = 10 ** places
    twice, parts = F.abs(total) * F.lit(2 * scale) + count, count * F.lit(2)
    scaled = (twice - twice % parts) / parts
    exact = F.signum(total) * scaled.cast("double") / F.lit(float(scale))
    with_large = (F.coalesce(total.cast("double"), F.lit(0.0)) + large) / count
    return F.when(count > 0, F.when(large.isNull(), exact).otherwise(with_large))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Exact decimal ratio as a double, NULL when the denominator is NULL or zero."""
    return F.when(denominator != 0, (numerator / denominator).cast("double"))
