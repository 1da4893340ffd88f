"""Exact half-away-from-zero rounding of ratios, kept inside Spark's JVM expressions.

Reports show shares, means and growth rates rounded to a fixed number of decimals.
Spark's decimal division and ``avg`` round their own result to six decimals first, so a
later ``round`` can be off by one unit at ties. Here the ratio is rounded once, from the
exact operands, with integral division (``div``), which is exact on decimals and longs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x: Column | int) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def ratio_half_up(num: Column | int, den: Column | int, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    NULL when either side is NULL or ``den`` is 0. ``num`` and ``den`` may be integers or
    decimals of any scale; the quotient is never rounded before the final step.
    """
    return ratio_units(num, den, digits).cast("double") / F.lit(10**digits)


def ratio_units(num: Column | int, den: Column | int, digits: int) -> Column:
    """``num / den`` rounded half away from zero, as a long count of 10^-digits units."""
    scale = 10**digits
    n = _col(num)
    d = F.nullif(_col(den), F.lit(0))
    # Decimal factors widen whole numbers, so that large counts don't overflow 64 bits.
    units = F.call_function("div", F.abs(n) * F.lit(Decimal(2 * scale)) + F.abs(d), F.abs(d) * F.lit(Decimal(2)))
    return F.when((n < 0) != (d < 0), -units).otherwise(units)


def format_units(units: Column, digits: int) -> Column:
    """Units of 10^-digits as display text: digits grouped by commas, exactly ``digits`` decimals."""
    exact = units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-digits))
    return F.format_number(exact, digits)


def half_up(value: Column, digits: int) -> Column:
    """A decimal or integer rounded half away from zero, as a double (NULL stays NULL)."""
    return F.round(value, digits).cast("double")


def mean_half_up(value: Column, digits: int, scale: int = 1) -> Column:
    """``scale`` × the mean of the non-NULL values, rounded half away from zero from the exact mean.

    An aggregate expression: use it inside ``agg``. NULL when every value is NULL.
    """
    total = F.sum(value) if scale == 1 else F.sum(value) * scale
    return ratio_half_up(total, F.count(value), digits)


def pct_half_up(part: Column, whole: Column, digits: int) -> Column:
    """100 × part / whole, rounded half away from zero; NULL over a zero or NULL base."""
    return ratio_half_up(part * 100, whole, digits)


def truncating_mean(value: Column) -> Column:
    """Integer mean that truncates toward zero, like an integer ``AVG`` in many SQL engines."""
    return F.call_function("div", F.sum(value), F.nullif(F.count(value), F.lit(0)))
