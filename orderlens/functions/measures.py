"""Business measures over order lines, defined once and reused by every report.

All are aggregate expressions for ``agg``. "Lines" are rows with an order id; most reports
call them orders. "Line value" is the mean line revenue, which reports call order value.
Money stays in exact decimals until the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.rounding import mean_half_up, pct_half_up, ratio_half_up


def lines() -> Column:
    """Rows with a non-NULL order id."""
    return F.count("order_id")


def orders() -> Column:
    """Distinct non-NULL order ids."""
    return F.count_distinct("order_id")


def customers() -> Column:
    """Distinct non-NULL customer ids."""
    return F.count_distinct("customer_id")


def total(column: str) -> Column:
    """Exact sum of a column; NULL when every value is NULL."""
    return F.sum(column)


def margin_pct(digits: int = 2) -> Column:
    """100 × the unweighted mean of ``gross_margin_pct``, rounded."""
    return mean_half_up(F.col("gross_margin_pct"), digits, scale=100)


def line_value(digits: int = 0) -> Column:
    """Mean line revenue, rounded."""
    return mean_half_up(F.col("gross_revenue"), digits)


def mean_of(column: str, digits: int, scale: int = 1) -> Column:
    """``scale`` × the mean of a column, rounded from the exact mean."""
    return mean_half_up(F.col(column), digits, scale=scale)


def return_share(digits: int = 2) -> Column:
    """Returned value as a percentage of gross revenue."""
    return pct_half_up(F.sum("return_value"), F.sum("gross_revenue"), digits)


def list_revenue() -> Column:
    """List-price revenue: gross plus discount, over rows where both are present."""
    return F.sum(F.col("gross_revenue") + F.col("discount_amt"))


def discount_depth(digits: int) -> Column:
    """Discount given as a percentage of list-price revenue."""
    return pct_half_up(F.sum("discount_amt"), list_revenue(), digits)


def millions(value: Column, digits: int = 2) -> Column:
    """A money amount in millions, rounded."""
    return ratio_half_up(value, 10**6, digits)
