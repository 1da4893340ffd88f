"""Helpers that write DuckDB SQL text for the reference queries kept beside each report.

Each report module holds a plain SQL statement stating what the report returns; tests run
it in DuckDB over the same tables and compare. DuckDB turns decimal division and ``avg``
into doubles, so rounded ratios are written as integer arithmetic on ``HUGEINT`` values
in a common unit (cents for money), which rounds exactly half away from zero.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A money (scale 2) expression as an exact integer count of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def hugeint(expr: str) -> str:
    """An integer expression widened to HUGEINT."""
    return f"CAST(({expr}) AS HUGEINT)"


def ratio_sql(num: str, den: str, digits: int) -> str:
    """``num / den`` (both HUGEINT expressions) rounded half away from zero to ``digits``, as DOUBLE."""
    scale = 10**digits
    return (
        f"(CAST(sign({num}) * sign(nullif({den}, 0)) * "
        f"((2 * abs({num}) * {scale} + abs({den})) // (2 * abs(nullif({den}, 0)))) AS DOUBLE) / {scale})"
    )


def money_sql(expr: str, digits: int = 0) -> str:
    """A money sum (scale 2) rounded half away from zero to ``digits`` decimals, as DOUBLE."""
    return ratio_sql(cents(expr), "CAST(100 AS HUGEINT)", digits)


# Measures over the sales table, in the DuckDB dialect.
LINES_SQL = "count(order_id)"


def money_sum_sql(column: str, digits: int = 0) -> str:
    """Sum of a money column rounded to ``digits``."""
    return money_sql(f"sum({column})", digits)


def millions_sql(sum_expr: str, digits: int = 2) -> str:
    """A money sum in millions, rounded."""
    return ratio_sql(cents(sum_expr), "CAST(100000000 AS HUGEINT)", digits)


def margin_sql(digits: int = 2) -> str:
    """100 × mean gross_margin_pct, rounded."""
    return ratio_sql(hugeint("sum(gross_margin_pct) * 10000"), hugeint("100 * count(gross_margin_pct)"), digits)


def line_value_sql(digits: int = 0) -> str:
    """Mean gross_revenue, rounded."""
    return ratio_sql(cents("sum(gross_revenue)"), hugeint("100 * count(gross_revenue)"), digits)


def mean_int_sql(column: str, digits: int, factor: int = 1) -> str:
    """factor × mean of an integer column, rounded."""
    return ratio_sql(hugeint(f"{factor} * sum({column})"), hugeint(f"count({column})"), digits)


def pct_money_sql(part: str, whole: str, digits: int = 2) -> str:
    """100 × part / whole for two money expressions, rounded."""
    return ratio_sql(f"100 * {cents(part)}", cents(whole), digits)


def return_share_sql(digits: int = 2) -> str:
    """100 × sum(return_value) / sum(gross_revenue), rounded."""
    return pct_money_sql("sum(return_value)", "sum(gross_revenue)", digits)


def depth_sql(digits: int) -> str:
    """100 × discount / list-price revenue, rounded."""
    return pct_money_sql("sum(discount_amt)", "sum(gross_revenue + discount_amt)", digits)


def format_units_sql(units: str, digits: int) -> str:
    """Signed integer units of 10^-digits as text with comma-grouped digits and ``digits`` decimals."""
    scale = 10**digits
    whole = f"format('{{:,}}', abs({units}) // {scale})"
    text = f"(CASE WHEN {units} < 0 THEN '-' ELSE '' END || {whole}"
    if digits:
        text += f" || '.' || lpad(CAST(abs({units}) % {scale} AS VARCHAR), {digits}, '0')"
    return text + ")"


def units_sql(num: str, den: str, digits: int) -> str:
    """``num / den`` rounded half away from zero, as signed integer units of 10^-digits."""
    scale = 10**digits
    return (
        f"(sign({num}) * sign(nullif({den}, 0)) * "
        f"((2 * abs({num}) * {scale} + abs({den})) // (2 * abs(nullif({den}, 0)))))"
    )
