"""Headline figures: the KPI strip and the revenue waterfall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.rounding import format_units, half_up, ratio_units

PAID = "Paid"


def business_kpis(sales: DataFrame, status: str = PAID) -> DataFrame:
    """Eleven headline figures over lines whose payment status is exactly ``status``.

    Every column is display text: digits grouped by commas and a fixed number of
    decimals after rounding half away from zero. "Orders" here counts lines, and the order
    value is the mean line revenue. NULL numbers give NULL text.
    """
    paid = sales.where(F.col("payment_status") == status)
    totals = paid.agg(
        m.lines().alias("lines"),
        m.customers().alias("custs"),
        F.sum("gross_revenue").alias("gross"),
        F.sum("net_revenue").alias("net"),
        F.sum("gross_profit").alias("profit"),
        F.sum("gross_margin_pct").alias("margin_sum"),
        F.count("gross_margin_pct").alias("margin_n"),
        F.count("gross_revenue").alias("gross_n"),
        F.sum("return_value").alias("returns"),
        F.sum("discount_amt").alias("discount"),
        m.list_revenue().alias("list_price"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum("delivery_days").alias("delivery_sum"),
        F.count("delivery_days").alias("delivery_n"),
    )
    crore = 10**7
    c = F.col
    return totals.select(
        format_units(c("lines"), 0).alias("total_orders"),
        format_units(c("custs"), 0).alias("unique_customers"),
        F.concat(format_units(ratio_units(c("gross"), crore, 2), 2), F.lit(" Cr")).alias("gross_revenue_cr"),
        F.concat(format_units(ratio_units(c("net"), crore, 2), 2), F.lit(" Cr")).alias("net_revenue_cr"),
        F.concat(format_units(ratio_units(c("profit"), crore, 2), 2), F.lit(" Cr")).alias("gross_profit_cr"),
        F.concat(format_units(ratio_units(c("margin_sum") * 100, c("margin_n"), 1), 1), F.lit("%")).alias(
            "avg_gross_margin"
        ),
        format_units(ratio_units(c("gross"), c("gross_n"), 0), 0).alias("avg_order_value"),
        F.concat(format_units(ratio_units(c("returns") * 100, c("gross"), 1), 1), F.lit("%")).alias("return_rate"),
        F.concat(format_units(ratio_units(c("discount") * 100, c("list_price"), 1), 1), F.lit("%")).alias(
            "avg_discount_depth"
        ),
        format_units(ratio_units(c("rating_sum"), c("rating_n"), 2), 2).alias("avg_rating"),
        F.concat(format_units(ratio_units(c("delivery_sum"), c("delivery_n"), 1), 1), F.lit(" days")).alias(
            "avg_delivery_days"
        ),
    )


def _fmt(num: str, den: str, digits: int, suffix: str = "") -> str:
    text = q.format_units_sql(q.units_sql(num, den, digits), digits)
    return f"{text} || '{suffix}'" if suffix else text


BUSINESS_KPIS_SQL = f"""
SELECT {q.format_units_sql(q.hugeint("count(order_id)"), 0)} AS total_orders,
       {q.format_units_sql(q.hugeint("count(DISTINCT customer_id)"), 0)} AS unique_customers,
       {_fmt(q.cents("sum(gross_revenue)"), "CAST(1000000000 AS HUGEINT)", 2, " Cr")} AS gross_revenue_cr,
       {_fmt(q.cents("sum(net_revenue)"), "CAST(1000000000 AS HUGEINT)", 2, " Cr")} AS net_revenue_cr,
       {_fmt(q.cents("sum(gross_profit)"), "CAST(1000000000 AS HUGEINT)", 2, " Cr")} AS gross_profit_cr,
       {_fmt(q.hugeint("sum(gross_margin_pct) * 10000"), q.hugeint("100 * count(gross_margin_pct)"), 1, "%")}
           AS avg_gross_margin,
       {_fmt(q.cents("sum(gross_revenue)"), q.hugeint("100 * count(gross_revenue)"), 0)} AS avg_order_value,
       {_fmt("100 * " + q.cents("sum(return_value)"), q.cents("sum(gross_revenue)"), 1, "%")} AS return_rate,
       {_fmt("100 * " + q.cents("sum(discount_amt)"), q.cents("sum(gross_revenue + discount_amt)"), 1, "%")}
           AS avg_discount_depth,
       {_fmt(q.hugeint("sum(rating)"), q.hugeint("count(rating)"), 2)} AS avg_rating,
       {_fmt(q.hugeint("sum(delivery_days)"), q.hugeint("count(delivery_days)"), 1, " days")} AS avg_delivery_days
FROM retail_sales
WHERE payment_status = 'Paid'
"""


def revenue_waterfall(sales: DataFrame) -> DataFrame:
    """List-price revenue down to net revenue and contribution margin, all rows, rounded to units.

    Stored net revenue and gross profit are used as given; contribution margin is gross
    profit less shipping, with returns not subtracted.
    """
    totals = sales.agg(
        m.list_revenue().alias("mrp"),
        F.sum("discount_amt").alias("disc"),
        F.sum("gross_revenue").alias("gross"),
        F.sum("return_value").alias("ret"),
        F.sum("net_revenue").alias("net"),
        F.sum("cogs").alias("cogs"),
        F.sum("shipping_cost").alias("ship"),
        F.sum("gross_profit").alias("profit"),
    )
    c = F.col
    return totals.select(
        half_up(c("mrp"), 0).alias("mrp_revenue"),
        half_up(c("disc"), 0).alias("total_discounts"),
        half_up(c("gross"), 0).alias("gross_revenue"),
        half_up(c("ret"), 0).alias("total_returns"),
        half_up(c("net"), 0).alias("net_revenue"),
        half_up(c("cogs"), 0).alias("total_cogs"),
        half_up(c("ship"), 0).alias("total_shipping_cost"),
        half_up(c("profit") - c("ship"), 0).alias("contribution_margin"),
    )


REVENUE_WATERFALL_SQL = f"""
SELECT {q.money_sql("sum(gross_revenue + discount_amt)")} AS mrp_revenue,
       {q.money_sum_sql("discount_amt")} AS total_discounts,
       {q.money_sum_sql("gross_revenue")} AS gross_revenue,
       {q.money_sum_sql("return_value")} AS total_returns,
       {q.money_sum_sql("net_revenue")} AS net_revenue,
       {q.money_sum_sql("cogs")} AS total_cogs,
       {q.money_sum_sql("shipping_cost")} AS total_shipping_cost,
       {q.money_sql("sum(gross_profit) - sum(shipping_cost)")} AS contribution_margin
FROM retail_sales
"""
