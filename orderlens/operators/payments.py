"""Payments: revenue by method and status, and unpaid-revenue risk by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.rounding import half_up, pct_half_up

PAID = "Paid"


def payment_breakdown(sales: DataFrame) -> DataFrame:
    """Lines, revenue, line value and return share per (payment method, status as stored)."""
    return (
        sales.groupBy("payment_method", "payment_status")
        .agg(
            m.lines().alias("orders"),
            half_up(F.sum("gross_revenue"), 0).alias("revenue"),
            m.line_value(0).alias("avg_order_value"),
            m.return_share(2).alias("return_rate_pct"),
        )
        .orderBy(F.col("payment_method").asc_nulls_first(), F.col("orders").desc())
    )


PAYMENT_BREAKDOWN_SQL = f"""
SELECT payment_method, payment_status,
       count(order_id) AS orders,
       {q.money_sum_sql("gross_revenue")} AS revenue,
       {q.line_value_sql(0)} AS avg_order_value,
       {q.return_share_sql(2)} AS return_rate_pct
FROM retail_sales
GROUP BY payment_method, payment_status
ORDER BY payment_method, orders DESC
"""


def payment_risk_by_state(sales: DataFrame, status: str = PAID) -> DataFrame:
    """Per state, the share of lines and of revenue not paid, ranked by unpaid revenue share.

    A line is unpaid unless its status is exactly ``status``; NULL and other spellings are
    unpaid. The rank has gaps and puts NULL shares last.
    """
    unpaid = ~F.coalesce(F.col("payment_status") == status, F.lit(False))
    zero = F.lit(0).cast("decimal(12,2)")
    per_state = sales.groupBy("state").agg(
        m.lines().alias("total_lines"),
        F.count(F.when(unpaid, F.col("order_id"))).alias("unpaid_lines"),
        F.sum(F.when(unpaid, F.col("gross_revenue")).otherwise(zero)).alias("_unpaid_gross"),
        F.sum("gross_revenue").alias("_gross"),
    )
    share = F.col("_unpaid_gross") / F.nullif(F.col("_gross"), F.lit(0))
    return per_state.select(
        "state",
        "total_lines",
        "unpaid_lines",
        pct_half_up(F.col("unpaid_lines"), F.col("total_lines"), 2).alias("unpaid_line_pct"),
        half_up(F.coalesce(F.col("_unpaid_gross"), zero), 0).alias("unpaid_revenue"),
        pct_half_up(F.col("_unpaid_gross"), F.col("_gross"), 2).alias("unpaid_revenue_pct"),
        F.rank().over(Window.orderBy(share.desc_nulls_last())).alias("risk_rank"),
    ).orderBy("risk_rank")


PAYMENT_RISK_BY_STATE_SQL = f"""
WITH s AS (
    SELECT state,
           count(order_id) AS total_lines,
           count(CASE WHEN payment_status IS DISTINCT FROM 'Paid' THEN order_id END) AS unpaid_lines,
           coalesce(sum(CASE WHEN payment_status IS DISTINCT FROM 'Paid' THEN gross_revenue ELSE 0 END), 0)
               AS unpaid_gross,
           sum(gross_revenue) AS gross
    FROM retail_sales GROUP BY state
)
SELECT state, total_lines, unpaid_lines,
       {q.ratio_sql("100 * CAST(unpaid_lines AS HUGEINT)", "CAST(total_lines AS HUGEINT)", 2)} AS unpaid_line_pct,
       {q.money_sql("unpaid_gross")} AS unpaid_revenue,
       {q.pct_money_sql("unpaid_gross", "gross")} AS unpaid_revenue_pct,
       CAST(rank() OVER (ORDER BY unpaid_gross / nullif(gross, 0) DESC NULLS LAST) AS INTEGER) AS risk_rank
FROM s
ORDER BY risk_rank
"""
