"""Sales trends: monthly growth, quarters with year-to-date, weekdays, promotions, category share.

Each report aggregates order lines first and applies windows only to the aggregated
rows (a few per month), so no window ever sees raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.rounding import half_up, pct_half_up



def _year_month() -> list:
    """Stored (year, month) ascending, NULL first."""
    return [F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first()]


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Net revenue per stored (year, month) with month-on-month and year-on-year growth.

    The previous month and the same month last year are the rows 1 and 12 places earlier
    in (year, month) order: a missing month shifts both, as gaps are not filled. Growth
    is NULL when its base is missing or 0. Orders and customers are distinct counts.
    """
    monthly = sales.groupBy("order_year", "order_month").agg(
        F.sum("net_revenue").alias("net"),
        m.orders().alias("orders"),
        m.customers().alias("customers"),
        m.line_value(0).alias("avg_order_value"),
    )
    w = Window.orderBy(*_year_month())
    prev = F.lag("net", 1).over(w)
    last_year = F.lag("net", 12).over(w)
    return (
        monthly.select(
            "order_year",
            "order_month",
            half_up(F.col("net"), 0).alias("net_revenue"),
            "orders",
            "customers",
            "avg_order_value",
            half_up(prev, 0).alias("prev_month_revenue"),
            pct_half_up(F.col("net") - prev, prev, 2).alias("mom_growth_pct"),
            half_up(last_year, 0).alias("same_month_last_year"),
            pct_half_up(F.col("net") - last_year, last_year, 2).alias("yoy_growth_pct"),
        )
        .orderBy(*_year_month())
    )


MONTHLY_TREND_SQL = f"""
WITH monthly AS (
    SELECT order_year, order_month,
           sum(net_revenue) AS net,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers,
           {q.line_value_sql(0)} AS avg_order_value
    FROM retail_sales
    GROUP BY order_year, order_month
), lagged AS (
    SELECT *,
           lag(net, 1) OVER (ORDER BY order_year NULLS FIRST, order_month NULLS FIRST) AS prev,
           lag(net, 12) OVER (ORDER BY order_year NULLS FIRST, order_month NULLS FIRST) AS ly
    FROM monthly
)
SELECT order_year, order_month,
       {q.money_sql("net")} AS net_revenue,
       orders, customers, avg_order_value,
       {q.money_sql("prev")} AS prev_month_revenue,
       {q.pct_money_sql("net - prev", "prev")} AS mom_growth_pct,
       {q.money_sql("ly")} AS same_month_last_year,
       {q.pct_money_sql("net - ly", "ly")} AS yoy_growth_pct
FROM lagged
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST
"""


def quarterly_performance(sales: DataFrame) -> DataFrame:
    """Net revenue and profit per stored (year, quarter), with year-to-date and share of year.

    Quarters order as strings within a year. ``total_orders`` counts distinct orders.
    """
    quarterly = sales.groupBy("order_year", "order_quarter").agg(
        F.sum("net_revenue").alias("net"),
        F.sum("gross_profit").alias("profit"),
        m.margin_pct(2).alias("avg_margin_pct"),
        m.orders().alias("total_orders"),
    )
    year = Window.partitionBy("order_year")
    running = year.orderBy(F.col("order_quarter").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return quarterly.select(
        "order_year",
        "order_quarter",
        half_up(F.col("net"), 0).alias("quarterly_revenue"),
        half_up(F.col("profit"), 0).alias("quarterly_profit"),
        "avg_margin_pct",
        "total_orders",
        half_up(F.sum("net").over(running), 0).alias("ytd_revenue"),
        pct_half_up(F.col("net"), F.sum("net").over(year), 2).alias("pct_of_year_revenue"),
    ).orderBy(F.col("order_year").asc_nulls_first(), F.col("order_quarter").asc_nulls_first())


QUARTERLY_PERFORMANCE_SQL = f"""
WITH quarterly AS (
    SELECT order_year, order_quarter,
           sum(net_revenue) AS net,
           sum(gross_profit) AS profit,
           {q.margin_sql(2)} AS avg_margin_pct,
           count(DISTINCT order_id) AS total_orders
    FROM retail_sales
    GROUP BY order_year, order_quarter
), windowed AS (
    SELECT *,
           sum(net) OVER (PARTITION BY order_year ORDER BY order_quarter NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
           sum(net) OVER (PARTITION BY order_year) AS year_net
    FROM quarterly
)
SELECT order_year, order_quarter,
       {q.money_sql("net")} AS quarterly_revenue,
       {q.money_sql("profit")} AS quarterly_profit,
       avg_margin_pct, total_orders,
       {q.money_sql("ytd")} AS ytd_revenue,
       {q.pct_money_sql("net", "year_net")} AS pct_of_year_revenue
FROM windowed
ORDER BY order_year NULLS FIRST, order_quarter NULLS FIRST
"""


def weekday_pattern(sales: DataFrame) -> DataFrame:
    """Lines, net revenue, line value and rating per stored weekday label and computed day number.

    ``day_number`` comes from the date, Sunday = 1 to Saturday = 7; a label that disagrees
    with its date forms an extra group.
    """
    return (
        sales.groupBy("order_day_of_week", F.dayofweek("order_date").alias("day_number"))
        .agg(
            m.lines().alias("total_orders"),
            half_up(F.sum("net_revenue"), 0).alias("total_revenue"),
            m.line_value(0).alias("avg_order_value"),
            m.mean_of("rating", 2).alias("avg_rating"),
        )
        .orderBy(F.col("day_number").asc_nulls_first(), F.col("order_day_of_week").asc_nulls_first())
    )


WEEKDAY_PATTERN_SQL = f"""
SELECT order_day_of_week,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_number,
       count(order_id) AS total_orders,
       {q.money_sum_sql("net_revenue")} AS total_revenue,
       {q.line_value_sql(0)} AS avg_order_value,
       {q.mean_int_sql("rating", 2)} AS avg_rating
FROM retail_sales
GROUP BY order_day_of_week, dayofweek(order_date)
ORDER BY day_number NULLS FIRST
"""


def sale_event_impact(sales: DataFrame) -> DataFrame:
    """Volume, discount given, margin and return rate per promotion.

    ``avg_discount_pct`` is the plain mean of the discount fraction, not discount depth.
    """
    return (
        sales.groupBy("discount_event")
        .agg(
            m.lines().alias("total_orders"),
            F.sum("gross_revenue").alias("gross"),
            half_up(F.sum("discount_amt"), 0).alias("total_discount_given"),
            m.mean_of("discount_pct", 2, scale=100).alias("avg_discount_pct"),
            half_up(F.sum("gross_profit"), 0).alias("gross_profit"),
            m.margin_pct(2).alias("avg_margin_pct"),
            m.return_share(2).alias("return_rate_pct"),
        )
        .select(
            "discount_event",
            "total_orders",
            half_up(F.col("gross"), 0).alias("gross_revenue"),
            "total_discount_given",
            "avg_discount_pct",
            "gross_profit",
            "avg_margin_pct",
            "return_rate_pct",
        )
        .orderBy(F.col("gross_revenue").desc_nulls_last(), F.col("discount_event").asc_nulls_first())
    )


SALE_EVENT_IMPACT_SQL = f"""
SELECT discount_event,
       count(order_id) AS total_orders,
       {q.money_sum_sql("gross_revenue")} AS gross_revenue,
       {q.money_sum_sql("discount_amt")} AS total_discount_given,
       {q.ratio_sql(q.hugeint("sum(discount_pct) * 10000"), q.hugeint("100 * count(discount_pct)"), 2)}
           AS avg_discount_pct,
       {q.money_sum_sql("gross_profit")} AS gross_profit,
       {q.margin_sql(2)} AS avg_margin_pct,
       {q.return_share_sql(2)} AS return_rate_pct
FROM retail_sales
GROUP BY discount_event
ORDER BY gross_revenue DESC
"""


def category_monthly_share(sales: DataFrame) -> DataFrame:
    """Each category's gross revenue per stored month, its share of the month, and its year-to-date.

    Year-to-date runs over the category's months of the year in numeric order.
    """
    monthly = sales.groupBy("order_year", "order_month", "category").agg(F.sum("gross_revenue").alias("gross"))
    month = Window.partitionBy("order_year", "order_month")
    ytd = (
        Window.partitionBy("order_year", "category")
        .orderBy(F.col("order_month").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        "order_year",
        "order_month",
        "category",
        half_up(F.col("gross"), 0).alias("monthly_revenue"),
        pct_half_up(F.col("gross"), F.sum("gross").over(month), 2).alias("market_share_pct"),
        half_up(F.sum("gross").over(ytd), 0).alias("ytd_revenue"),
    ).orderBy(*_year_month(), F.col("monthly_revenue").desc_nulls_last())


CATEGORY_MONTHLY_SHARE_SQL = f"""
WITH monthly AS (
    SELECT order_year, order_month, category, sum(gross_revenue) AS gross
    FROM retail_sales
    GROUP BY order_year, order_month, category
), windowed AS (
    SELECT *,
           sum(gross) OVER (PARTITION BY order_year, order_month) AS month_gross,
           sum(gross) OVER (PARTITION BY order_year, category ORDER BY order_month NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
    FROM monthly
)
SELECT order_year, order_month, category,
       {q.money_sql("gross")} AS monthly_revenue,
       {q.pct_money_sql("gross", "month_gross")} AS market_share_pct,
       {q.money_sql("ytd")} AS ytd_revenue
FROM windowed
ORDER BY order_year NULLS FIRST, order_month NULLS FIRST, monthly_revenue DESC
"""
