"""Channels and geography: omnichannel scorecard, state growth, city tiers, pivots and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as m
from orderlens.functions import sql_text as q
from orderlens.functions.keys import join_on_keys, most_frequent_value
from orderlens.functions.quantiles import lower_quantile
from orderlens.functions.rounding import half_up, pct_half_up, ratio_half_up


def channel_performance(sales: DataFrame) -> DataFrame:
    """Per channel: customers, lines, revenue, line value, margin, discount depth, returns, delivery, rating, share."""
    per_channel = sales.groupBy("channel").agg(
        m.customers().alias("unique_customers"),
        m.lines().alias("total_orders"),
        F.sum("gross_revenue").alias("gross"),
        m.line_value(0).alias("avg_order_value"),
        m.margin_pct(2).alias("avg_margin_pct"),
        m.discount_depth(2).alias("discount_rate_pct"),
        m.return_share(2).alias("return_rate_pct"),
        m.mean_of("delivery_days", 1).alias("avg_delivery_days"),
        m.mean_of("rating", 2).alias("avg_rating"),
    )
    everyone = Window.partitionBy()
    return per_channel.select(
        "channel",
        "unique_customers",
        "total_orders",
        m.millions(F.col("gross")).alias("revenue_mn"),
        "avg_order_value",
        "avg_margin_pct",
        "discount_rate_pct",
        "return_rate_pct",
        "avg_delivery_days",
        "avg_rating",
        pct_half_up(F.col("gross"), F.sum("gross").over(everyone), 2).alias("channel_revenue_share_pct"),
    ).orderBy(F.col("revenue_mn").desc_nulls_last())


CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel,
       count(DISTINCT customer_id) AS unique_customers,
       count(order_id) AS total_orders,
       {q.millions_sql("sum(gross_revenue)")} AS revenue_mn,
       {q.line_value_sql(0)} AS avg_order_value,
       {q.margin_sql(2)} AS avg_margin_pct,
       {q.depth_sql(2)} AS discount_rate_pct,
       {q.return_share_sql(2)} AS return_rate_pct,
       {q.mean_int_sql("delivery_days", 1)} AS avg_delivery_days,
       {q.mean_int_sql("rating", 2)} AS avg_rating,
       {q.pct_money_sql("sum(gross_revenue)", "sum(sum(gross_revenue)) OVER ()")} AS channel_revenue_share_pct
FROM retail_sales
GROUP BY channel
ORDER BY revenue_mn DESC
"""


def state_growth(sales: DataFrame, year: int = 2024) -> DataFrame:
    """State net revenue for the three years ending ``year``, growth over the prior year, and rank.

    Every state in any year appears; a year without revenue shows 0. The rank (with gaps)
    uses the unrounded revenue of ``year``, highest first.
    """
    years = [year - 2, year - 1, year]
    per_state_year = sales.groupBy("state", "order_year").agg(F.sum("net_revenue").alias("net"))
    zero = F.lit(0).cast("decimal(22,2)")
    per_state = per_state_year.groupBy("state").agg(
        *[F.sum(F.when(F.col("order_year") == y, F.col("net")).otherwise(zero)).alias(f"_r{y}") for y in years]
    )
    # A year whose sums are all NULL contributes 0, as "no revenue".
    per_state = per_state.select("state", *[F.coalesce(F.col(f"_r{y}"), zero).alias(f"_r{y}") for y in years])
    cur, prev = F.col(f"_r{year}"), F.col(f"_r{year - 1}")
    return per_state.select(
        "state",
        *[half_up(F.col(f"_r{y}"), 0).alias(f"rev_{y}") for y in years],
        pct_half_up(cur - prev, prev, 2).alias(f"yoy_growth_pct_{year}"),
        F.rank().over(Window.orderBy(cur.desc())).alias(f"rev_rank_{year}"),
    ).orderBy(f"rev_rank_{year}", F.col("state").asc_nulls_first())


STATE_GROWTH_SQL = f"""
WITH per_state_year AS (
    SELECT state, order_year, sum(net_revenue) AS net FROM retail_sales GROUP BY state, order_year
), per_state AS (
    SELECT state,
           coalesce(sum(CASE WHEN order_year = 2022 THEN net ELSE 0 END), 0) AS r22,
           coalesce(sum(CASE WHEN order_year = 2023 THEN net ELSE 0 END), 0) AS r23,
           coalesce(sum(CASE WHEN order_year = 2024 THEN net ELSE 0 END), 0) AS r24
    FROM per_state_year GROUP BY state
)
SELECT state,
       {q.money_sql("r22")} AS rev_2022,
       {q.money_sql("r23")} AS rev_2023,
       {q.money_sql("r24")} AS rev_2024,
       {q.pct_money_sql("r24 - r23", "r23")} AS yoy_growth_pct_2024,
       CAST(rank() OVER (ORDER BY r24 DESC) AS INTEGER) AS rev_rank_2024
FROM per_state
ORDER BY rev_rank_2024
"""


def city_tier_channel(sales: DataFrame) -> DataFrame:
    """Lines, revenue in millions, line value and return share per (city tier, channel)."""
    return (
        sales.groupBy("city_tier", "channel")
        .agg(
            m.lines().alias("orders"),
            m.millions(F.sum("gross_revenue")).alias("revenue_mn"),
            m.line_value(0).alias("avg_order_value"),
            m.return_share(2).alias("return_rate_pct"),
        )
        .orderBy(F.col("city_tier").asc_nulls_first(), F.col("revenue_mn").desc_nulls_last())
    )


CITY_TIER_CHANNEL_SQL = f"""
SELECT city_tier, channel,
       count(order_id) AS orders,
       {q.millions_sql("sum(gross_revenue)")} AS revenue_mn,
       {q.line_value_sql(0)} AS avg_order_value,
       {q.return_share_sql(2)} AS return_rate_pct
FROM retail_sales
GROUP BY city_tier, channel
ORDER BY city_tier, revenue_mn DESC
"""

PIVOT_YEARS: list[int] = [2020, 2021, 2022, 2023, 2024]


def channel_year_pivot(sales: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Gross revenue in millions per channel, one column per year; NULL where a channel sold nothing.

    The year list is fixed up front, so the pivot needs no job to discover its columns.
    Rows of other years add nothing, but their channels still get a row.
    """
    per_cell = sales.groupBy("channel", "order_year").agg(F.sum("gross_revenue").alias("gross"))
    pivoted = per_cell.groupBy("channel").pivot("order_year", years).agg(F.first("gross"))
    out = pivoted.select(
        "channel", *[m.millions(F.col(str(y))).alias(str(y)) for y in years]
    )
    return out.orderBy(F.col(str(years[-1])).desc_nulls_last())


CHANNEL_YEAR_PIVOT_SQL = (
    "WITH per_cell AS (SELECT channel, order_year, sum(gross_revenue) AS gross "
    "FROM retail_sales GROUP BY channel, order_year) SELECT channel, "
    + ", ".join(
        f'{q.millions_sql(f"sum(CASE WHEN order_year = {y} THEN gross END)")} AS "{y}"' for y in PIVOT_YEARS
    )
    + ' FROM per_cell GROUP BY channel ORDER BY "2024" DESC'
)


def revenue_rollup_state_channel_year(sales: DataFrame) -> DataFrame:
    """Lines and revenue by (state, channel, year) with subtotals for each prefix and a grand total.

    ``level`` is the number of grouping columns, so a NULL key is told apart from a
    subtotal. One shuffle computes every level (Spark's rollup expands rows map-side).
    """
    rolled = sales.rollup("state", "channel", "order_year").agg(
        F.grouping_id().alias("_gid"),
        m.lines().alias("lines"),
        half_up(F.sum("gross_revenue"), 2).alias("gross_revenue"),
        half_up(F.sum("net_revenue"), 2).alias("net_revenue"),
    )
    # grouping_id sets one bit per rolled-up column: 0 = all three keys, 1, 3, then 7 = grand total.
    gid = F.col("_gid")
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "state",
        "channel",
        "order_year",
        "lines",
        "gross_revenue",
        "net_revenue",
    )


REVENUE_ROLLUP_STATE_CHANNEL_YEAR_SQL = f"""
SELECT CAST(CASE grouping(state, channel, order_year) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       state, channel, order_year,
       count(order_id) AS lines,
       {q.money_sql("sum(gross_revenue)", 2)} AS gross_revenue,
       {q.money_sql("sum(net_revenue)", 2)} AS net_revenue
FROM retail_sales
GROUP BY ROLLUP (state, channel, order_year)
"""


def delivery_performance(sales: DataFrame) -> DataFrame:
    """Per (shipping mode, state): lines, mean and exact lower-median delivery days, slowest, dispatch, cost."""
    rows = sales.where(F.col("delivery_days").isNotNull())
    keys = ["shipping_mode", "state"]
    summary = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        m.mean_of("delivery_days", 2).alias("mean_delivery_days"),
        F.max("delivery_days").alias("max_delivery_days"),
        m.mean_of("dispatch_days", 2).alias("mean_dispatch_days"),
        half_up(F.sum("shipping_cost"), 2).alias("shipping_cost"),
    )
    median = lower_quantile(rows, keys, "delivery_days", 0.5, "median_delivery_days")
    return join_on_keys(summary, median, keys, "left").select(
        *keys,
        "lines",
        "mean_delivery_days",
        F.col("median_delivery_days").cast("int").alias("median_delivery_days"),
        "max_delivery_days",
        "mean_dispatch_days",
        "shipping_cost",
    )


DELIVERY_PERFORMANCE_SQL = f"""
SELECT shipping_mode, state,
       count(*) AS lines,
       {q.mean_int_sql("delivery_days", 2)} AS mean_delivery_days,
       CAST(quantile_disc(delivery_days, 0.5) AS INTEGER) AS median_delivery_days,
       max(delivery_days) AS max_delivery_days,
       {q.mean_int_sql("dispatch_days", 2)} AS mean_dispatch_days,
       {q.money_sql("sum(shipping_cost)", 2)} AS shipping_cost
FROM retail_sales
WHERE delivery_days IS NOT NULL
GROUP BY shipping_mode, state
"""


def order_basket_stats(sales: DataFrame) -> DataFrame:
    """True order-level basket size and value per channel, as opposed to per-line averages.

    Lines are first summed per order; an order's channel is the one on most of its rows
    (ties to the smallest, NULL first). The median order value is the exact lower median.
    """
    rows = sales.where(F.col("order_id").isNotNull())
    # One scan: lines and revenue per (order, channel), then per order the totals and the
    # channel on most rows. Both steps combine map-side, so a huge order is no hot task.
    per_order_channel = rows.groupBy("order_id", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross_revenue").alias("value"),
    )
    orders = per_order_channel.groupBy("order_id").agg(
        F.sum("n").alias("lines"),
        F.sum("value").cast("decimal(22,2)").alias("order_value"),
        most_frequent_value("channel", "n").alias("channel"),
    )
    summary = orders.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        ratio_half_up(F.sum("lines"), F.count(F.lit(1)), 2).alias("mean_lines"),
        ratio_half_up(F.sum("order_value"), F.count("order_value"), 2).alias("mean_order_value"),
        F.max("lines").alias("max_lines"),
    )
    median = lower_quantile(orders, ["channel"], "order_value", 0.5, "median_order_value")
    return join_on_keys(summary, median, ["channel"], "left").select(
        "channel",
        "orders",
        "mean_lines",
        "mean_order_value",
        F.col("median_order_value").cast("decimal(22,2)").alias("median_order_value"),
        "max_lines",
    )
