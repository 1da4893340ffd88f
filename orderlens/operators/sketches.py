"""Approximate answers for dashboards: distinct counts, quantiles, heavy hitters and shared customers.

Each is a single aggregation whose per-partition state is a small mergeable sketch
(HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for quantiles, theta sketches
for sets of customers), so the shuffle carries sketches rather than rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.audits import CANONICAL_CHANNEL, standardize_sales_labels

# Relative standard deviation asked of the distinct-count sketch (1%, well inside a 5% bound).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10000
QUANTILES: list[float] = [0.50, 0.90, 0.99]
# Log2 of the customers that a set sketch keeps: 16,384, for a standard error under 1% of a union.
SET_SIZE_LOG2 = 14


def approx_monthly_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and orders per stored month, with the exact line count."""
    return sales.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.count("order_id").alias("lines"),
    )


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of line revenue per category, with exact line counts.

    Each percentile is an actual line revenue of the category whose rank is within
    1/accuracy of the exact rank.
    """
    rows = sales.where(F.col("gross_revenue").isNotNull())
    q = F.percentile_approx("gross_revenue", QUANTILES, accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all lines that name a product, approximately.

    One aggregation counts the lines and keeps a frequent-items sketch of 20,000 counters,
    whose counts are off by less than 0.01% of the lines. The cut lies a tenth below
    ``min_share``, so no product over it is missed.
    """
    found = sales.where(F.col("product_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(product_id, {int(1.25 / min_share)}, 20000)").alias("top"),
    )
    products = found.select("total", F.inline("top").alias("product_id", "approx_lines"))
    return products.where(F.col("approx_lines") >= F.col("total") * F.lit(0.9 * min_share)).select(
        "product_id",
        "approx_lines",
        (F.col("approx_lines") * 100.0 / F.col("total")).alias("share_pct"),
    )


def daily_customer_sets(sales: DataFrame) -> DataFrame:
    """(order_date, state, channel, customers): a sketch of the customers of each day, state and channel.

    Stored once, these rows answer for any days, states and channels: ``theta_union_agg`` adds
    up their sets, and sets can be intersected or subtracted. Channels have their standard
    spellings; rows without customer, date, state or channel are left out.
    """
    known = standardize_sales_labels(sales).select("order_date", "state", "channel", "customer_id").dropna()
    return known.groupBy("order_date", "state", "channel").agg(F.theta_sketch_agg("customer_id", SET_SIZE_LOG2).alias("customers"))


def channel_customer_overlap(customer_sets: DataFrame) -> DataFrame:
    """Customers that two channels share per state and year, estimated from ``daily_customer_sets`` alone.

    Per pair of channels with any customer: those in either, in both, and only in the first or
    the second.
    """
    channels = sorted(CANONICAL_CHANNEL)
    of_channel = [
        F.theta_union_agg(F.when(F.col("channel") == channel, F.col("customers")), SET_SIZE_LOG2).alias(f"in_{k}")
        for k, channel in enumerate(channels)
    ]
    yearly = customer_sets.groupBy("state", F.year("order_date").alias("order_year")).agg(*of_channel)
    pairs = F.array(
        *[
            F.struct(F.lit(channels[a]).alias("channel_1"), F.lit(channels[b]).alias("channel_2"), F.col(f"in_{a}").alias("a"), F.col(f"in_{b}").alias("b"))
            for a, b in combinations(range(len(channels)), 2)
        ]
    )

    def size(customers: Column) -> Column:
        return F.theta_sketch_estimate(customers).cast("double")

    return (
        yearly.select("state", "order_year", F.inline(pairs))
        .select(
            "state",
            "order_year",
            "channel_1",
            "channel_2",
            size(F.theta_union("a", "b", SET_SIZE_LOG2)).alias("in_either"),
            size(F.theta_intersection("a", "b")).alias("in_both"),
            size(F.theta_difference("a", "b")).alias("only_1"),
            size(F.theta_difference("b", "a")).alias("only_2"),
        )
        .where("in_either > 0")
    )
