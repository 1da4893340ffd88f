"""Which categories are bought together: across a customer's orders, and within one order.

Line pairs are never materialised. Lines are first counted per (customer, order,
category) or collapsed to an order's set of categories; pairs are then formed between
those counts, so the work per customer or order is bounded by the number of categories,
however many lines a hot customer or order holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import sql_text as q
from orderlens.functions.rounding import pct_half_up, ratio_half_up


def _pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` and ``right`` that share ``on`` with left category < right category."""
    a = left.select(*on, F.col("category").alias("category_1"), F.col("n").alias("n1"))
    b = right.select(*on, F.col("category").alias("category_2"), F.col("n").alias("n2"))
    return a.join(b, on).where(F.col("category_1") < F.col("category_2"))


def category_affinity(sales: DataFrame) -> DataFrame:
    """Category pairs one customer bought in different orders, with line-pair counts and support.

    ``co_occurrence`` counts pairs of lines of one customer, from different orders, with
    categories a < b, so repeated rows multiply. It equals the customer's line counts in a
    and b multiplied, minus the same product within each single order. Support divides by
    all distinct customers of the table and can exceed 100%.
    """
    rows = sales.where(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("category").isNotNull()
    )
    per_order = rows.groupBy("customer_id", "order_id", "category").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_order.groupBy("customer_id", "category").agg(F.sum("n").alias("n"))
    across = (
        _pairs(per_customer, per_customer, ["customer_id"])
        .groupBy("category_1", "category_2")
        .agg(F.sum(F.col("n1") * F.col("n2")).alias("_all"))
    )
    within = (
        _pairs(per_order, per_order, ["customer_id", "order_id"])
        .groupBy("category_1", "category_2")
        .agg(F.sum(F.col("n1") * F.col("n2")).alias("_same"))
    )
    customers = sales.agg(F.count_distinct("customer_id")).scalar()
    counted = across.join(within, ["category_1", "category_2"], "left").select(
        "category_1",
        "category_2",
        (F.col("_all") - F.coalesce(F.col("_same"), F.lit(0))).cast("bigint").alias("co_occurrence"),
    )
    return (
        counted.where(F.col("co_occurrence") > 0)
        .select("*", pct_half_up(F.col("co_occurrence"), customers, 4).alias("support_pct"))
        .orderBy(F.col("co_occurrence").desc())
    )


CATEGORY_AFFINITY_SQL = f"""
WITH rows AS (
    SELECT customer_id, order_id, category FROM retail_sales
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND category IS NOT NULL
), per_order AS (
    SELECT customer_id, order_id, category, count(*) AS n FROM rows GROUP BY ALL
), per_customer AS (
    SELECT customer_id, category, sum(n) AS n FROM per_order GROUP BY ALL
), across AS (
    SELECT a.category AS category_1, b.category AS category_2, sum(a.n * b.n) AS total
    FROM per_customer a JOIN per_customer b ON a.customer_id = b.customer_id AND a.category < b.category
    GROUP BY ALL
), within AS (
    SELECT a.category AS category_1, b.category AS category_2, sum(a.n * b.n) AS same
    FROM per_order a JOIN per_order b
      ON a.customer_id = b.customer_id AND a.order_id = b.order_id AND a.category < b.category
    GROUP BY ALL
), counted AS (
    SELECT category_1, category_2, CAST(total - coalesce(same, 0) AS BIGINT) AS co_occurrence
    FROM across LEFT JOIN within USING (category_1, category_2)
)
SELECT category_1, category_2, co_occurrence,
       {q.ratio_sql("100 * CAST(co_occurrence AS HUGEINT)",
                    "(SELECT CAST(count(DISTINCT customer_id) AS HUGEINT) FROM retail_sales)", 4)} AS support_pct
FROM counted
WHERE co_occurrence > 0
ORDER BY co_occurrence DESC
"""


def _baskets(sales: DataFrame) -> DataFrame:
    """Each distinct set of non-NULL categories found in an order, with the number of such orders."""
    known = sales.where(F.col("order_id").isNotNull() & F.col("category").isNotNull())
    sets = known.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    return sets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))


def _later(category: str) -> Column:
    """One row for each category of the basket that comes after ``category``."""
    return F.explode(F.filter("basket", lambda other: other > F.col(category)))


def same_order_category_pairs(sales: DataFrame) -> DataFrame:
    """Category pairs bought in the same order, counted by orders, with support, confidence and lift.

    N is the number of orders. Ratios are rounded half away from zero to six decimals.
    """
    baskets = _baskets(sales).select("basket", "n", F.explode("basket").alias("category_1"))
    pairs = (
        baskets.select("n", "category_1", _later("category_1").alias("category_2"))
        .groupBy("category_1", "category_2")
        .agg(F.sum("n").alias("orders_together"))
    )
    holding = baskets.groupBy(F.col("category_1").alias("category")).agg(F.sum("n").alias("holding"))
    # One row per category: a small, bounded side for the joins below.
    h1 = holding.select(F.col("category").alias("category_1"), F.col("holding").alias("_h1"))
    h2 = holding.select(F.col("category").alias("category_2"), F.col("holding").alias("_h2"))
    total = sales.agg(F.count_distinct("order_id")).scalar()
    together = F.col("orders_together")
    return (
        pairs.join(h1, "category_1")
        .join(h2, "category_2")
        .select(
            "category_1",
            "category_2",
            "orders_together",
            pct_half_up(together, total, 6).alias("support_pct"),
            ratio_half_up(together, F.col("_h1"), 6).alias("confidence_1_to_2"),
            ratio_half_up(_wide(together) * total, _wide(F.col("_h1")) * F.col("_h2"), 6).alias("lift"),
        )
    )


def _wide(count: Column) -> Column:
    """A count whose product with another count can't overflow."""
    return count.cast("decimal(15,0)")


SAME_ORDER_CATEGORY_PAIRS_SQL = f"""
WITH baskets AS (
    SELECT DISTINCT order_id, category FROM retail_sales WHERE order_id IS NOT NULL AND category IS NOT NULL
), pairs AS (
    SELECT a.category AS category_1, b.category AS category_2, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY ALL
), holding AS (
    SELECT category, count(*) AS h FROM baskets GROUP BY category
), total AS (
    SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS n FROM retail_sales
)
SELECT category_1, category_2, orders_together,
       {q.ratio_sql("100 * CAST(orders_together AS HUGEINT)", "n", 6)} AS support_pct,
       {q.ratio_sql("CAST(orders_together AS HUGEINT)", "CAST(h1.h AS HUGEINT)", 6)} AS confidence_1_to_2,
       {q.ratio_sql("CAST(orders_together AS HUGEINT) * n", "CAST(h1.h AS HUGEINT) * h2.h", 6)} AS lift
FROM pairs
JOIN holding h1 ON h1.category = pairs.category_1
JOIN holding h2 ON h2.category = pairs.category_2
CROSS JOIN total
"""


def frequent_category_sets(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of two or three categories found together in at least ``min_support`` of orders.

    Exact Apriori over the distinct baskets, each weighing as many orders as hold it: pairs are
    counted first, and only baskets holding a frequent pair are extended to triples, since every
    subset of a frequent set is frequent.
    """
    baskets = _baskets(sales).select("basket", "n", F.explode("basket").alias("c1"))
    total = sales.agg(F.count_distinct("order_id")).scalar()
    enough = F.col("orders") >= F.lit(Decimal(str(min_support))) * total
    basket_pairs = baskets.select("*", _later("c1").alias("c2"))
    pair_counts = basket_pairs.groupBy("c1", "c2").agg(F.sum("n").alias("orders")).where(enough)
    frequent_pairs = pair_counts.select("c1", "c2")
    triples = (
        basket_pairs.join(frequent_pairs, ["c1", "c2"], "left_semi")
        .select("n", "c1", "c2", _later("c2").alias("c3"))
        .join(frequent_pairs.select(F.col("c1").alias("c2"), F.col("c2").alias("c3")), ["c2", "c3"], "left_semi")
        .join(frequent_pairs.select("c1", F.col("c2").alias("c3")), ["c1", "c3"], "left_semi")
        .groupBy("c1", "c2", "c3")
        .agg(F.sum("n").alias("orders"))
        .where(enough)
    )
    sets2 = pair_counts.select(F.array("c1", "c2").alias("items"), F.lit(2).alias("size"), "orders")
    sets3 = triples.select(F.array("c1", "c2", "c3").alias("items"), F.lit(3).alias("size"), "orders")
    return sets2.unionByName(sets3).select(
        "items", "size", "orders", ratio_half_up(F.col("orders"), total, 6).alias("support")
    )


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH baskets AS (
    SELECT DISTINCT order_id, category FROM retail_sales WHERE order_id IS NOT NULL AND category IS NOT NULL
), total AS (SELECT CAST(count(DISTINCT order_id) AS HUGEINT) AS n FROM retail_sales),
pairs AS (
    SELECT [a.category, b.category] AS items, 2 AS size, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL
), triples AS (
    SELECT [a.category, b.category, c.category] AS items, 3 AS size, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
    JOIN baskets c ON a.order_id = c.order_id AND b.category < c.category GROUP BY ALL
), sets AS (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
SELECT items, CAST(size AS INTEGER) AS size, orders,
       {q.ratio_sql("CAST(orders AS HUGEINT)", "n", 6)} AS support
FROM sets CROSS JOIN total
WHERE orders * 100 >= n
"""
