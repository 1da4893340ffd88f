"""Load audits: row counts, profiles, NULL counts and repeated line ids.

The audits only report; later reports read the same uncleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_when(condition) -> F.Column:
    """Rows meeting ``condition``; NULL (not 0) on an empty table, like a SUM of CASE."""
    return F.sum(F.when(condition, 1).otherwise(0))


def row_count(sales: DataFrame) -> DataFrame:
    """All rows, repeats and all-NULL rows included; 0 on an empty table."""
    return sales.agg(F.count(F.lit(1)).alias("total_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM retail_sales"


def quality_profile(sales: DataFrame) -> DataFrame:
    """Row and distinct counts, date range, and counts of suspicious rows, in one pass."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
        _count_when(F.col("gross_revenue") < 0).alias("negative_revenue"),
        _count_when(F.col("quantity") <= 0).alias("zero_qty_rows"),
        _count_when(F.col("customer_id").isNull()).alias("null_customers"),
    )


QUALITY_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       min(order_date) AS earliest_date,
       max(order_date) AS latest_date,
       CAST(sum(CASE WHEN gross_revenue < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_revenue,
       CAST(sum(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_qty_rows,
       CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customers
FROM retail_sales
"""

_NULL_AUDIT = [
    ("null_date", "order_date"),
    ("null_customer", "customer_id"),
    ("null_revenue", "gross_revenue"),
    ("null_category", "category"),
    ("null_payment", "payment_status"),
    ("null_return", "return_flag"),
]


def null_audit(sales: DataFrame) -> DataFrame:
    """NULL counts in six key columns; empty strings are values, not NULLs."""
    return sales.agg(*[_count_when(F.col(col).isNull()).alias(name) for name, col in _NULL_AUDIT])


NULL_AUDIT_SQL = (
    "SELECT "
    + ", ".join(f"CAST(sum(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {name}" for name, col in _NULL_AUDIT)
    + " FROM retail_sales"
)


def duplicate_lines(sales: DataFrame) -> DataFrame:
    """Line ids held by more than one row; repeated NULL ids report as one NULL id."""
    return (
        sales.groupBy("order_line_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


DUPLICATE_LINES_SQL = """
SELECT order_line_id, count(*) AS cnt
FROM retail_sales
GROUP BY order_line_id
HAVING count(*) > 1
"""
