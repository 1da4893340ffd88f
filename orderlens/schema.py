"""The typed 46-column order-line table that every job reads or writes.

One row is one order line. Nothing is enforced: every column is nullable, repeated
rows and repeated line ids are legal, and jobs never deduplicate implicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Load schema of the sales table, in file order: (column, type, maximum characters for strings).
SALES_COLUMNS: list[tuple[str, str, int | None]] = [
    ("order_id", "string", 15),
    ("order_line_id", "string", 15),
    ("order_date", "date", None),
    ("order_year", "int", None),
    ("order_month", "int", None),
    ("order_quarter", "string", 5),
    ("order_day_of_week", "string", 15),
    ("order_week_number", "int", None),
    ("customer_id", "string", 12),
    ("customer_segment", "string", 20),
    ("customer_age", "int", None),
    ("customer_gender", "string", 10),
    ("loyalty_tier", "string", 15),
    ("loyalty_points_earned", "int", None),
    ("loyalty_points_redeemed", "int", None),
    ("city_tier", "string", 10),
    ("state", "string", 30),
    ("channel", "string", 25),
    ("store_id", "string", 10),
    ("warehouse_id", "string", 10),
    ("product_id", "string", 10),
    ("category", "string", 25),
    ("subcategory", "string", 30),
    ("brand_tier", "string", 20),
    ("unit_price", "decimal(12,2)", None),
    ("quantity", "int", None),
    ("discount_event", "string", 25),
    ("discount_pct", "decimal(6,4)", None),
    ("discount_amt", "decimal(12,2)", None),
    ("selling_price", "decimal(12,2)", None),
    ("gross_revenue", "decimal(12,2)", None),
    ("cogs", "decimal(12,2)", None),
    ("gross_profit", "decimal(12,2)", None),
    ("gross_margin_pct", "decimal(6,4)", None),
    ("shipping_mode", "string", 20),
    ("shipping_cost", "decimal(10,2)", None),
    ("dispatch_days", "int", None),
    ("delivery_days", "int", None),
    ("return_flag", "int", None),
    ("return_reason", "string", 30),
    ("return_value", "decimal(12,2)", None),
    ("net_revenue", "decimal(12,2)", None),
    ("payment_method", "string", 20),
    ("payment_status", "string", 15),
    ("rating", "int", None),
    ("nps_score", "int", None),
]

SALES_COLUMN_NAMES: list[str] = [name for name, _, _ in SALES_COLUMNS]



def spark_type(dtype: str) -> T.DataType:
    """The Spark type for a type name used in SALES_COLUMNS."""
    if dtype.startswith("decimal("):
        precision, scale = dtype[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {"string": T.StringType(), "int": T.IntegerType(), "date": T.DateType(), "bigint": T.LongType()}[dtype]


SALES_SCHEMA = T.StructType([T.StructField(name, spark_type(dtype), True) for name, dtype, _ in SALES_COLUMNS])

# Loyalty tiers from lowest to highest; values outside this list rank below the first.
LOYALTY_TIERS: list[str] = ["Bronze", "Silver", "Gold", "Platinum"]


def conform_sales(df: DataFrame) -> DataFrame:
    """Select the 46 sales columns by name, in load order, cast to the load types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in SALES_COLUMNS])


def tier_rank(col: Column) -> Column:
    """0 for values outside the tier list, 1..4 from Bronze to Platinum; NULL stays NULL."""
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, tier in enumerate(LOYALTY_TIERS, start=1):
        expr = expr.when(col == tier, F.lit(i))
    return expr.otherwise(F.lit(0))
