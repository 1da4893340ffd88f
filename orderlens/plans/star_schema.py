"""The wide sales table as a star schema: a slim fact table and three dimension tables.

Dashboards filter on customers, products and locations. Each distinct combination of a
dimension's columns is stored once under its own key, so joining the tables again gives
back exactly the rows of the sales table, also where an id is NULL or has several versions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schema import SALES_COLUMN_NAMES

FACTS = "sales_facts"
DIMENSIONS: dict[str, list[str]] = {
    "customer": ["customer_id", "customer_segment", "customer_age", "customer_gender"],
    "product": ["product_id", "category", "subcategory", "brand_tier"],
    "location": ["city_tier", "state", "channel", "store_id", "warehouse_id"],
}


class BrokenKeyError(ValueError):
    """A stored dimension repeats a key, or lacks one that the fact table uses."""


def _key(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of ``columns``; since hashes skip NULLs, the places of the NULLs are hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def _distinct_key(rows: DataFrame, columns: list[str]) -> Column:
    """A hash that differs for all ``rows``, which are distinct in ``columns``."""
    keys = (_key(columns, seed) for seed in count())
    return next(key for key in keys if rows.groupBy(key.alias("key")).count().where("count > 1").isEmpty())


def store_star_schema(sales: DataFrame, database: str) -> DataFrame:
    """Store the dimensions and the fact table in ``database``; returns them joined as the 46 sales columns.

    A key is a hash of its dimension's columns, so the fact table gets its keys without a join.
    Raises ``BrokenKeyError`` if the stored keys don't fit together.
    """
    spark, facts = sales.sparkSession, sales
    for name, columns in DIMENSIONS.items():
        dimension = sales.select(*columns).distinct()
        key = _distinct_key(dimension, columns)
        dimension.withColumn(f"{name}_key", key).write.saveAsTable(f"`{database}`.`dim_{name}`")
        facts = facts.withColumn(f"{name}_key", key).drop(*columns)
    facts.write.saveAsTable(f"`{database}`.`{FACTS}`")
    check_keys(spark.table(f"`{database}`.`{FACTS}`"), {n: spark.table(f"`{database}`.`dim_{n}`") for n in DIMENSIONS})
    return read_star_schema(sales, database)


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise ``BrokenKeyError`` if a key occurs twice in its dimension or a fact's key is missing there."""
    for name, dimension in dimensions.items():
        key = f"{name}_key"
        if not dimension.groupBy(key).count().where("count > 1").isEmpty():
            raise BrokenKeyError(f"a {key} occurs twice in its dimension")
        # A NULL key matches nothing, so it counts as missing.
        if not facts.select(key).distinct().join(dimension, key, "left_anti").isEmpty():
            raise BrokenKeyError(f"a {key} of the fact table is missing in its dimension")


def read_star_schema(sales: DataFrame, database: str) -> DataFrame:
    """The stored fact table joined with its dimensions, in the column order of the sales table."""
    spark = sales.sparkSession
    joined = spark.table(f"`{database}`.`{FACTS}`")
    for name in DIMENSIONS:
        joined = joined.join(spark.table(f"`{database}`.`dim_{name}`"), f"{name}_key")
    return joined.select(*SALES_COLUMN_NAMES)
