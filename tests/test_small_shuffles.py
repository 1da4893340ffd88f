"""Steps that leave most rows of a large table where they are, and still return every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparing import bag
from orderlens.functions.bitmap import NUMBERS, ROWS, bitmap, keep_marked, split_by_partner
from orderlens.operators.audits import exact_duplicate_removal, sales_table_diff
from orderlens.plans import star_schema
from orderlens.schema import SALES_SCHEMA


def test_rows_without_partner_bypass_the_join(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 10 > 0, F.concat(F.lit("L"), "id")).alias("line"), "id")
    named, others = split_by_partner(rows, spark.createDataFrame([("L1",), ("L1999",), (None,)], "line string"), "line")
    found = {r["line"] for r in named.collect()}
    assert {"L1", "L1999"} <= found and None not in found and len(found) < 10
    assert bag(named.unionByName(others).collect()) == bag(rows.collect())


def test_tables_are_read_twice_to_tell_their_difference(spark, tmp_path):
    for name in ("old", "new"):
        spark.createDataFrame([], SALES_SCHEMA).write.parquet(f"{tmp_path}/{name}")
    old, new = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("old", "new"))
    # Without adaptive execution, the plan shows steps that are computed once and used again.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = sales_table_diff(old, new)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Each table is read once to hash its rows, and once for the columns of changed lines.
    assert plan.count("FileScan") == 4


def test_any_hash_has_a_place_in_the_bitmap(spark):
    keys = [0, -1, 1, 2**63 - 1, -(2**63), ROWS * NUMBERS * 64, -ROWS * NUMBERS * 64 - 5]
    hashes = spark.createDataFrame([(k,) for k in keys], "key long")
    assert bag(keep_marked(hashes, "key", bitmap(hashes, "key")).collect()) == bag(hashes.collect())
    others = spark.createDataFrame([(2,), (-2,), (None,)], "key long")
    assert keep_marked(others, "key", bitmap(hashes, "key")).count() == 0


def test_repeats_without_a_line_id_are_removed(spark):
    rows = [{"order_id": "a"}, {"order_id": "a"}, {"order_line_id": "x"}, {"order_line_id": "x"}, {"order_line_id": "y"}]
    sales = spark.createDataFrame([tuple(r.get(f.name) for f in SALES_SCHEMA) for r in rows], SALES_SCHEMA)
    assert exact_duplicate_removal(sales).count() == 3


def test_keys_tell_nulls_in_different_columns_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, None)], "x string, y string")
    assert rows.select(star_schema._distinct_key(rows, ["x", "y"])).distinct().count() == 3
