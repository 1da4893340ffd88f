"""A stored sales summary that follows the corrections to order lines without being built anew.

The summary is stored once for the uncorrected table. Every batch of correction messages then
looks up only the lines that it names, takes off what they counted for before and adds what
they count for now. Distinct customers need more than signed sums, so the rows of each
customer in each group are kept as a log of signed counts: a customer leaves a group with
the last of their rows.

A line's state depends only on its latest messages, and each batch writes to folders of its
own number. So neither the order of messages, nor copies of them, nor a batch that runs again
after a stop changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.keys import join_on_keys
from orderlens.operators import corrections
from orderlens.streaming.batch_log import batch_path, read_log, run_to_completion, write_batch
from orderlens.streaming.jobs import LATEST_SCHEMA, MONEY_SUM

GROUP = ["order_year", "order_month", "category", "channel", "payment_status"]
CUSTOMER = [*GROUP, "customer_id"]
TOTALS = ["lines", "gross_revenue", "net_revenue", "return_value", "returned_lines"]
FACTS = [*CUSTOMER, "order_line_id", "order_id", "gross_revenue", "net_revenue", "return_value", "return_flag"]
UNCORRECTED = -1

_GROUP_FIELDS = [T.StructField(c, T.IntegerType() if c in ("order_year", "order_month") else T.StringType()) for c in GROUP]
_PRESENCE = T.StructType([*_GROUP_FIELDS, T.StructField("customer_id", T.StringType()), T.StructField("rows", T.LongType())])
_SUMMARY = T.StructType(
    [
        *_GROUP_FIELDS,
        T.StructField("rows", T.LongType()),
        T.StructField("customers", T.LongType()),
        *[T.StructField(c, T.LongType() if "lines" in c else MONEY_SUM) for c in TOTALS],
    ]
)


def _customer_totals(sales: DataFrame, sign: int = 1) -> DataFrame:
    """Rows and totals per group and customer, times ``sign``."""
    totals = sales.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("lines"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("gross_revenue", "net_revenue", "return_value")],
        F.count_if(F.col("return_flag") == 1).alias("returned_lines"),
    )
    return totals.select(*CUSTOMER, *[(F.col(c) * sign).cast(totals.schema[c].dataType).alias(c) for c in ("rows", *TOTALS)])


def _added(parts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums of ``values`` per key, NULL a key value like any other, in their own types."""
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in values])


def _store(changed: DataFrame, root: str, batch_id: int) -> None:
    """Store the summary after the signed ``changed`` totals per group and customer are added."""
    spark = changed.sparkSession
    write_batch(changed, root, "changed", batch_id)
    changed = spark.read.schema(changed.schema).parquet(batch_path(root, "changed", batch_id))
    moved = changed.where((F.col("rows") != 0) & F.col("customer_id").isNotNull()).select(*CUSTOMER, "rows")
    known = read_log(spark, root, "presence", _PRESENCE).where(F.col("batch_id") < batch_id).drop("batch_id")
    before = _added(join_on_keys(known, moved.select(*CUSTOMER), CUSTOMER, "left_semi"), CUSTOMER, ["rows"])
    was = before.select(*CUSTOMER, F.col("rows").alias("was"), F.lit(0).cast("long").alias("change"))
    both = was.unionByName(moved.select(*CUSTOMER, F.lit(0).cast("long").alias("was"), F.col("rows").alias("change")))
    now = _added(both, CUSTOMER, ["was", "change"])
    came = (F.col("was") + F.col("change") > 0).cast("long") - (F.col("was") > 0).cast("long")

    nothing = {f.name: F.lit(0).cast(f.dataType).alias(f.name) for f in _SUMMARY if f.name not in GROUP}
    parts = now.select(*GROUP, *[came.alias(c) if c == "customers" else nothing[c] for c in nothing])
    parts = parts.unionByName(changed.select(*GROUP, *[nothing[c] if c == "customers" else F.col(c) for c in nothing]))
    if batch_id > UNCORRECTED:
        parts = parts.unionByName(read_summary(spark, root, batch_id).select(*_SUMMARY.names))
    summary = _added(parts, GROUP, list(nothing)).where(F.col("rows") > 0)
    write_batch(moved, root, "presence", batch_id)
    write_batch(summary.coalesce(1), root, "summary", batch_id)


def read_summary(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """The stored summary after the last batch, or after the last one before ``before_batch``."""
    log = read_log(spark, root, "summary", _SUMMARY)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id").eqNullSafe(last)).drop("batch_id")


def keep_sales_summary(sales: DataFrame, changes_stream: DataFrame, root: str) -> DataFrame:
    """Keep the summary of ``sales`` under ``root`` correct while correction messages stream in; returns it.

    One row per stored year, month, category, channel and payment status (NULLs group
    together): lines with an order id, distinct customers, exact money sums with NULL as 0,
    and returned rows. It equals the summary of ``apply_line_changes`` over all messages so
    far; a group without rows has no row. ``sales`` is the table before any correction and
    must be the same at every restart.
    """
    spark, facts = sales.sparkSession, sales.select(*FACTS)
    if read_log(spark, root, "summary", _SUMMARY).isEmpty():
        _store(_customer_totals(facts), root, UNCORRECTED)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(corrections.latest_changes(batch), root, "latest", batch_id)
        latest = spark.read.schema(LATEST_SCHEMA).parquet(batch_path(root, "latest", batch_id))
        write_batch(facts.join(latest, "order_line_id", "left_semi").select(*FACTS), root, "touched", batch_id)
        touched = spark.read.schema(facts.schema).parquet(batch_path(root, "touched", batch_id))
        log = read_log(spark, root, "latest", LATEST_SCHEMA).where(F.col("batch_id") < batch_id).drop("batch_id")
        earlier = corrections.merge_latest(log.join(latest, "order_line_id", "left_semi"))
        current = corrections.merge_latest(earlier.unionByName(latest))
        off = _customer_totals(corrections.apply_latest(touched, earlier), sign=-1)
        on = _customer_totals(corrections.apply_latest(touched, current))
        _store(_added(off.unionByName(on), CUSTOMER, ["rows", *TOTALS]), root, batch_id)

    run_to_completion(changes_stream, f"{root}/checkpoint", on_batch, output_mode="append")
    return read_summary(spark, root).select(*GROUP, "lines", "customers", *TOTALS[1:])


SALES_SUMMARY_SQL = f"""
WITH corrected AS ({corrections.APPLY_LINE_CHANGES_SQL})
SELECT order_year, order_month, category, channel, payment_status,
       count(order_id) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(22,2)) AS net_revenue,
       CAST(coalesce(sum(return_value), 0) AS DECIMAL(22,2)) AS return_value,
       count(*) FILTER (WHERE return_flag = 1) AS returned_lines
FROM corrected
GROUP BY order_year, order_month, category, channel, payment_status
"""
