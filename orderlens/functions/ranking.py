"""Ranks over a whole table without funnelling it through one task.

A rank with ties is 1 + the number of rows with a strictly better value. Values are
first collapsed to their frequencies, range-partitioned in rank order, and prefix-summed
within each partition; the partitions' own totals (one row each) give each partition its
offset. Only those per-partition totals, bounded by the partition count, are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import work_root


def rank_with_ties(df: DataFrame, value: str, descending: bool, out: str) -> DataFrame:
    """``df`` with ``out`` = rank of ``value`` over all rows (ties share the lowest rank).

    ``value`` must not be NULL.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    # Both uses below must see the same ranges, so the ranged rows are stored once.
    work_root(df.sparkSession)
    ranged = freq.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per partition: a bounded side, small enough to broadcast.
    totals = ranged.groupBy("_pid").agg(F.sum("_cnt").alias("_part"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(out)
    )
    return df.join(ranks, value)
