"""Exact order statistics per group without gathering a group's values in one task.

A group's k-th smallest value is found from value frequencies. An approximate quantile
sketch first brackets the answer in a narrow band of values; only the frequencies inside
the band are ranked with a window, offset by the exact count of rows below the band. A
group whose band misses the answer (the sketch's error bound failed) is ranked over all
its values instead, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.keys import join_on_keys

SKETCH_ACCURACY = 10000


def lower_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    q: float,
    out: str,
    accuracy: int = SKETCH_ACCURACY,
    position=None,
) -> DataFrame:
    """Per group of ``keys``, the smallest non-NULL ``value`` whose ascending position is at least ceil(q × n).

    With q = 0.5 this is the lower median. ``position``, a function of the group size
    column, may give the wanted 1-based position exactly instead (it should lie near
    q × n, where the sketch looks first). NULL keys form a group. Returns ``keys`` +
    ``out``; groups without values are absent.
    """
    rows = df.where(F.col(value).isNotNull())
    freq = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    margin = 4.0 / accuracy
    band = [max(q - margin, 0.0), min(q + margin, 1.0)]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, band, accuracy).alias("_band"),
    )
    stats = stats.select(
        *keys,
        (position(F.col("_n")) if position else F.ceil(F.col("_n") * F.lit(q))).cast("bigint").alias("_k"),
        F.col("_band")[0].alias("_lo"),
        F.col("_band")[1].alias("_hi"),
    )
    v = F.col(value)
    tagged = join_on_keys(freq, stats, keys).withColumn(
        "_zone", F.when(v < F.col("_lo"), -1).when(v > F.col("_hi"), 1).otherwise(0)
    )
    check = tagged.groupBy(*keys).agg(
        F.sum(F.when(F.col("_zone") == -1, F.col("_cnt")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_zone") == 0, F.col("_cnt")).otherwise(0)).alias("_inside"),
        F.first("_k").alias("_kk"),
    )
    check = check.select(
        *keys,
        "_below",
        ((F.col("_below") < F.col("_kk")) & (F.col("_below") + F.col("_inside") >= F.col("_kk"))).alias("_ok"),
    )
    candidates = (
        join_on_keys(tagged, check, keys)
        .where(~F.col("_ok") | (F.col("_zone") == 0))
        .withColumn("_offset", F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)))
    )
    w = Window.partitionBy(*keys).orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("_cum", F.col("_offset") + F.sum("_cnt").over(w))
    hit = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_cnt") < F.col("_k")))
    return hit.select(*keys, v.alias(out))


def kth_smallest(df: DataFrame, value: str, q: float, position: Column | None = None,
                 accuracy: int = SKETCH_ACCURACY) -> Column:
    """The value at 1-based ascending ``position`` over the whole table, as a scalar subquery.

    ``position`` is an expression over scalar subqueries (default ceil(q × n) over the
    non-NULL values); it should lie near q × n, where the sketch brackets first. Only the
    band of values around that rank is ranked with a window; if the bracket misses, all
    values are ranked instead, so the answer is exact either way.
    """
    rows = df.where(F.col(value).isNotNull())
    v = F.col(value)
    margin = 4.0 / accuracy
    band = F.percentile_approx(value, [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy)
    n = rows.agg(F.count(F.lit(1))).scalar()
    k = position if position is not None else F.ceil(n * F.lit(q))
    lo = rows.agg(band[0]).scalar()
    hi = rows.agg(band[1]).scalar()
    below = rows.agg(F.count(F.when(v < lo, 1))).scalar()
    inside = rows.agg(F.count(F.when((v >= lo) & (v <= hi), 1))).scalar()
    ok = (below < k) & (below + inside >= k)
    freq = rows.where(~ok | ((v >= lo) & (v <= hi))).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = F.when(ok, below).otherwise(F.lit(0)) + F.sum("_cnt").over(
        Window.orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = freq.withColumn("_cum", cum)
    hit = ranked.where((F.col("_cum") >= k) & (F.col("_cum") - F.col("_cnt") < k))
    return hit.agg(F.min(v)).scalar()
