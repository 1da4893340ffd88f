"""Joins and picks on grouping keys where NULL is a key value like any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the result keeps one copy of each key column."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def most_frequent(counts: DataFrame, keys: list[str], value: str, count_col: str, out: str) -> DataFrame:
    """Per group, the ``value`` with the largest count; ties to the smallest value, NULL sorting first.

    ``counts`` holds one row per (keys, value). The pick is a plain aggregate (``min`` of a
    struct), so Spark combines it map-side and no group is ranked in one task.
    """
    return counts.groupBy(*keys).agg(most_frequent_value(value, count_col).alias(out))


def most_frequent_value(value: str, count_col: str) -> Column:
    """Aggregate: the ``value`` with the largest ``count_col``; ties to the smallest value, NULL first."""
    return F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value).alias("v")))["v"]


def ranked_struct(*cols: Column) -> Column:
    """A struct whose natural ordering is the given columns in turn."""
    return F.struct(*cols)
