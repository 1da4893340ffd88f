"""What each filter of a chain removes, for every order in which the chain can run.

Documents count once per set of filters that they fail. Orders are numbered by their Lehmer
rank, which is their place in lexicographic order, so all orders that begin alike lie side by
side. The orders in which a failed set goes at one step are hence a few intervals of ranks:
counts are added where an interval begins, taken off where it ends, and one running sum over
the ranks gives the removals of every order.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir

CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"
COUNTS = ["n", "good", "toxic"]
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters_of(text: str) -> int:
    """The filters that a text fails, as bits: 1 short, 2 repetitive, 4 many capitals, 8 holds symbols of markup.

    Short: under 200 words. Repetitive: less than half of the words differ. Many capitals:
    over 3% of all characters are A-Z.
    """
    data = text.encode()
    words = data.split()
    failed = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    ]
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


def failed_text_filters(text: Column) -> Column:
    """``failed_filters_of`` for a column without NULL."""

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(failed_filters_of).astype("int32")

    return F.pandas_udf(judge, "int")(text)


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each language by the set of filters they fail.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic. Bit 16 of the
    mask marks a copy: its text equals that of a row with a smaller doc_id. A NULL text is an
    empty one, a NULL language an empty string, a NULL doc_id the smallest; of rows that share
    both text and smallest id, one is no copy. Rows without labels are neither good nor toxic.

    No row looks for its original: each text subtracts its first row from its copies, so a text
    with very many copies is added up where its rows are read.
    """
    text = F.coalesce("text", F.lit(""))
    checked = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_text_filters(text).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marked = checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    folder = fresh_work_dir(docs.sparkSession, "filter_audit")
    marked.groupBy("digest", "mask", "part").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("good").alias("good"),
        F.sum("toxic").alias("toxic"),
        F.min(F.struct("doc_id", "good", "toxic")).alias("first"),
    ).write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)

    copy = F.col("mask").bitwiseOR(F.lit(16)).alias("mask")
    first = texts.groupBy("digest").agg(F.min(F.struct("first.doc_id", "part", "mask", "first.good", "first.toxic")).alias("f"))
    first = first.select("f.part", "f.mask", F.lit(1).cast("long").alias("n"), "f.good", "f.toxic")
    taken_off = first.select("part", copy, *[(-F.col(c)).alias(c) for c in COUNTS])
    together = texts.select("part", copy, *COUNTS).union(taken_off).union(first)
    return together.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def removal_intervals(mask: int, n_filters: int) -> list[tuple[int, int, int]]:
    """(step, first rank, end rank) of all orders in which what fails the set ``mask`` goes at that step."""
    found = []

    def extend(unused: list[int], step: int, rank: int) -> None:
        span = factorial(len(unused) - 1)
        for place, number in enumerate(unused):
            start = rank + place * span
            if mask >> number & 1:
                found.append((step, start, start + span))
            elif len(unused) > 1:
                extend(unused[:place] + unused[place + 1 :], step + 1, start)

    extend(list(range(n_filters)), 0, 0)
    return found


def audit_orders(masks: np.ndarray, counts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order and step, from the counts (columns as in COUNTS) of each failed set."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    changes = np.zeros((len(COUNTS), n, len(orders) + 1), dtype=np.int64)
    for mask, count in zip(masks.tolist(), counts, strict=True):
        for step, start, end in removal_intervals(mask, n):
            changes[:, step, start] += count
            changes[:, step, end] -= count
    removed, good, toxic = changes.cumsum(axis=2)[:, :, :-1].transpose(0, 2, 1)
    fails = np.array([counts[masks >> k & 1 == 1, 0].sum() for k in range(n)])
    only = np.array([counts[masks == 1 << k, 0].sum() for k in range(n)])
    overall = np.array([removed[orders == k].sum() for k in range(n)])
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(filters[k] for k in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": only[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": overall[orders].ravel(),
        }
    )


def audit_filters(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes in every order, per part; bit k of a mask stands for the letter k of ``filters``.

    ``failures`` is as from ``count_failures``. Per part, order and step: documents kept after
    the step, removed by it, already gone though the filter would remove them, and failing no
    other filter; good and toxic documents removed; and the filter's removals summed over all
    orders, its fair share of the work. Every part has a row for each order and step. A part
    has one row per failed set, so it fits one task whatever the number of documents.
    """

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        result = audit_orders(rows["mask"].to_numpy(), rows[COUNTS].to_numpy(), filters)
        result.insert(0, "part", key[0])
        return result

    return failures.groupBy("part").applyInPandas(audit, AUDIT)
