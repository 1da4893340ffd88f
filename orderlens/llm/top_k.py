"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and deviation. Two
such summaries bound the distance of the vectors from below, and so, with their lengths, the
inner product from above. Candidates are sifted with few long segments first, then with more
short ones; the survivors get their exact product. Queries go to the tasks in portions of a
bounded size, and every task keeps only the best candidates that it has seen for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir

SCORED = "query_id long, vec_id long, score long"
# Components of all queries sent at once: 32 MB.
PORTION = 2**22
QUERY_BLOCK = 1024
SEGMENTS = (4, 16)


def quantise(vector: Column, levels: int = 256) -> Column:
    """Each component x as floor(levels * x); NULL if the vector is NULL or a component is NULL, NaN or infinite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * levels))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite, whole)


def segment_summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` equal parts, scaled so that their product bounds the inner product.

    The squared distance of two vectors is at least the sum over segments of
    length * ((difference of means)² + (difference of deviations)²).
    """
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
    scale = np.sqrt([p.shape[1] for p in parts])
    means, deviations = np.stack([p.mean(axis=1) for p in parts], 1), np.stack([p.std(axis=1) for p in parts], 1)
    return np.hstack([means * scale, deviations * scale])


class BestSoFar:
    """The ``k`` best candidates seen so far for each of several queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.levels = [segment_summary(vectors, s) for s in SEGMENTS if s < vectors.shape[1]]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), dtype=np.int64)

    def meet(self, c_ids: np.ndarray, c: np.ndarray) -> None:
        """Compare every query with a block of candidates."""
        levels = [segment_summary(c, s) for s in SEGMENTS if s < c.shape[1]]
        for start in range(0, len(self.ids), QUERY_BLOCK):
            block = slice(start, start + QUERY_BLOCK)
            bounds = self.levels[0][block] @ levels[0].T if levels else self.vectors[block] @ c.T
            bounds[self.ids[block, None] == c_ids] = -np.inf
            # Scores are whole numbers, so half of one covers the rounding of a bound.
            hopeful = bounds.max(axis=1) >= self.scores[block].min(axis=1) - 0.5
            for row in np.flatnonzero(hopeful):
                self._improve(start + row, bounds[row], levels[1:], c_ids, c)

    def _improve(self, row: int, bounds: np.ndarray, levels: list[np.ndarray], c_ids: np.ndarray, c: np.ndarray) -> None:
        query, k = self.vectors[row], self.scores.shape[1]
        least = self.scores[row].min()
        if len(c) > k:
            # The k candidates with the best bounds give a score that the answer must reach.
            start = np.argpartition(-bounds, k - 1)[:k]
            if np.isfinite(bounds[start]).all():
                least = max(least, (c[start] @ query).min())
        left = np.flatnonzero((bounds >= least - 0.5) & (bounds > -np.inf))
        for own, others in zip(self.levels[1:], levels, strict=True):
            left = left[others[left] @ own[row] >= least - 0.5]
        scores = np.concatenate([self.scores[row], c[left] @ query])
        ids = np.concatenate([self.found[row], c_ids[left]])
        best = np.lexsort((ids, -scores))[:k]
        self.scores[row], self.found[row] = scores[best], ids[best]

    def rows(self) -> pd.DataFrame:
        """One row per query and candidate kept."""
        row, place = np.nonzero(np.isfinite(self.scores))
        scores = self.scores[row, place].astype(np.int64)
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[row, place], "score": scores})


def _by_length(table: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, ids and vectors, for each length of vector."""
    for length, rows in table.groupby(table["vector"].map(len)):
        yield length, rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)


def _search(queries, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best candidates of a task for each of the broadcast ``queries``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {length: BestSoFar(ids, vectors, k) for length, ids, vectors in _by_length(queries.value)}
        for batch in batches:
            for length, ids, vectors in _by_length(batch):
                if length in best:
                    best[length].meet(ids, vectors)
        for kept in best.values():
            yield kept.rows()

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, portion: int = PORTION) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best vectors for each query.

    Both tables hold vec_id and vector (whole numbers). A query never finds its own vec_id;
    vectors are compared only with those of their own length; NULL vectors and rows without
    a vec_id take no part. Scores are exact as long as they stay under 2^53. Repeated
    candidates each take a rank; a repeated query is answered once.

    The vectors are stored once, spread evenly over tasks, and read once for every
    ``portion`` components of queries, so neither table is ever copied through a shuffle.
    """

    def usable(table: DataFrame) -> DataFrame:
        known = table.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
        return known.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")

    spark = vectors.sparkSession
    folder = fresh_work_dir(spark, "top_k")
    usable(vectors).repartition(F.monotonically_increasing_id()).write.parquet(f"{folder}/vectors")
    usable(queries).distinct().write.parquet(f"{folder}/queries")
    candidates, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    portions = -(-(asked.agg(F.sum(F.size("vector"))).first()[0] or 0) // portion)
    spark.createDataFrame([], SCORED).write.parquet(f"{folder}/scored")
    for number in range(portions):
        part = asked.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(portions)) == number)
        sent = spark.sparkContext.broadcast(part.toArrow().to_pandas())
        candidates.mapInPandas(_search(sent, k), SCORED).write.mode("append").parquet(f"{folder}/scored")
        sent.destroy()
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = spark.read.schema(SCORED).parquet(f"{folder}/scored").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
