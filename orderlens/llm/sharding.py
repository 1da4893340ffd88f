"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring; a row belongs to the first point at or after its own
place. Shards have a capacity, and rows that overflow a full shard continue clockwise to the
next point whose shard has room. Only the number of rows between neighbouring points, a
table as long as the ring, decides where the overflow goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir


@dataclass(frozen=True)
class Ring:
    """Sorted places of the points on the ring of 64-bit hashes, and the shard of each."""

    places: np.ndarray
    shards: np.ndarray

    @classmethod
    def build(cls, n_shards: int, points: int, seed: int = 11) -> Ring:
        """A ring on which the points of a shard don't depend on the number of shards."""
        draws = [np.random.default_rng([seed, shard]).integers(-(2**63), 2**63, points) for shard in range(n_shards)]
        places, shards = np.concatenate(draws), np.repeat(np.arange(n_shards), points)
        order = np.lexsort([shards, places])
        return cls(places[order], shards[order])

    def arc(self, place: Column) -> Column:
        """The number of the first point at or after ``place``, going round at the end."""
        places, n = self.places, len(self.places)

        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(np.searchsorted(places, batch.to_numpy()) % n, dtype="int32")

        return F.pandas_udf(find, "int")(place)


def even_capacities(n_rows: int, n_shards: int) -> list[int]:
    """Row counts that add up to ``n_rows`` and differ by one at most."""
    return [n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)]


def place_arcs(ring: Ring, counts: dict[int, int], capacities: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows as (arc, first row in the arc, rows, shard, first slot in the shard).

    Each shard first takes rows of its own arcs, clockwise, while it has room. What is left
    over goes on clockwise, arc by arc, to the next points whose shards have room.
    """
    free, used, runs, over = list(capacities), defaultdict(int), [], []

    def take(arc: int, first: int, rows: int, shard: int) -> int:
        taken = min(rows, free[shard])
        if taken:
            runs.append((arc, first, taken, shard, used[shard]))
            free[shard] -= taken
            used[shard] += taken
        return taken

    for arc in sorted(counts):
        taken = take(arc, 0, counts[arc], int(ring.shards[arc]))
        if taken < counts[arc]:
            over.append((arc, taken, counts[arc] - taken))
    for arc, first, rows in over:
        point = arc
        while rows:
            point = (point + 1) % len(ring.shards)
            taken = take(arc, first, rows, int(ring.shards[point]))
            first, rows = first + taken, rows - taken
    return runs


def assign_shards(rows: DataFrame, keys: Sequence[str], n_shards: int, points: int = 256) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Shards hold equally many rows, give or take one. ``keys`` place a row on the ring; rows
    equal in all of them, NULLs included, share a place and follow each other. Earlier
    columns ``shard`` and ``slot`` are replaced. The rows are stored once in the shared
    work folder, so that counting and placing see the same table.
    """
    spark = rows.sparkSession
    ring, folder = Ring.build(n_shards, points), fresh_work_dir(spark, "sharding")
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    rows.select(*own, F.xxhash64(*keys).alias("_place")).withColumn("_arc", ring.arc(F.col("_place"))).write.parquet(folder)
    placed = spark.read.parquet(folder)
    counts = {r["_arc"]: r["n"] for r in placed.groupBy("_arc").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = place_arcs(ring, counts, even_capacities(sum(counts.values()), n_shards))
    table = spark.createDataFrame(runs, "_arc int, first long, n long, shard int, slot long")
    per_arc = table.groupBy("_arc").agg(F.collect_list(F.struct("first", "n", "shard", "slot")).alias("_runs"))
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", *own)) - 1
    ranked = placed.withColumn("_rank", rank).join(F.broadcast(per_arc), "_arc")
    run = F.filter("_runs", lambda r: (F.col("_rank") >= r["first"]) & (F.col("_rank") < r["first"] + r["n"]))[0]
    return ranked.withColumn("_run", run).select(
        *own, F.col("_run.shard").alias("shard"), (F.col("_run.slot") + F.col("_rank") - F.col("_run.first")).alias("slot")
    )
