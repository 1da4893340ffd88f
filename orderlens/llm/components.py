"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each (node, neighbour) pair with the least id among the node and its neighbours."""
    least = links.groupBy("node").agg(F.min("neighbour").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's least neighbour."""
    both = links.union(links.select("neighbour", "node"))
    pairs = _with_least_neighbour(both).filter("neighbour > node")
    return pairs.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the least of them."""
    pairs = _with_least_neighbour(links)
    kept = pairs.select("node", F.col("least").alias("neighbour"))
    moved = pairs.filter("neighbour > least").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
    return kept.union(moved)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a component being named by its least node.

    ``edges`` has two columns of whole numbers, in any direction; repeats and loops are
    allowed, rows with a NULL are left out. Large-star and small-star steps alternate until
    every node hangs directly from the least one. Each round is written to the shared work
    folder, so a lost executor costs one round at most. No component is gathered in a task.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    known = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    clean = known.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("neighbour"))
    folder, round_no, before = fresh_work_dir(spark, "components"), 0, None
    links = clean.distinct()
    while True:
        links.write.parquet(f"{folder}/{round_no}")
        links = spark.read.parquet(f"{folder}/{round_no}")
        apart = links.filter("node != neighbour")
        state = apart.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before, round_no = state, round_no + 1
        links = _small_star(_large_star(apart).distinct()).distinct()
    nodes = clean.select("node").union(clean.select("neighbour")).distinct()
    return nodes.join(apart.withColumnRenamed("neighbour", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
