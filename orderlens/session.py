"""Session settings and the shared work folder that jobs write checkpoints and tables to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for hour windows and dates, adaptive execution for
# skewed keys and right-sized shuffles, stream state on local disk instead of the heap.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "orderlens") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def open_files_per_task(spark: SparkSession, files: int) -> Iterator[None]:
    """Tasks of the writes in this ``with`` block keep up to ``files`` partition folders open at once.

    Only a task with more folders than that sorts its rows by folder, which for wide rows
    would take more disk than the table itself.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, to shared storage that every executor can reach. When a
    local session names none, a fresh folder under the session's warehouse is registered as
    the context's checkpoint folder (the setting itself cannot change once the session
    runs).
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(f"{warehouse.rstrip('/')}/_orderlens_work/{uuid.uuid4().hex}")
        root = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder path under the shared work root for one run of one job."""
    return f"{work_root(spark)}/orderlens/{purpose}/{uuid.uuid4().hex}"
