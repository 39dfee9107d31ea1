"""Session settings and the shared work folder.

Jobs that write (landing, staging, warehouse tables, stream checkpoints) write
under the shared folder the cluster names in `spark.checkpoint.dir`, so that any
executor can read what another wrote and a lost executor never loses a table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every wayfarer session wants: adaptive execution for runtime join
# choice, partition coalescing and skew splitting; UTC for day arithmetic.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running aggregates kept without a watermark) lives in
    # RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName("wayfarer")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder); if the
    cluster names none, fall back to the warehouse folder, which is shared storage
    by definition on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/wayfarer/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder under the shared root if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/wayfarer/rdd-checkpoints")


def bounded_broadcast(df: DataFrame, max_rows: int, upper_bound: int | None = None) -> DataFrame:
    """Broadcast `df` only when it provably holds at most `max_rows` rows.

    `upper_bound`, when given, is a row bound known without computing `df` (for
    example the row count of the table it aggregates); within `max_rows` it
    settles the question at no cost.  Otherwise the check reads at most
    `max_rows + 1` rows of `df`.  Beyond the bound the frame is returned unhinted,
    so the join falls back to a shuffle join, which adaptive execution may still
    turn into a broadcast from measured sizes or split when skewed.
    """
    if upper_bound is not None and upper_bound <= max_rows:
        return F.broadcast(df)
    seen = df.limit(max_rows + 1).count()
    return F.broadcast(df) if seen <= max_rows else df


def run_together(tasks: dict[str, Callable[[], object]], max_parallel: int = 4) -> dict[str, object]:
    """Run independent Spark actions concurrently; return each result by name.

    Spark schedules jobs from several threads of one session side by side, so
    small independent writes share the cluster instead of queueing.  The first
    failure is raised once all started tasks have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
