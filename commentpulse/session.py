"""Spark session settings the engine relies on, and its shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings applied to sessions this package creates. The decoder needs
# duplicate JSON keys to keep their last value; the rest is adaptive execution
# with skew handling and a disk-backed state store for streams.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stream state (windows held for the watermark delay) lives off-heap and
    # spills to local disk, checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # Let adaptive execution coalesce the partitions of persisted intermediates.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def adaptive_caches(spark: SparkSession) -> None:
    """Allow adaptive execution to re-partition persisted plans.

    Persisted intermediates here are small aggregates (windows x keys); without
    this they keep the full shuffle partition count, mostly empty.
    """
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution inside the block.

    A stream runs without it, as its state lies in a fixed number of partitions, and the session
    of its micro-batches has it switched off. What is done with the few rows of a
    finished micro-batch would then take as many tasks, and as many files, as the state.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    adaptive_caches(spark)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def one_wave_of_state(spark: SparkSession) -> Iterator[None]:
    """Streams that first start inside the block keep their state in no more partitions than the cluster runs tasks at once.

    Every partition of every stateful operator writes files of its own in each micro-batch, however little
    has changed, so more partitions than that only add files and waiting. A stream that is
    started again keeps the number its checkpoint names.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def together(spark: SparkSession, calls: Iterable[Callable[[], object]]) -> None:
    """Make independent calls at once, so that the small Spark jobs of one don't wait for those of another.

    Returns when all have ended; the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        running = [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]
    for call in running:
        call.result()


def get_session(master: str | None = None, app: str = "commentpulse",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in ENGINE_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """The last parts of the paths that match a pattern, on any file system Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().getName() for f in found or []]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep checkpoints, landed tables and result folders under it. Only when
    the session names none and runs on this machine alone is a fresh local folder
    made and set; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="commentpulse-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")
