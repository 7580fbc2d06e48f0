"""Cluster runtime utilities: shared storage, reliable checkpoints, driver cleanup and parallelism."""

import gc
import logging
import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Minimum input size per task when repartitioning, and the input size per core at which a scan uses all cores.
_REPARTITION_TASK_BYTES = 256 * 1024
_SCAN_TASK_BYTES = 16 * 1024 * 1024

# Minimum interval between driver cleanups, and the maximum fraction of wall-clock time spent on them.
_RELEASE_SECONDS, _RELEASE_SHARE = 3.0, 0.04
# Fraction of wall-clock time allowed instead while the heap is growing and above half its maximum size.
_URGENT_GC_HEAP_FRACTION = 0.15
_next_release = _next_urgent_release = 0.0
_heap_after_release = 0

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loanloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location under the shared directory."""
    scratch_dir = (
        Location(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    log.info("Storing under %s", scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    trigger_driver_cleanup(df.sparkSession.sparkContext)
    return df.checkpoint()


def trigger_driver_cleanup(sc: SparkContext) -> None:
    """Run garbage collection on the driver to free unreferenced broadcasts, task results and shuffle files.

    Spark only detects these when the driver JVM runs a GC, which it requests every 30 minutes
    (``spark.cleaner.periodicGC.interval``). When many jobs run in quick succession, the driver heap grows
    to its maximum instead. Call this between jobs. Calls are throttled, with a looser limit when the heap
    has grown since the last cleanup and exceeds half its maximum size.
    """
    global _next_release, _next_urgent_release, _heap_after_release
    if (start := time.monotonic()) < _next_release:
        if start < _next_urgent_release:
            return
        heap_bytes, max_heap_bytes = _get_driver_heap_bytes(sc)
        if heap_bytes <= max(_heap_after_release, max_heap_bytes // 2):
            return
    _next_release = _next_urgent_release = start + _RELEASE_SECONDS
    gc.collect()
    sc._jvm.System.gc()
    _heap_after_release, _ = _get_driver_heap_bytes(sc)
    elapsed_seconds = time.monotonic() - start
    _next_release = max(_next_release, start + elapsed_seconds / _RELEASE_SHARE)
    _next_urgent_release = start + elapsed_seconds / _URGENT_GC_HEAP_FRACTION


def _get_driver_heap_bytes(sc: SparkContext) -> tuple[int, int]:
    """Return the current and maximum heap size of the driver JVM."""
    jvm_runtime = sc._jvm.Runtime.getRuntime()
    return jvm_runtime.totalMemory(), jvm_runtime.maxMemory()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a table read from storage."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_table(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small stored table by ``key`` to parallelize expensive per-row work.

    Spark reads a few megabytes in a single task, even when other cores are idle. Larger tables already
    get one task per core and are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _REPARTITION_TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < cores * _SCAN_TASK_BYTES
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
