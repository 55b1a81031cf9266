"""Spark session setup, the cluster's shared working directory, and helpers for multi-step jobs."""

import operator
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum rows per key for a single task to sort or join. Larger groups are split.
ROWS_PER_TASK = 4_000_000

MAX_CONCURRENT_JOBS = 8

# Fraction of executor storage memory that concurrent steps may use for caching. Sorts and joins need the rest.
_CACHE_FRACTION = 0.75
_reservations: list[int] = []
_reservations_changed = threading.Condition()

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("epiloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="epiloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cache_memory(spark: SparkSession) -> int:
    """Return the total memory budget for caching across the current executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The list includes the driver, which caches nothing unless it is the only entry. Assumes equally sized executors.
    return (
        int(_CACHE_FRACTION * sizes[len(sizes) // 2] * max(1, len(sizes) - 1))
        if sizes
        else 0
    )


@contextmanager
def reserved_memory(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve an estimated ``size`` bytes of cache memory, blocking until it fits with other threads' reservations.

    Caches that evict each other to disk are re-read on every pass, which is much slower than waiting. A reservation
    larger than the whole budget runs exclusively. This context manager must not be nested.
    """
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reservations
            or sum(_reservations) + size <= cache_memory(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(size)
            _reservations_changed.notify_all()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, clean up shuffle files after each table write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound steps, where size-based partitioning would use too few cores."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame across all cores if it has fewer input files than cores.

    Use before expensive per-row work. Spark's input splits are at least a few megabytes, and that much compressed
    geometry takes seconds to process.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_files = not rows.isStreaming and 0 < len(rows.inputFiles()) < num_cores
    return rows.repartition(num_cores) if has_few_files else rows


def map_concurrently(
    spark: SparkSession,
    job: Callable,
    items: Iterable,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run one independent Spark job per item in a thread pool, and return the results in input order.

    The first failure in input order is raised, and any jobs still pending at that point are cancelled.
    """
    calls = [partial(inheritable_thread_target(spark)(job), item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(operator.call, calls))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
