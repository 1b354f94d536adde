"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that limit on wide rows.
# With this setting Spark generates several short methods instead.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def start_session(
    name: str = "cornerwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """A session for the jobs. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every expression slows query planning for wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A job generates hundreds of classes. A shared class loader and a larger codegen cache avoid recompiling them.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Each model fit checkpoints its training data. Have Spark delete checkpoints that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A megabyte of compressed HTML takes seconds to parse, so allow small shuffle partitions to avoid idle cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless a size is already configured.

    Spark's default is 64 MB. Every task holds several copies of a batch in off-heap memory, which
    cannot be spilled to disk. A row larger than the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_PARALLEL_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(min(max_workers, MAX_PARALLEL_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
