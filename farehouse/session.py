"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A run or micro-batch generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a month or two of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # AQE chooses broadcast joins from runtime sizes and splits skewed partitions in shuffle joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If a retried task partitions its shuffle output differently, rerun the downstream stages in full.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = "8000"

_OPEN_FILE_LIMIT_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for one task to write to every daily partition in a quarter.
_MAX_OPEN_FILES = "100"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Under spark-submit, leave `master` to the launcher."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_codegen_method_size(spark)
    enable_concurrent_writers(spark)
    return spark


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT compilation limit, unless the session already sets a limit.

    Converting twenty columns in one whole-stage codegen method exceeds HotSpot's size limit, so it runs as interpreted
    bytecode, about eight times slower. This only affects performance. Call it from entry points, never from operators.
    """
    if spark.conf.get(_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each write task keep one file open per output partition, unless the session already sets a limit.

    By default a task first sorts its rows by partition, and trips take over ten times as much memory in a sort as in
    Parquet. An open writer buffers at most one row group of encoded rows. A task that reaches the limit falls back to
    sorting its remaining rows. The same rows are written either way. Call this from entry points, never from operators.
    """
    if spark.conf.get(_OPEN_FILE_LIMIT_KEY, None) is None:
        spark.conf.set(_OPEN_FILE_LIMIT_KEY, _MAX_OPEN_FILES)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Submit independent Spark jobs concurrently so that a small job does not leave the cluster idle.

    Waits for all jobs, then returns their results or raises the first error, both in submission order.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
