"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import cache

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

BROADCAST_BYTES_KEY = "spark.readspark.broadcastBytes"

# Maps (session, config key) to the original value, followed by the active overrides in the order they were applied.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    name: str = "readspark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources come from spark-submit."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size in bytes at which a join side is broadcast instead of shuffled.

    Defaults to 1/32 of the smaller of the driver and executor heaps, capped at 256 MB.
    """
    if (configured := spark.conf.get(BROADCAST_BYTES_KEY, None)) is not None:
        return int(configured)
    return min(256 << 20, _get_min_heap_bytes(spark.sparkContext) // 32)


@cache
def _get_min_heap_bytes(context: SparkContext) -> int:
    driver_heap = context._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(context)
        else min(driver_heap, context._jsc.sc().executorMemory() << 20)
    )


def is_local(context: SparkContext) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return context.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block.

    Jobs that share a session may exit their blocks in any order. The most recent active override
    takes precedence, and the original value is restored when the last block exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _conf_overrides.setdefault((spark, key), {spark: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del overrides[token]
            *shadowed_values, effective_value = overrides.values()
            if not shadowed_values:
                del _conf_overrides[spark, key]
            if effective_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to a few listing tasks per core, instead of Spark's one task per directory."""
    parallelism = str(4 * spark.sparkContext.defaultParallelism)
    with overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
