"""Spark session helpers: recommended settings and concurrent actions."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on. Sessions not created by `build_session` get these on first use.
JOB_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp encoding, INT96, does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # File creation dominates writes of many small daily partitions; keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Chain data is mostly hex text, which zstd compresses to half the size that snappy does. Halve the
# input split size to keep the number of rows sorted per task the same.
LEDGER_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "64m",
}

RECOMMENDED_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Decoding overflows the default codegen cache, and streaming queries run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Per-session class loaders would force every micro-batch to recompile the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after each stage, and the decoding plan is large.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# In local mode, favor GC throughput over short pauses. Use vfork because Hadoop, without its
# native library, spawns a process for each local file it creates.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
}

MAX_CONCURRENT_ACTIONS = 12

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit `master` to let spark-submit set it."""
    builder = SparkSession.builder.appName("bridgeflow")
    if master:
        builder = builder.master(master)
        if is_local(master) and sys.platform == "linux":
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` selects single-process local mode."""
    return master.partition("[")[0] == "local"


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> None:
    """Apply any `settings` that are not already set on the session.

    Settings are never reverted: the configuration is shared across threads, and another thread
    may still depend on them.
    """
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, raising the first failure after all finish."""
    apply_default_settings(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
