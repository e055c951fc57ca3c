"""Spark session configuration required by the jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import lanecast

_REQUIRED_SETTINGS = {
    # Incident and reading timestamps are in UTC but have no explicit time zone.
    "spark.sql.session.timeZone": "UTC",
    # Join keys are skewed: one road or corridor can account for a third of a table. Let AQE split
    # skewed partitions, even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These can only be set when a session is created.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Cached file listings would hide table writes made by other sessions.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # A run generates several hundred classes; evicted ones need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_LISTING_TASKS = 16


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session with extra ``settings``. Jobs also accept other sessions."""
    builder = SparkSession.builder.appName("lanecast").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus tuning defaults for options the caller has not set."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    tuning_defaults = {
        # The legacy INT96 encoding has no statistics for row group skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # A file stream otherwise starts one listing task for every landed file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
        ),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the functions that run in Python workers by value, so this package does not need
    # to be installed on executors.
    cloudpickle.register_pickle_by_value(lanecast)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Run ``func(item)`` in one thread per item. Intended for a few independent Spark jobs."""
    thread_target = inheritable_thread_target(spark)(func)
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, thread_target, item) for item in items
        ]
    return [future.result() for future in futures]
