"""Helpers for creating and configuring a Spark session and sharing it between jobs."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SHUFFLE_PARTITIONS = 200

STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults, applied unless already set by the caller or the cluster.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Apply AQE skew join optimization even if it introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let each task write its few year partitions concurrently instead of sorting by year first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the library. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("cartilha")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_settings(spark, SQL_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return (spark.conf.get("spark.master", None) or "").partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default if it is not numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return int(configured) if configured.isdigit() else DEFAULT_SHUFFLE_PARTITIONS


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply only the settings that the user has not already set."""
    return forced_settings(spark, _filter_unset_settings(spark, settings))


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run ``func`` on all items concurrently so small Spark jobs do not leave the cluster idle.

    Returns results keyed by item, in input order. Errors are raised only after all calls finish.
    """
    if len(items) < 2:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
