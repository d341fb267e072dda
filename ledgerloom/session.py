"""Recommended Spark session settings and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect only performance and timestamp display, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no Parquet min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A maintenance cycle compiles several hundred classes and reuses most of them on its next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def attempt_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Run ``action`` on each item in a thread pool, so the Spark jobs share the cluster, and wait for completion.

    The threads inherit the caller's job group and tags. Each future holds an item's result or exception.
    """
    with ThreadPoolExecutor() as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Like ``attempt_concurrently``, but return the results or raise the first exception."""
    return [future.result() for future in attempt_concurrently(spark, action, items)]
