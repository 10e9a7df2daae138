"""Helpers to create a Spark session, cap task sizes and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so any session can be used.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let the cloned sessions used by streams and file readers share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For stages that sort or group a task's entire input. Lines and sales take 10 to 20 times their
# Parquet size in memory, so Spark's default 128 MB split would expand to gigabytes.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**20,
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("arpent")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def cap_size_settings(spark: SparkSession, limits: Mapping[str, int]) -> dict[str, str]:
    """Cap each setting at its limit in bytes, and return the previous values of those changed."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current = {name: spark.conf.get(name) for name in limits}
    over_limit = {
        name: size for name, size in current.items() if to_bytes(size) > limits[name]
    }
    for name in over_limit:
        spark.conf.set(name, limits[name])
    return over_limit


@contextmanager
def sizes_at_most(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Apply :func:`cap_size_settings` to actions run in the block, then restore the settings."""
    previous_settings = cap_size_settings(spark, limits)
    try:
        yield
    finally:
        for name, size in previous_settings.items():
            spark.conf.set(name, size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    # Each thread inherits the caller's job group and context variables.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
