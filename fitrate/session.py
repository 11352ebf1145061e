"""Spark session configuration tuned for these jobs, and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Lets co-bucketed tables join on a superset of their bucket columns without a shuffle. Not in
# RECOMMENDED_CONFIG because it also lets other joins keep a coarser, more skewed partitioning.
BUCKETED_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(
    app_name: str = "fitrate", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``config``.

    The jobs give the same results in any session; these settings only affect performance.
    """
    settings = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_bucketed_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session has all the settings in ``BUCKETED_JOIN_CONFIG``."""
    return all(
        spark.conf.get(name).lower() == value
        for name, value in BUCKETED_JOIN_CONFIG.items()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so a small job does not leave executors idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
