"""Spark session setup for the CLI and tests, and helpers for running concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join and output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writing many small partitions has high overhead for its size, so favour more parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Streaming queries repeat their plans in every micro-batch. Spark reuses generated code only
    # while it is cached, and across restarts only if sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Sorting this many claims uses about 120 MB per task.
TASK_ROWS = 500_000


def get_session(
    app_name: str = "claimflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def compute_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process at most ``TASK_ROWS`` rows per task.

    By default, Spark sizes tasks by compressed bytes and caps a join's task count at the session's
    number of shuffle partitions.
    """
    return math.ceil(row_count / TASK_ROWS)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently in a thread pool so they share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
