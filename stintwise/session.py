"""Helpers for creating a Spark session and submitting independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.common import nested_literal

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and housekeeping, not results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression costs more than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The preparation job alone compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimise skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows fan out after the merge's joins, so split skewed partitions at a lower threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Keep medians and sketches per team and season in hash aggregation, avoiding the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the study. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("stintwise").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for shuffles that must not be coalesced because rows fan out downstream."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows, such as model coefficients. Reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimiser that it is empty, so no task is launched."""
    return create_literal_df(spark, [], schema).limit(0)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``action``, which triggers Spark jobs, to the items in a thread pool so that small stages overlap.

    The jobs inherit the caller's job group, tags and context variables. Results are returned in input order.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
