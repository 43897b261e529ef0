"""SparkSession configuration and concurrent execution of independent steps."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Providers send JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split joins skewed by a hot league or team key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

PREFERRED_SETTINGS = {
    # These tables compress about 10x in Parquet, so one megabyte takes seconds to process. Lower
    # thresholds let small inputs use every core and split skewed partitions sooner.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Each batch holds full response bodies, which can reach hundreds of kilobytes for a large cup competition.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat the same plans, so let them reuse cached generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any preferred settings that the caller hasn't already set."""
    defaults = {
        key: value
        for key, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def register_pickle_by_value(obj: object) -> None:
    """Pickle the module of a feedlake function or class by value, so executors don't need the package installed."""
    module = inspect.getmodule(obj)
    if module and module.__name__.startswith(f"{__package__}."):
        cloudpickle.register_pickle_by_value(module)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure, if any, so that a retry never
    overlaps with an in-progress write.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
