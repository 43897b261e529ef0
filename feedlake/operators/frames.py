"""Helpers for empty DataFrames, unions, repartitioning and deduplication by key."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A row can use up to a kilobyte of memory in a task with several sorts and aggregations.
ROWS_PER_TASK = 250_000


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a column identifying each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def task_count(spark: SparkSession) -> int:
    """Return the greater of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores ahead of a step with high fan-out."""
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to keep per-task memory stable.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, so it would give each millions of narrow rows.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key
    regardless of skew.
    """
    sort_key = F.struct(*order_by)
    # One aggregate per column lets the optimizer prune unused columns.
    aggregates = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)
