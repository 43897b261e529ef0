"""Ordered per-key computations that avoid shuffling all rows of a key into one task.

Each key's rows are split into time buckets, hourly by default, which are processed independently.
A second window over one summary row per bucket propagates counts and adjacent values across bucket
boundaries. The largest window therefore holds one bucket's rows or one row per bucket, however
often a key is polled. Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import times


def add_sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: Callable[[str], Column] = times.hour_start,
) -> DataFrame:
    """Add a 1-based ``ordinal`` and ``next_time`` within each key. Timestamps must be unique per key."""
    df = _with_time_bucket(df, span(time_col))
    bucket_window = Window.partitionBy(*keys, "_span").orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy("_span")
    boundaries_df = (
        df.groupBy(*keys, "_span")
        .agg(F.count("*").alias("size"), F.min(time_col).alias("opening"))
        .select(
            *keys,
            "_span",
            (F.sum("size").over(key_window) - F.col("size")).alias("_before"),
            F.lead("opening").over(key_window).alias("_following"),
        )
    )
    sequence_cols = {
        "ordinal": F.col("_before") + F.row_number().over(bucket_window),
        "next_time": F.coalesce(F.lead(time_col).over(bucket_window), "_following"),
    }
    return (
        df.join(boundaries_df, [*keys, "_span"])
        .withColumns(sequence_cols)
        .drop("_span", "_before", "_following")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    span: Callable[[str], Column] = times.hour_start,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` (null-safe) into one row.

    ``order_cols`` must start with a timestamp and be unique within a key. The result contains the key
    and value columns, ``number`` (1-based per key), ``length``, and three structs of the order columns:
    ``first``, ``last`` and ``next`` (the first row of the following run, if any).
    """
    bucket_window = Window.partitionBy(*keys, "_span").orderBy("_at")
    key_window = Window.partitionBy(*keys).orderBy("_span")
    bucketed_df = _with_time_bucket(df, span(order_cols[0])).select(
        *keys,
        "_span",
        F.struct(*order_cols).alias("_at"),
        F.struct(*value_cols).alias("_value"),
    )
    partial_runs_df = (
        bucketed_df.withColumns(
            {
                "_before": F.lag("_value").over(bucket_window),
                "next": F.lead("_at").over(bucket_window),
            }
        )
        .withColumn(
            "_piece",
            F.count_if(F.col("_value") != F.col("_before")).over(bucket_window),
        )
        .groupBy(*keys, "_span", "_piece", "_value")
        .agg(
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
            F.count("*").alias("length"),
            F.max_by("next", "_at").alias("next"),
        )
    )

    starts_new_run = ~F.col("opening").eqNullSafe(F.lag("closing").over(key_window))
    boundaries_df = (
        partial_runs_df.groupBy(*keys, "_span")
        .agg(
            F.max("_piece").alias("changes"),
            F.min_by("_value", "_piece").alias("opening"),
            F.max_by("_value", "_piece").alias("closing"),
            F.min("first").alias("first"),
        )
        .withColumns(
            {
                "opens_new": starts_new_run.cast("long"),
                "_following": F.lead("first").over(key_window),
            }
        )
        .withColumn(
            "_opening_number",
            F.sum(F.col("opens_new") + F.col("changes")).over(key_window)
            - F.col("changes"),
        )
        .select(*keys, "_span", "_opening_number", "_following")
    )

    return (
        partial_runs_df.join(boundaries_df, [*keys, "_span"])
        .groupBy(
            *keys,
            (F.col("_opening_number") + F.col("_piece")).alias("number"),
            "_value",
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.max_by(F.coalesce("next", "_following"), "_span").alias("next"),
        )
        .select(*keys, "_value.*", "number", "length", "first", "last", "next")
    )


def _with_time_bucket(df: DataFrame, span: Column) -> DataFrame:
    # The optimizer would infer this filter on only one side of the join on the bucket. Applying it to
    # both lets them reuse one shuffle, so the input is computed once.
    return df.withColumn("_span", span).filter(F.col("_span").isNotNull())
