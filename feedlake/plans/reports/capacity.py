"""Approximate statistics for capacity planning, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text, times
from feedlake.operators.frames import union_labelled
from feedlake.schemas import REPLY_TABLES
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table

# 2^14 registers give a standard error of 0.8% using at most 8 KB per sketch.
HLL_LG_CONFIG_K = 14

PERCENTILES = (50, 90, 99)
# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# This many counters keep the count error below 0.05% of the total row count.
MAX_ITEMS_TRACKED = 4_000
MERGE_GROUPS = 256


def approx_distinct_teams(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct team and league counts in the standings history per day, per month and overall.

    One pair of HyperLogLog sketches is stored per day. All estimates derive from those sketches, so
    they can be recomputed after the snapshots have expired.
    """
    daily_sketches = (
        load_table(spark, data_dir, "standing_snapshots")
        .groupBy(F.to_date("run_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(text.null_if_missing("team_id"), HLL_LG_CONFIG_K).alias(
                "teams"
            ),
            F.hll_sketch_agg(text.null_if_missing("league_id"), HLL_LG_CONFIG_K).alias(
                "leagues"
            ),
        )
    )
    return coverage_from_sketches(
        Lake(spark, output).publish("daily_coverage", daily_sketches)
    )


def coverage_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into daily, monthly and overall counts."""
    agg_exprs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("teams", "leagues")
        ],
    ]
    levels = {
        "day": daily_sketches.groupBy(F.col("day").cast("string").alias("period")).agg(
            *agg_exprs
        ),
        "month": daily_sketches.groupBy(times.format_month("day").alias("period")).agg(
            *agg_exprs
        ),
        "all": daily_sketches.agg(F.lit("all").alias("period"), *agg_exprs),
    }
    return union_labelled("level", levels)


def approx_reply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body size and storage delay percentiles per response table, to tune page sizes and wait times."""
    measures = [
        F.octet_length("body").cast("long").alias("body_bytes"),
        times.microseconds_between(F.col("fetched_at"), F.col("stored_at")).alias(
            "delay_us"
        ),
    ]
    sources = {
        name: load_table(spark, data_dir, name).select(*measures)
        for name in REPLY_TABLES
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        union_labelled("source", sources)
        .unpivot("source", None, "measure", "value")
        .dropna()
        .groupBy("source", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select("source", "measure", "percentile", "value_count", "estimate")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.003
) -> DataFrame:
    """Find hot league and team keys in the standings history, to guide polling, retention and partitioning.

    A single scan builds one frequent-items sketch per task, so only sketches are shuffled. They are
    merged in two stages so that no single task has to merge them all.
    """
    if not 0.001 <= least_share <= 1:
        raise ValueError("the sketch resolves shares from 0.001 to 1")
    max_items_tracked = F.lit(MAX_ITEMS_TRACKED)
    top_k = F.lit(int(2 / least_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "id_value", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        load_table(spark, data_dir, "standing_snapshots")
        .unpivot([], ["league_id", "team_id"], "column_name", "id_value")
        .groupBy("column_name", F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            "rows",
            F.inline(frequent_items).alias("id_value", "estimated_rows"),
        )
        .filter(
            F.col("id_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("rows") * least_share)
        )
        .drop("rows")
    )
