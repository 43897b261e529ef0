"""Rank rows within groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.groups import split_hot_groups
from feedlake.operators.joins import HOT_KEY_ROWS, lookup


def rank_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add per-group counts of rows with a higher score (``ahead``) and the same score (``tied``).

    Group keys must be non-null. ``tied`` includes the row itself. ``preprocess`` produces the rows to
    rank and should operate within groups, so that non-skewed groups need only one shuffle in total.
    """
    regular_df, hot_df = split_hot_groups(df, group_cols, hot_key_rows)
    rank_window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, score_cols))
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ahead_count = F.rank().over(rank_window).cast("long") - 1
    ranked_df = preprocess(regular_df).withColumns(
        {"tied": F.count("*").over(tie_window), "ahead": ahead_count}
    )
    return (
        ranked_df
        if hot_df is None
        else ranked_df.unionByName(
            _rank_by_histogram(preprocess(hot_df), group_cols, score_cols)
        )
    )


def _rank_by_histogram(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Rank using counts, one score column at a time, so each window holds only that column's distinct values."""
    histogram = df.groupBy(*group_cols, *score_cols).agg(F.count("*").alias("tied"))
    ranked_df = histogram.withColumn("ahead", F.lit(0))
    for depth, score_col in enumerate(score_cols):
        partition_cols = [*group_cols, *score_cols[:depth]]
        higher_count = F.sum("tied").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(score_col))
        ) - F.col("tied")
        offsets_df = (
            histogram.groupBy(*partition_cols, score_col)
            .agg(F.sum("tied").alias("tied"))
            .withColumn("above", higher_count)
        )
        ranked_df = lookup(
            ranked_df, offsets_df.drop("tied"), [*partition_cols, score_col], "left"
        )
        ranked_df = ranked_df.withColumn("ahead", F.col("ahead") + F.col("above")).drop(
            "above"
        )
    return lookup(df, ranked_df, [*group_cols, *score_cols], "left")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
