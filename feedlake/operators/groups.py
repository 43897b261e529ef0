"""Run multi-step group transformations with a single shuffle, handling skewed groups separately."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.frames import repartition_by_row_count, union_all
from feedlake.operators.joins import HOT_KEY_ROWS, find_hot_keys

# Adds named group-level aggregates to every row of the group.
WithTotals = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WithTotals], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a transformation whose steps all group by the non-null ``keys``, usually with additional columns.

    Group sizes are counted first. Regular groups are repartitioned by key once, so no later step
    needs a shuffle. Hot groups run through the same steps separately and are never co-located:
    each step pre-aggregates them and shuffles by its own, finer-grained keys.
    """
    keys = list(keys)

    def add_window_totals(
        subset: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        return subset.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    def add_broadcast_totals(
        subset: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        # The number of hot groups is capped, so a summary with one row per group is safe to broadcast.
        summary = subset.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return subset.join(F.broadcast(summary), keys)

    regular_df, hot_df = split_hot_groups(df, keys, hot_key_rows)
    result = transform(regular_df, add_window_totals)
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, add_broadcast_totals))
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups, repartitioned by key, and hot groups (``None`` if there are none).

    The pass that detects hot keys also computes the total row count, which determines the partition count.
    """
    counts = df.groupBy(*keys).count()
    hot_keys = find_hot_keys(counts, hot_key_rows).select(*keys)
    summary = union_all(
        [hot_keys, counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_total"))]
    ).toArrow()
    (row_count,) = summary["_total"].drop_null().to_pylist()
    collected_keys = summary.filter(summary["_total"].is_null()).select(keys)
    if not collected_keys.num_rows:
        return repartition_by_row_count(df, row_count, *keys), None
    broadcast_keys = F.broadcast(
        df.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
    )
    return repartition_by_row_count(
        df.join(broadcast_keys, list(keys), "left_anti"), row_count, *keys
    ), df.join(broadcast_keys, list(keys), "left_semi")
