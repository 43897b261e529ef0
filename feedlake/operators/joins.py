"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import repartition_by_row_count, union_all
from feedlake.scratch import materialize

# A key with more rows than this is salted into buckets of about this size.
HOT_KEY_ROWS = 20_000
PAIRS_PER_TASK = 4_000_000
# A key outside the top thousand accounts for under 0.1% of the work and uses the regular join.
MAX_HEAVY_KEYS = 1_000
MAX_TASKS_PER_KEY = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one or very few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A regular join would reuse an aggregated table's partitioning, which prevents the split.
    Null-safe keys are hashed differently, which forces a separate shuffle of the small side.

    If every row has a match, prefer a left join: Spark can then broadcast only ``table``, and
    never ``rows``, whose size may be underestimated because they compress well.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    join_condition = functools.reduce(
        operator.and_, conditions if where is None else [*conditions, where]
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def shuffle_join(
    rows: DataFrame, table: DataFrame, key: str, row_count: int, how: str = "inner"
) -> DataFrame:
    """Force a shuffle hash join with ``table`` as the build side and a partition count based on ``row_count``.

    Spark estimates exploded rows at their pre-explode size, and would otherwise collect them on the driver to broadcast.
    """
    return repartition_by_row_count(rows, row_count, key).join(
        repartition_by_row_count(table, row_count, key).hint("shuffle_hash"), key, how
    )


def key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the row ``count`` per key so that ``salted_lookup`` and its lookup table can share one scan."""
    return materialize(rows.groupBy(*keys).count(), "key-counts")


def find_hot_keys(counts: DataFrame, hot_key_rows: int) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``hot_key_rows``, limited to the top ``MAX_HEAVY_KEYS``."""
    return (
        counts.filter(F.col("count") > hot_key_rows)
        .orderBy(F.desc("count"), *counts.columns)
        .limit(MAX_HEAVY_KEYS)
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    counts: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
    dealt: bool = False,
) -> DataFrame:
    """Run ``lookup`` with salted hot keys, for rows read directly from files that may contain many exact duplicates.

    Duplicates compress so well that AQE, which detects skew by size in bytes, misses them.
    Rows are therefore counted per key first, unless ``counts`` is given. Each row of a hot key is
    salted by its input partition ID, which is stable across task retries, and the table's rows
    for that key are replicated for each salt value.

    If ``dealt`` is true, the counts also set the partition count, which bounds per-task memory in downstream steps.
    """
    if dealt and where is not None:
        raise ValueError("a dealt lookup joins on its keys alone")
    if counts is None:
        counts = rows.groupBy(*keys).count()
    num_salts = F.least(F.ceil(F.col("count") / hot_key_rows), F.lit(MAX_TASKS_PER_KEY))
    hot_keys = F.broadcast(
        find_hot_keys(counts, hot_key_rows).select(*keys, num_salts.alias("_parts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(side, hot_keys, keys, "left")
            .fillna({"_parts": 1})
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salted_rows = add_salt(rows, F.spark_partition_id() % F.col("_parts"))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    keys = [*keys, "_salt"]
    joined = lookup(salted_rows, replicated_table, keys, how, where).drop("_salt")
    if not dealt:
        return joined
    # Wrapping the keys in a struct makes the comparison null-safe.
    struct_key = F.struct(*keys).cast(salted_rows.select(*keys).schema.toNullable())
    sides = (
        side.withColumn("_key", struct_key).drop(*keys)
        for side in (salted_rows, replicated_table)
    )
    (row_count,) = counts.agg(F.sum("count")).first()
    return (
        shuffle_join(*sides, "_key", row_count or 0, how)
        .select("*", "_key.*")
        .select(*joined.columns)
    )


def left_join_one_to_many(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Left join a table with one row per key to a table with any number of rows per key.

    AQE can't split skewed partitions on the right side of a left join, so the children are
    inner joined to their parents and then unioned with the unmatched parents.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_all([unmatched_parents, lookup(children, parents, [key])])


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: Literal["inner", "left"] = "inner",
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Join on a key that may repeat on both sides. The sides must not share any column names.

    AQE detects skew from a partition's input size, not its output size. Rows are therefore
    counted per key first, and each hot key is salted on both sides to form a grid whose cells
    are distributed across tasks.
    """
    join_condition = F.col(left_key) == F.col(right_key)
    hot_keys = _find_heavy_keys(
        left.select(left_key), right.select(right_key), pairs_per_task
    )
    if not hot_keys:
        return left.join(right, join_condition, how)

    grid_shapes = {
        key: _salt_grid_shape(left_rows, right_rows, pairs_per_task)
        for key, left_rows, right_rows in hot_keys
    }
    num_partitions = min(
        MAX_TASKS_PER_KEY, sum(height * width for height, width in grid_shapes.values())
    )
    key_type = left.schema[left_key].dataType.simpleString()
    shapes_df = left.sparkSession.createDataFrame(
        [(key, *shape) for key, shape in grid_shapes.items()],
        f"_key {key_type}, _row_count int, _column_count int",
    )

    def exclude_hot_keys(rows: DataFrame, key: str) -> DataFrame:
        return rows.filter(F.col(key).isNull() | ~F.col(key).isin(*grid_shapes))

    def salt_and_replicate(
        rows: DataFrame, key: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), f"{salt_axis}_count"
        ).cast("int")
        # Materialize the nondeterministic salt so that a retried task sends each row to the same cells.
        salted = materialize(
            rows.join(F.broadcast(shapes_df), F.col(key) == F.col("_key")).withColumn(
                salt_axis, salt
            )
        )
        replicated = salted.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}_count") - 1)),
        )
        return replicated.repartition(num_partitions, "_key", "_row", "_column")

    hot_joined = salt_and_replicate(left, left_key, "_row", "_column").join(
        salt_and_replicate(right, right_key, "_column", "_row").hint("merge"),
        ["_key", "_row", "_column"],
    )
    regular_joined = exclude_hot_keys(left, left_key).join(
        exclude_hot_keys(right, right_key), join_condition, how
    )
    return regular_joined.unionByName(hot_joined.select(*regular_joined.columns))


def _find_heavy_keys(
    left: DataFrame, right: DataFrame, pairs_per_task: int
) -> list[tuple]:
    """Return (key, left row count, right row count) for the top keys whose estimated pairs exceed ``pairs_per_task``."""
    sides = union_all(
        [
            left.toDF("key").withColumn("left", F.lit(1)),
            right.toDF("key").withColumn("right", F.lit(1)),
        ]
    )
    estimated_pairs = F.greatest("left_rows", F.lit(1)).cast("double") * F.col(
        "right_rows"
    )
    return (
        sides.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("left").alias("left_rows"), F.count("right").alias("right_rows"))
        .filter(estimated_pairs > pairs_per_task)
        .orderBy(estimated_pairs.desc(), "key")
        .take(MAX_HEAVY_KEYS)
    )


def _salt_grid_shape(
    left_rows: int, right_rows: int, pairs_per_task: int
) -> tuple[int, int]:
    """Return the number of salt buckets for each side. Square cells minimize row replication."""
    left_rows = max(left_rows, 1)
    num_cells = min(
        MAX_TASKS_PER_KEY, math.ceil(left_rows * right_rows / pairs_per_task)
    )
    height = max(
        1, min(num_cells, round(math.sqrt(num_cells * left_rows / right_rows)))
    )
    return height, math.ceil(num_cells / height)
