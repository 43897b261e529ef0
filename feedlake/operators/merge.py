"""Validate changes before a merge and label each merged row with the action applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import lookup, salted_lookup


def validate_changes(
    changes: DataFrame, keys: Sequence[str], has_key: Column
) -> DataFrame:
    """Deduplicate changes and add ``problem``: 'missing_key', 'conflicting_key' or null if the row can be merged."""
    deduplicated = changes.distinct()
    conflicts = (
        deduplicated.groupBy(*keys)
        .agg(F.count("*").alias("_variants"))
        .filter(F.col("_variants") > 1)
    )
    problem = F.when(~has_key, "missing_key").when(
        F.col("_variants").isNotNull(), "conflicting_key"
    )
    return lookup(deduplicated, conflicts, keys, "left").select(
        *changes.columns, problem.alias("problem")
    )


def label_actions(
    merged: DataFrame, pre_merge: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``action`` to a merged table: 'updated', 'inserted' or 'kept'. Keys must be unique in ``changes``."""
    existing_keys = (
        pre_merge.select(*keys).distinct().withColumn("action", F.lit("updated"))
    )
    actions = (
        changes.select(*keys)
        .join(existing_keys, list(keys), "left")
        .fillna({"action": "inserted"})
    )
    return salted_lookup(merged, actions, keys, "left").fillna({"action": "kept"})
