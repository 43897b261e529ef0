"""Tests for lookup table balance and stability, shard assignment and sharded writes."""

from __future__ import annotations

from collections import Counter

import pytest

from feedlake.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, add_conflicting_columns
from tests.support import to_multiset, final_plan, make_df, to_tuples


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (10, 101), (64, TABLE_SIZE)])
def test_slots_are_balanced_across_shards(shards, size):
    counts = Counter(build_lookup_table(range(shards), size))
    assert (
        len(counts) == shards
        and counts.total() == size
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table({*range(50)} - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )
    assert build_lookup_table([3, 1, 2, 2], 101) == build_lookup_table([1, 2, 3], 101)


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (8, 7), (3, 100), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_shard_assignment_is_balanced_and_uses_only_a_broadcast_join(spark):
    sharded_df = assign_shards(spark.range(40_000).toDF("doc_id"), 8)
    plan = final_plan(sharded_df)
    lookup_table = build_lookup_table(range(8))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert all(lookup_table[slot] == shard for _, slot, shard in to_tuples(sharded_df))
    assert all(
        4700 < count < 5300
        for count in to_multiset(sharded_df.select("shard")).values()
    )


def test_writes_all_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    extra_df = make_df(
        spark,
        "doc_id long, text string",
        [(None, "a"), (None, "b"), (-(2**63), "c"), (3, "")],
    )
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS).union(extra_df), "shard", "slot", "pos"
    )
    written_df = write_shards(assign_shards(docs, 4), str(tmp_path / "odd [shards]"))
    assert written_df.columns == ["doc_id", "text", "pos", "slot", "shard"]
    assert to_multiset(written_df.drop("slot", "shard")) == to_multiset(
        docs.drop("slot", "shard")
    )
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == docs.select("doc_id").distinct().count()
    )
    assert (
        write_shards(assign_shards(docs.limit(0), 4), str(tmp_path / "empty")).count()
        == 0
    )
