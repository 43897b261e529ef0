"""Tests that source mixing keeps every source within one block of its target proportion."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.mixing import mix_sources, mix_with_temperature, to_integer_weights
from feedlake.llm.schedule import earliest_deadline_first, build_schedule
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import to_multiset, make_df, to_tuples


def max_lag(order: list, weights: dict) -> Fraction:
    counts = Counter()
    lag = Fraction(0)
    total_weight = sum(weights.values())
    for prefix_length, source in enumerate(order, start=1):
        counts[source] += 1
        lag = max(
            lag,
            *(
                abs(counts[s] - Fraction(w * prefix_length, total_weight))
                for s, w in weights.items()
            ),
        )
    return lag


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_df(spark, "doc_id long, source string", enumerate(sources))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 3) | st.integers(1, 60), min_size=1, max_size=9))
def test_blocks_are_scheduled_between_release_and_deadline(shares):
    schedule = list(earliest_deadline_first(shares, 2 * sum(shares)))
    assert all(entry.release <= entry.slot < entry.deadline for entry in schedule)
    assert max_lag([entry.stream for entry in schedule], dict(enumerate(shares))) < 1


def test_weights_are_scaled_to_integers():
    assert (
        to_integer_weights([0.5, 0.3, 0.2])
        == to_integer_weights([50, 30, 20])
        == [5, 3, 2]
    )
    assert to_integer_weights([2**0.5, 1, 1e-9]) == [
        14_142_135_623_730_951,
        10**16,
        10**7,
    ]


@pytest.mark.parametrize(
    "shares, range_slots",
    [
        ([7, 2, 1, 1], 47),
        ([211, 97, 13, 5, 5, *[1, 2, 3] * 20], 23),
        ([10**30 + 1, 3 * 10**29, 10**28, 1], 61),
    ],
)
def test_distributed_schedule_matches_sequential_schedule(spark, shares, range_slots):
    assert to_tuples(
        build_schedule(spark, shares, 500, range_slots).sort("slot")
    ) == list(earliest_deadline_first(shares, 500))


def test_large_mix_includes_all_rows_from_small_sources(spark):
    docs = spark.range(270_000).selectExpr(
        "id doc_id", "if(id < 120000, -1, floor(sqrt(id - 120000))) source"
    )
    sizes = docs.toArrow().to_pandas()["source"].value_counts()
    mean = sizes.mean()
    expected = {
        name: math.ceil(min(size, mean * (size / mean) ** 0.5))
        for name, size in sizes.items()
    }
    mixed = mix_with_temperature(docs, block_size=1).toArrow().to_pandas()
    slots = sum(expected.values())
    assert mixed["source"].value_counts().to_dict() == expected
    assert (
        slots > 140_000
        and mixed["position"].tolist() == list(range(slots))
        and mixed["doc_id"].is_unique
    )
    share = mixed["source"].map(expected)
    block = mixed.groupby("source").cumcount()
    assert (
        mixed["slot"]
        .between(
            block * slots // share, -(-(block + 1) * slots // share), inclusive="left"
        )
        .all()
    )


def test_tiny_weight_is_not_rounded_up(spark):
    mixed = mix_sources(
        make_corpus(spark, {"a": 5, "b": 5}),
        {"a": 1, "b": 1e-30},
        110_000,
        block_size=1,
        repeat=True,
    )
    assert to_tuples(mixed.groupBy("source").count()) == [("a", 110_000)]


def test_distributed_mix_matches_sequential_mix_over_multiple_periods(spark):
    weights = {"a": 7, "b": 2, "c": 1, None: 1}
    docs = make_corpus(spark, {"a": 90, "b": 900, "c": 7, None: 50, "unused": 9})
    mixed = mix_sources(docs, weights | {"unused": 0}, 115, block_size=3, repeat=True)
    rows = mixed.collect()
    assert [row.position for row in rows] == list(range(345))
    assert [
        (row.source, row.block, row.release, row.deadline, row.slot)
        for row in rows[::3]
    ] == [
        (list(weights)[stream], *fields)
        for stream, *fields in earliest_deadline_first([7, 2, 1, 1], 115)
    ]
    assert max_lag([row.source for row in rows], weights) < 3
    assert len({(row.doc_id, row.epoch) for row in rows}) == 345
    assert set(Counter(row.doc_id for row in rows if row.source == "a").values()) == {
        2,
        3,
    }
    assert to_tuples(
        mix_sources(docs.repartition(5), weights, 115, block_size=3, repeat=True)
    ) == to_tuples(mixed)
    assert to_tuples(
        mix_sources(docs, weights, 115, block_size=3, repeat=True, seed=1)
    ) != to_tuples(mixed)


def test_weights_can_apply_to_token_counts(spark):
    rows = [(i, "long", 30 + i % 11) for i in range(100)] + [
        (i, "short", i % 4 or None) for i in range(100, 2000)
    ]
    docs = make_df(spark, "doc_id long, source string, tokens int", rows)
    token_counts = Counter()
    for row in mix_sources(
        docs, {"long": 1, "short": 1}, 40, block_size=100, length="tokens"
    ).collect():
        token_counts[row.source] += row.tokens or 1
        assert abs(token_counts["long"] - token_counts.total() / 2) < 100
    assert all(2000 <= total < 2040 for total in token_counts.values())


def test_exhausted_source_leaves_position_gaps_without_repeat(spark):
    mixed = mix_sources(
        make_corpus(spark, {"a": 2, "b": 9}),
        {"a": 1, "b": 1, "absent": 1},
        12,
        block_size=1,
    )
    assert to_tuples(mixed.select("source", "position")) == [
        ("a", 0),
        ("b", 2),
        ("a", 3),
        ("b", 5),
        ("b", 8),
        ("b", 11),
    ]


def test_temperature_mixing_downsamples_only_the_large_source(spark):
    mixed = mix_with_temperature(
        make_corpus(spark, {"hot": 1600, "a": 200, "b": 150, "c": 49, "tiny": 1})
    )
    assert to_multiset(mixed.select("source")) == {
        ("hot",): 800,
        ("a",): 200,
        ("b",): 150,
        ("c",): 49,
        ("tiny",): 1,
    }
    assert mixed.select("doc_id").distinct().count() == 1200


@pytest.mark.parametrize("hot_key", ["NULL", "-1"])
def test_hot_key_is_evenly_distributed_across_the_mix(spark, hot_key):
    docs = spark.range(75_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) doc_id", "id % 3 = 0 is_hot", "'a' source"
    )
    mixed = mix_with_temperature(docs).toArrow().to_pandas()
    assert mixed["position"].tolist() == list(range(75_000))
    assert (
        mixed.loc[~mixed["is_hot"], "doc_id"].nunique() == 50_000
        and mixed["is_hot"].sum() == 25_000
    )
    assert (
        mixed.groupby(mixed["position"] // 5000)["is_hot"]
        .mean()
        .between(0.28, 0.39)
        .all()
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (i // 3 or None, text, "a" if i % 2 else None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows),
        "slot",
        "size",
        "key",
        "part",
    )
    mixed = mix_with_temperature(docs, block_size=2)
    assert to_multiset(mixed.select(*docs.drop("slot").columns)) == to_multiset(
        docs.drop("slot")
    )
    assert to_tuples(mixed.select("position")) == list(zip(range(len(rows))))
    assert mix_with_temperature(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 1}, 5, block_size=0)
