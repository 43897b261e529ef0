"""Tests that skew-aware operators match naive implementations and distribute hot keys across tasks."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedlake.functions.text import is_present
from feedlake.operators.as_of import as_of_join
from feedlake.operators.frames import max_row_per_key
from feedlake.operators.groups import apply_by_group
from feedlake.operators.joins import (
    lookup,
    many_to_many_join,
    salted_lookup,
    left_join_one_to_many,
)
from feedlake.operators.ranking import top_n_per_group, rank_by_score
from feedlake.operators.sequences import add_sequence_numbers, collapse_runs
from feedlake.plans.quality.tables import check_league_tables, league_table_check
from feedlake.sources.tables import load_table
from tests.support import (
    START,
    assert_matches_sql,
    at,
    to_multiset,
    executed_plan,
    final_plan,
    make_df,
    session_settings,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0, with AQE size thresholds lowered to kilobytes."""
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
        yield spark.range(60_000, numPartitions=8).select(
            key.alias("key"), F.xxhash64("id").alias("value")
        )


def test_lookup_against_aggregate_uses_aqe_skew_join(skewed):
    assert "skew=true" in final_plan(
        lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_distributes_hot_keys_and_matches_unsalted_result(skewed, how):
    keys_df = skewed.select(F.nullif("key", F.lit(0)).alias("key"))
    lookup_df = (
        keys_df.groupBy("key")
        .count()
        .filter("key % 2 = 0" if how == "left_anti" else "key % 2 = 0 OR key IS NULL")
    )
    joined_df = salted_lookup(keys_df, lookup_df, ["key"], how, hot_key_rows=2000)
    assert to_multiset(joined_df) == to_multiset(
        lookup(keys_df, lookup_df, ["key"], how)
    )
    with session_settings(skewed.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 10_000
        )


def test_salted_lookup_with_dealt_option_matches_null_and_hot_keys(skewed):
    keys_df = skewed.select(F.nullif("key", F.lit(0)).alias("key"))
    lookup_df = keys_df.groupBy("key").count().filter("key % 2 = 0 OR key IS NULL")
    joined_df = salted_lookup(
        keys_df, lookup_df, ["key"], "left", hot_key_rows=2000, dealt=True
    )
    assert to_multiset(joined_df) == to_multiset(
        lookup(keys_df, lookup_df, ["key"], "left")
    )


def test_hot_groups_are_processed_separately_with_same_result(spark, messy_dir):
    standings_df = (
        load_table(spark, messy_dir, "standing_snapshots")
        .filter(is_present("league_id"))
        .drop("stored_at")
    )
    result_df = apply_by_group(
        standings_df, ["league_id", "run_at"], check_league_tables, hot_key_rows=15
    )
    assert_matches_sql(result_df, league_table_check, messy_dir)
    assert "Union" in executed_plan(result_df)


def test_one_to_many_join_uses_aqe_skew_join(skewed):
    assert "skew=true" in final_plan(
        left_join_one_to_many(skewed.groupBy("key").count(), skewed, "key")
    )


def test_max_row_and_top_n_reduce_rows_before_shuffle(skewed):
    assert "partial_max_by" in final_plan(max_row_per_key(skewed, ["key"], ["value"]))
    assert "row_number(), 2, Partial" in final_plan(
        top_n_per_group(skewed, ["key"], ["value"], 2)
    )


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, "k string", [(None,), ("",), ("a",)])
    lookup_df = make_df(spark, "k string, v int", [(None, 1), ("", 2)])
    assert to_multiset(lookup(df, lookup_df, ["k"], "left")) == to_multiset(
        [(None, 1), ("", 2), ("a", None)]
    )


def test_many_to_many_join_is_correct_and_balanced_for_hot_keys(spark):
    left = (
        [("", 0)] * 200
        + [(None, 1)] * 900
        + [("lonely", 2)] * 900
        + [("one", 3), ("light", 4), ("light", 5)]
    )
    right = (
        [("", 0)] * 300
        + [(None, 1)] * 2000
        + [("orphan", 2)] * 2000
        + [("one", n) for n in range(3000)]
        + [("light", 6)]
    )
    joined_df = many_to_many_join(
        make_df(spark, "a string, x int", left),
        make_df(spark, "b string, y int", right),
        "a",
        "b",
        "left",
        pairs_per_task=1500,
    )
    right_by_key = {
        key: list(rows)
        for key, rows in itertools.groupby(right, lambda row: row[0])
        if key is not None
    }
    assert to_multiset(joined_df) == to_multiset(
        row + right_row
        for row in left
        for right_row in right_by_key.get(row[0], [(None, None)])
    )
    assert (
        max(to_multiset(joined_df.select(F.spark_partition_id())).values())
        < 200 * 300 / 5
    )


@pytest.mark.parametrize(
    "count, tick",
    [
        (25, timedelta(days=1)),
        (150, timedelta(days=9)),
        (900, timedelta(minutes=9)),
        (900, timedelta(seconds=2)),
    ],
)
def test_as_of_join_selects_latest_version_at_or_before_row_time(spark, count, tick):
    rng = random.Random(1)
    versions = sorted(
        {(rng.choice("aab"), START + tick * rng.randrange(400)) for _ in range(count)}
    )
    versions = [
        (key, valid_from, rng.choice([None, 1, 2, 3])) for key, valid_from in versions
    ]
    rows = [
        (rng.choice(["a", "b", "c", None]), START + tick * rng.randrange(-40, 900))
        for _ in range(600)
    ]

    def get_version_as_of(key, time):
        return max(
            [
                (valid_from, value)
                for k, valid_from, value in versions
                if k == key and valid_from <= time
            ],
            default=(None, None),
        )

    joined_df = as_of_join(
        make_df(spark, "key string, time timestamp_ntz", rows),
        make_df(spark, "key string, since timestamp_ntz, value int", versions),
        "key",
        "time",
        "since",
    )
    assert to_multiset(joined_df) == to_multiset(
        row + get_version_as_of(*row) for row in rows
    )


def test_sequence_numbers_and_lead_values_continue_across_time_buckets(spark):
    rng = random.Random(2)
    timelines = {
        key: sorted(map(at, rng.sample(range(1000), size)))
        for key, size in [("hot", 300), ("cold", 4), ("once", 1)]
    }
    expected = [
        (key, time, ordinal, next_time)
        for key, timeline in timelines.items()
        for ordinal, (time, next_time) in enumerate(
            itertools.zip_longest(timeline, timeline[1:]), start=1
        )
    ]
    df = make_df(spark, "key string, time timestamp_ntz", [row[:2] for row in expected])
    assert to_multiset(add_sequence_numbers(df, ["key"], "time")) == to_multiset(
        expected
    )


def test_collapse_runs_merges_runs_across_time_buckets(spark):
    rng, rows, expected = random.Random(3), [], []
    for key, max_repeats in [("flickering", 2), ("steady", 60)]:
        values = [
            value
            for _ in range(40)
            for value in [rng.choice([None, "", "x"])] * rng.randint(1, max_repeats)
        ]
        timeline = list(
            zip(
                sorted(at(rng.randrange(0, 3000, 10)) for _ in values),
                itertools.count(),
                values,
            )
        )
        rows += [(key, *row) for row in timeline]
        runs = [
            [index for _, index, _ in run]
            for _, run in itertools.groupby(timeline, lambda row: row[2])
        ]
        for run_number, run in enumerate(runs, start=1):
            expected.append(
                (
                    key,
                    values[run[0]],
                    run_number,
                    len(run),
                    run[0],
                    run[-1],
                    run[-1] + 1 if run_number < len(runs) else None,
                )
            )
    rng.shuffle(rows)
    result_df = collapse_runs(
        make_df(spark, "key string, time timestamp_ntz, n int, value string", rows),
        ["key"],
        ["time", "n"],
        ["value"],
    )
    result_df = result_df.select(
        "key",
        "value",
        "number",
        "length",
        *[
            F.col(f"{boundary}.n").alias(boundary)
            for boundary in ("first", "last", "next")
        ],
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("hot_key_rows", [1000, 66])
def test_rank_by_score_counts_rows_ahead_and_tied(spark, hot_key_rows):
    rng = random.Random(4)
    rows = [
        (rng.randrange(3), rng.randrange(5), rng.randrange(-2, 2)) for _ in range(200)
    ]
    expected = [
        (
            *row,
            sum(other[0] == row[0] and other > row for other in rows),
            rows.count(row),
        )
        for row in rows
    ]
    ranked_df = rank_by_score(
        make_df(spark, "g int, a int, b int", rows),
        ["g"],
        ["a", "b"],
        hot_key_rows=hot_key_rows,
    )
    assert to_multiset(ranked_df.select("g", "a", "b", "ahead", "tied")) == to_multiset(
        expected
    )
