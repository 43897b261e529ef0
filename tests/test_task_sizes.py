"""Tests that snapshot history jobs scale task count with row count, regardless of compression ratio."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from feedlake.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    at,
    executed_plan,
    write_tables,
    written_plans,
)

LEAGUES, TEAMS, RUNS = 100, 6, 10
ROWS_PER_TASK = 500
TASKS = LEAGUES * TEAMS * RUNS // ROWS_PER_TASK


@pytest.fixture
def history(tmp_path, monkeypatch) -> str:
    """Write synthetic standings snapshots, four days apart, with enough rows to require several tasks."""
    monkeypatch.setattr("feedlake.operators.frames.ROWS_PER_TASK", ROWS_PER_TASK)
    run_times = [at(run * 4 * 24 * 60) for run in range(RUNS)]
    rows = [
        (str(league), str(team), str((team + run) % TEAMS + 1), run_at, run_at)
        for run, run_at in enumerate(run_times)
        for league in range(LEAGUES)
        for team in range(TEAMS)
    ]
    return write_tables(tmp_path / "data", standing_snapshots=rows)


def fixed_task_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle that AQE cannot coalesce."""
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def checked_plan(spark, job_name: str, data_dir: str) -> str:
    result_df = JOBS[job_name](spark, data_dir)
    assert_matches_sql(result_df, JOBS[job_name], data_dir)
    return executed_plan(result_df)


def test_league_table_check_uses_bounded_partitions(spark, history):
    assert fixed_task_counts(checked_plan(spark, "league_table_check", history)) == [
        TASKS
    ]


def test_compaction_splits_large_month_into_multiple_files(
    spark, history, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "feedlake.plans.storage.snapshots.ROWS_PER_COMPACTED_FILE", 1000
    )
    job = JOBS["compact_snapshots"]
    assert_matches_sql(job(spark, history, output=str(tmp_path / "lake")), job, history)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "lake").rglob("*.parquet")
    ]
    assert max(row_counts) < 1500 and len(row_counts) <= 7


def test_snapshot_changes_uses_bounded_partitions(spark, history):
    plan = checked_plan(spark, "snapshot_changes", history)
    assert (
        fixed_task_counts(plan) == [TASKS, TASKS]
        and plan.count("Exchange hashpartitioning(_key") == 2
    )


def test_weekly_trend_uses_single_shuffle_with_bounded_partitions(spark, history):
    plan = checked_plan(spark, "weekly_position_trend", history)
    assert (
        fixed_task_counts(plan) == [TASKS]
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_stream_position_changes_uses_bounded_partitions_for_large_batch(
    spark, history
):
    job = JOBS["stream_position_changes"]
    with written_plans() as plans:
        assert_matches_sql(job(spark, history, batches=1), job, history)
    totals_task_count, *other_task_counts = sorted(fixed_task_counts("\n".join(plans)))
    assert totals_task_count > 1 and other_task_counts == [TASKS, TASKS]
