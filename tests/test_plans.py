"""Test the scans and shuffles in the jobs' physical plans when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedlake.jobs import JOBS
from tests.support import at, final_plan, session_settings, write_tables, written_plans

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, messy_dir):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield lambda name: final_plan(JOBS[name](spark, messy_dir))


def find_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def windows_partitioned_by_span(plan: str) -> bool:
    window_specs = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan
    )
    return {"_span" in spec for spec in window_specs} == {True}


@pytest.mark.parametrize(
    "name, table",
    [
        ("changed_replies", "team_replies"),
        ("fetch_outages", "standing_replies"),
        ("flatten_teams_wide", "team_replies"),
        ("payload_schema_drift", "team_replies"),
    ],
)
def test_response_table_is_scanned_once(plan_of, name, table):
    assert len(find_scans(plan_of(name), table)) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    (responses_scan,) = find_scans(plan_of("flatten_teams_wide"), "team_replies")
    assert (
        "EqualTo(status,200)" in responses_scan
        and "error" not in responses_scan.partition("ReadSchema")[2]
    )

    (teams_scan,) = find_scans(plan_of("gold_join_audit"), "raw_teams")
    assert teams_scan.endswith("ReadSchema: struct<team_id:string>")

    as_of_plan = plan_of("gold_as_of")
    assert [
        "EqualTo(run_at" in scan for scan in find_scans(as_of_plan, "team_snapshots")
    ] == [True]
    assert {
        "LessThanOrEqual(stored_at" in scan
        for scan in find_scans(as_of_plan, "standing_snapshots")
    } == {True}


@pytest.mark.parametrize(
    "name", ["changed_replies", "fetch_outages", "snapshot_changes", "leader_spells"]
)
def test_windows_are_partitioned_or_ordered_by_span(plan_of, name):
    assert windows_partitioned_by_span(plan_of(name))


def test_gold_history_uses_span_windows_for_team_with_many_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        team_snapshots=[("1", "A", "", "", at(minute)) for minute in range(100)],
        standing_snapshots=[("1", "1", "1", at(50), at(50))],
    )
    assert windows_partitioned_by_span(
        final_plan(JOBS["gold_history"](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name", ["league_table_check", "season_rank_check", "all_time_table"]
)
def test_unskewed_league_tables_require_one_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1


def test_gold_join_shuffles_each_side_once(plan_of):
    assert plan_of("gold_teams_standings").count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name",
    """flatten_teams flatten_standings flatten_season_standings extract_fields explode_array explode_envelope
    filter_not_null filter_objects stringify_fields payload_schema_drift""".split(),
)
def test_status_filter_is_pushed_down_and_bodies_are_parsed_once_before_any_shuffle(
    plan_of, name
):
    _, pre_parse_plan = plan_of(name).split("parseJson")
    assert "Exchange" not in pre_parse_plan
    assert (
        pre_parse_plan.count("EqualTo(status,200)")
        == pre_parse_plan.count("FileScan")
        > 0
    )


def test_reject_log_parses_each_body_once(spark, messy_dir):
    with written_plans() as plans:
        JOBS["reject_log"](spark, messy_dir)
    assert "".join(plans).count("parseJson") == 1


def test_gold_history_supports_predicate_pushdown(spark, plan_of, messy_dir):
    (scan,) = find_scans(
        final_plan(JOBS["gold_history"](spark, messy_dir).where("league_id = '1'")),
        "standing_snapshots",
    )
    assert "EqualTo(league_id,1)" in scan


def test_sql_gold_model_distributes_skewed_many_to_many_join_across_partitions(
    spark, plan_of, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_teams=[("", "A")] * 5000
        + [(None, "B"), ("lone", "C")] * 2500
        + [("1", "D")],
        raw_standings=[("1", "", "1")] * 5000
        + [("1", "1", "1"), ("1", None, "1")] * 2500,
    )
    gold_df = JOBS["sql_model"](spark, data_dir)
    partition_counts_pdf = (
        gold_df.groupBy("team_name", F.spark_partition_id()).count().toPandas()
    )
    assert partition_counts_pdf.groupby("team_name")["count"].sum().to_dict() == {
        "A": 25_000_000,
        "B": 2500,
        "C": 2500,
        "D": 2500,
    }
    assert partition_counts_pdf["count"].max() < 10_000_000
