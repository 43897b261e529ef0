"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedlake import cli
from feedlake.jobs import JOBS
from feedlake.sources.tables import load_table
from tests.support import to_multiset, make_df


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        [
            "refresh_both_providers",
            "data",
            "--run-at",
            "2023-06-12T06:00",
            "--season",
            "2021",
            "--allow-empty",
        ]
    )
    assert (options.run_at, options.season, options.allow_empty, options.output) == (
        datetime(2023, 6, 12, 6),
        2021,
        True,
        None,
    )
    assert parse(
        ["incremental_current_standings", "data", "--cuts", "2023-01-05"]
    ).cuts == [datetime(2023, 1, 5)]


def test_job_result_is_previewed_or_saved(spark, messy_dir, tmp_path, capsys):
    cli.main(["oldest_teams", messy_dir])
    assert "founded_year" in capsys.readouterr().out
    cli.main(
        [
            "oldest_teams",
            messy_dir,
            "--per-country",
            "1",
            "--save",
            str(tmp_path / "oldest"),
        ]
    )
    assert {
        row.place for row in load_table(spark, str(tmp_path), "oldest").collect()
    } == {1}


def test_compacts_within_partitions_and_lists_superseded_folders(spark, lake, capsys):
    table = lake.table("log", partition_by=["day"])
    for value in "ab":
        table.append(make_df(spark, "day int, value string", [(1, value), (2, value)]))
    rows = to_multiset(table.read())
    old_folders = table.folders()
    cli.main(["compact_table", table.path])
    assert (
        to_multiset(table.read()) == rows
        and table.partitions() == ["day=1", "day=2"]
        and len(table.folders()) == 2
    )
    cli.main(["list_superseded", table.path])
    assert sorted(capsys.readouterr().out.split()) == sorted(old_folders)


def test_query_reads_tables_from_output_folder(spark, lake, capsys):
    lake.publish("notes", make_df(spark, "note string", [("hello",)]))
    cli.main(["query", lake.root, "SELECT upper(note) FROM notes"])
    assert "HELLO" in capsys.readouterr().out
