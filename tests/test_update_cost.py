"""Write amplification test: updating one league in a large table writes roughly that league's row count."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from feedlake.jobs import JOBS
from feedlake.session import run_concurrently
from tests.support import at, get_file_mtimes, make_reply, write_tables

UPDATING_JOBS = """merge_upsert replace_fetched_leagues incremental_current_standings stream_upsert_teams
    stream_pair_branches stream_gold stream_position_changes""".split()
LEAGUES, TEAMS = 500, 20


def load(directory: Path, leagues: range, minute: int) -> str:
    def make_standings(league: int) -> list[dict]:
        team_positions = [
            (str(league * TEAMS + n), str((n + minute) % TEAMS + 1))
            for n in range(TEAMS)
        ]
        return [
            dict(
                league_id=str(league), team_id=t, team_key=t, overall_league_position=p
            )
            for t, p in team_positions
        ]

    replies = [
        make_reply(
            minute + n, json.dumps(make_standings(n)), league_id=n, run_at=at(minute)
        )
        for n in leagues
    ]
    all_rows = [row for league in range(LEAGUES) for row in make_standings(league)]
    return write_tables(
        directory,
        raw_teams=all_rows,
        raw_standings=all_rows,
        team_replies=replies,
        standing_replies=replies,
        standing_snapshots=[
            r | {"run_at": at(minute), "stored_at": at(minute)}
            for n in leagues
            for r in make_standings(n)
        ],
    )


def count_parquet_rows(files) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def test_small_update_has_bounded_write_amplification(spark, tmp_path):
    def run_update_jobs(data_dir: str) -> dict[str, set[Path]]:
        run_concurrently(
            spark,
            *[
                partial(JOBS[n], spark, data_dir, output=str(tmp_path / n))
                for n in UPDATING_JOBS
            ],
        )
        return {name: set(get_file_mtimes(tmp_path / name)) for name in UPDATING_JOBS}

    files_before = run_update_jobs(load(tmp_path / "data", range(LEAGUES), minute=0))
    files_after = run_update_jobs(load(tmp_path / "data", range(7, 8), minute=1001))
    write_ratios = {
        name: count_parquet_rows(files_after[name] - files_before[name])
        / count_parquet_rows(files_before[name])
        for name in UPDATING_JOBS
    }
    assert all(
        0 < ratio <= 3 / LEAGUES for ratio in write_ratios.values()
    ), write_ratios
