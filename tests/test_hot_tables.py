"""Test the jobs with hot key handling on skewed input tables."""

from __future__ import annotations

import pytest
from feedlake.operators.joins import HOT_KEY_ROWS
from feedlake.plans.cleaning import season_results
from feedlake.sources.tables import load_table
from tests.messy_tables import generate_messy_tables
from tests.support import assert_close, expected_rows, write_tables


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write messy tables skewed by a heavily duplicated standing, a very large league table and a very large season."""
    tables = generate_messy_tables(seed=3)
    row_numbers = range(1, HOT_KEY_ROWS + 2)
    earliest_ts = min(row[3] for row in tables["standing_snapshots"])
    tables["standing_snapshots"] += [("8", "1", "1", earliest_ts, earliest_ts)] * len(
        row_numbers
    )
    tables["standing_snapshots"] += [
        ("1", str(n), str(n // 2), earliest_ts, earliest_ts) for n in row_numbers
    ]
    tables["raw_standings"] += [("1", "1", "1")] * len(row_numbers)
    tables["season_standings"] += [(n, n, "A", n % 90, 0, 2021, 1) for n in row_numbers]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


def test_season_results_match_sql_on_skewed_data(spark, hot_dir):
    sort_keys = [(column, "ascending") for column in ("league_id", "season", "team_id")]
    actual = (
        season_results(load_table(spark, hot_dir, "season_standings"))
        .toArrow()
        .sort_by(sort_keys)
    )
    expected = expected_rows(season_results, hot_dir).sort_by(sort_keys)
    for column in ("team_id", "teams", "surplus"):
        assert_close(actual[column].to_pylist(), expected[column].to_pylist())
