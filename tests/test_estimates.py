"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlake.plans.reports.capacity import (
    approx_distinct_teams,
    approx_hot_keys,
    approx_reply_quantiles,
)
from feedlake.schemas import REPLY_TABLES
from tests.support import run_sql, to_tuples


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_dir, messy_dir) -> str:
    return messy_dir if request.param == "messy" else sample_dir("sf0.1")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT level, period, count(*),
               count(DISTINCT team_id) FILTER (team_id NOT IN ('', 'None')),
               count(DISTINCT league_id) FILTER (league_id NOT IN ('', 'None'))
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                   unnest([strftime(run_at, '%Y-%m-%d'), strftime(run_at, '%Y-%m'), 'all']) AS period
            FROM standing_snapshots
        )
        GROUP BY ALL
        """,
        data_dir,
    )
    for actual, expected in zip(
        sorted(to_tuples(approx_distinct_teams(spark, data_dir))),
        sorted(to_tuples(exact_counts)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    measures = {
        "body_bytes": "strlen(body)",
        "delay_us": "epoch_us(stored_at) - epoch_us(fetched_at)",
    }
    rows = approx_reply_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (s, m, p) for s in REPLY_TABLES for m in measures for p in (50, 90, 99)
    )
    for row in rows:
        query = (
            f"SELECT {measures[row.measure]} AS v FROM {row.source} WHERE v IS NOT NULL"
        )
        values = run_sql(query, data_dir)["v"].to_numpy()
        assert row.value_count == len(values) and row.estimate in values
        assert np.mean(values <= row.estimate) * 100 >= row.percentile - 0.5
        assert np.mean(values < row.estimate) * 100 <= row.percentile + 0.5


def test_hot_keys_include_all_frequent_and_no_rare_values(spark, data_dir):
    rows = to_tuples(approx_hot_keys(spark, data_dir))
    for column in ("league_id", "team_id"):
        counts = dict(
            to_tuples(
                run_sql(
                    f"SELECT {column}, count(*) FROM standing_snapshots GROUP BY ALL",
                    data_dir,
                )
            )
        )
        total = sum(counts.values())
        estimates = {
            value: estimate for name, value, estimate in rows if name == column
        }
        assert {value for value, count in counts.items() if count >= 0.004 * total} - {
            None
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert value is not None and counts[value] >= 0.002 * total
            assert abs(estimate - counts[value]) <= math.ceil(0.001 * total)
