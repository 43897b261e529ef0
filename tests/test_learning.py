"""Test the fitted models against exact solutions and held-out seasons."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedlake.operators.two_way_ridge import fit_member_effects
from feedlake.plans.cleaning import season_results
from feedlake.plans.learning.clusters import cluster_leagues
from feedlake.plans.learning.forecasts import (
    predict_bottom_three,
    predict_season_points,
)
from feedlake.plans.learning.ratings import team_ratings
from tests.support import expected_rows, make_df, write_tables


def load_season_results(data_dir: str) -> pd.DataFrame:
    return expected_rows(season_results, data_dir).to_pandas()


def with_outcomes(predictions_df, data_dir: str) -> pd.DataFrame:
    outcomes_pdf = load_season_results(data_dir).query("season == 2022")
    joined_pdf = outcomes_pdf.merge(
        predictions_df.toArrow().to_pandas(), how="outer", validate="one_to_one"
    )
    assert len(joined_pdf) == len(outcomes_pdf) and not joined_pdf.isna().any(axis=None)
    return joined_pdf


def exact_member_effects(members, groups, values, penalty: float) -> pd.Series:
    member_ids, member_columns = np.unique(members, return_inverse=True)
    group_ids, group_columns = np.unique(groups, return_inverse=True)
    columns = (member_columns, group_columns + len(member_ids))
    normal_matrix = penalty * np.eye(len(member_ids) + len(group_ids))
    rhs = np.zeros(len(normal_matrix))
    for row in columns:
        np.add.at(rhs, row, values)
        for column in columns:
            np.add.at(normal_matrix, (row, column), 1)
    return pd.Series(np.linalg.solve(normal_matrix, rhs)[: len(member_ids)], member_ids)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_dir, messy_dir) -> str:
    return messy_dir if request.param == "messy" else sample_dir("sf0.01")


def test_ratings_match_exact_ridge_solution(spark, data_dir):
    results_pdf = load_season_results(data_dir)
    strengths = exact_member_effects(
        results_pdf.team_id,
        results_pdf.league_id,
        results_pdf.goals_diff / results_pdf.teams,
        penalty=2,
    )
    ratings_pdf = (
        team_ratings(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("team_id")
        .sort_index()
    )
    assert (
        ratings_pdf.tables_played.to_dict()
        == results_pdf.team_id.value_counts().to_dict()
    )
    assert np.abs(ratings_pdf.rating - 10 - strengths).max() < 1e-6


def test_ridge_converges_with_weak_regularization(spark):
    rng = np.random.default_rng(3)
    members = np.where(rng.random(600) < 0.34, 0, rng.integers(0, 12, 600))
    groups = members // 3 + rng.integers(0, 2, 600)
    values = rng.normal(1, 1, 600)
    observations_df = make_df(
        spark, "member long, group long, value double", zip(members, groups, values)
    )
    effects = (
        fit_member_effects(observations_df, penalty=2)
        .toArrow()
        .to_pandas()
        .set_index("member")
        .effect
    )
    assert (
        np.abs(effects - exact_member_effects(members, groups, values, penalty=2)).max()
        < 1e-6
    )


def test_ridge_terminates_when_values_are_too_large_for_tolerance(spark):
    members = [1, 1, 2, 3]
    groups = [1, 2, 2, 1]
    values = [1e18 / 3, -7e16, 5.0, 1e17 / 7]
    observations_df = make_df(
        spark, "member long, group long, value double", zip(members, groups, values)
    )
    effects = (
        fit_member_effects(observations_df, penalty=2)
        .orderBy("member")
        .toArrow()["effect"]
    )
    assert np.allclose(
        effects, exact_member_effects(members, groups, values, penalty=2), rtol=1e-9
    )


def test_points_forecast_beats_mean_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    eval_pdf = with_outcomes(predict_season_points(spark, data_dir), data_dir)
    assert np.linalg.norm(
        eval_pdf.surplus - eval_pdf.predicted_surplus
    ) <= 0.96 * np.linalg.norm(eval_pdf.surplus)


def test_bottom_three_risk_meets_auc_threshold(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    eval_pdf = with_outcomes(predict_bottom_three(spark, data_dir), data_dir)
    assert eval_pdf.bottom_three.equals(eval_pdf["rank"] > eval_pdf.teams - 3)
    risk_diffs = np.subtract.outer(
        eval_pdf.risk[eval_pdf.bottom_three].to_numpy(),
        eval_pdf.risk[~eval_pdf.bottom_three].to_numpy(),
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.64


def test_forecasts_cover_every_team_in_messy_tables(spark, messy_dir):
    assert np.isfinite(
        with_outcomes(
            predict_season_points(spark, messy_dir), messy_dir
        ).predicted_surplus
    ).all()
    assert (
        with_outcomes(predict_bottom_three(spark, messy_dir), messy_dir)
        .risk.between(0, 1)
        .all()
    )


def test_forecasts_fall_back_to_baseline_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, season_standings=[(n, n, "A", 9 - n, 0, 2022, 1) for n in range(1, 7)]
    )
    assert {
        row.predicted_surplus
        for row in predict_season_points(spark, data_dir).collect()
    } == {0.0}
    assert {row.risk for row in predict_bottom_three(spark, data_dir).collect()} == {
        0.5
    }


@pytest.mark.parametrize(
    "forecast, column",
    [(predict_season_points, "predicted_surplus"), (predict_bottom_three, "risk")],
)
def test_forecasts_have_no_target_leakage(
    spark, sample_dir, tmp_path, forecast, column
):
    data_dir = sample_dir("sf0.001")
    rows = pq.read_table(Path(data_dir, "season_standings.parquet")).to_pylist()
    for row in rows:
        if row["season"] == 2022:
            row.update(
                {
                    name: 50 - row[name]
                    for name in ("rank", "points", "goals_diff")
                    if row[name] is not None
                }
            )
    original_predictions, reversed_season_predictions = (
        forecast(spark, input_dir)
        .orderBy("league_id", "team_id")
        .toArrow()[column]
        .to_numpy()
        for input_dir in (data_dir, write_tables(tmp_path, season_standings=rows))
    )
    assert np.allclose(original_predictions, reversed_season_predictions, atol=1e-6)


def test_clusters_have_low_inertia_and_assign_rows_to_nearest_centroid(spark, data_dir):
    clusters_pdf = (
        cluster_leagues(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["league_id", "season"])
        .sort_index()
    )
    points_by_league_season = {
        key: np.sort(points)
        for key, points in load_season_results(data_dir)
        .groupby(["league_id", "season"])
        .points
        if len(points) > 1
    }
    features = np.array(
        [
            (len(p), p.std() / len(p), (p[-1] - p[-2]) / len(p))
            for p in points_by_league_season.values()
        ]
    )
    assert list(clusters_pdf.index) == list(points_by_league_season)
    assert np.allclose(clusters_pdf[["teams", "spread", "margin"]], features)
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id].sum()
        <= 0.6 * (scaled_features**2).sum()
    )


def test_identical_league_seasons_share_a_cluster(spark, tmp_path):
    standings = [
        (n, n, "A", 3 * n, 0, season, 1) for n in (1, 2, 3) for season in (2020, 2021)
    ]
    assert [
        row.cluster_id
        for row in cluster_leagues(
            spark, write_tables(tmp_path, season_standings=standings)
        ).collect()
    ] == [0, 0]
