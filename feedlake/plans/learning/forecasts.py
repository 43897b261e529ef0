"""Preseason forecasts.

League membership is the only input taken from the target season. Each team's features are derived
from its prior seasons and then centred on the mean of the league it is about to play in.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.groups import WithTotals, apply_by_group
from feedlake.operators.joins import lookup
from feedlake.plans.cleaning import CURRENT_SEASON, LEAGUE_SEASON_KEY, season_results
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table

BOTTOM_PLACES = 3
REG_PARAM = 0.001


def predict_season_points(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Predict each team's end-of-season points relative to its league's average."""
    df, feature_names = build_preseason_features(
        load_table(spark, data_dir, "season_standings"), season
    )
    # Scale by league size: larger leagues play more matches, so the same advantage yields more points.
    df = _assemble_features(
        df, [F.col(name) * F.col("teams") for name in feature_names]
    )
    train_df = df.filter(F.col("season") < season)
    scoring_df = df.filter(F.col("season") == season)
    if train_df.filter(F.col("surplus") != 0).isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(labelCol="surplus", regParam=REG_PARAM, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
    return predictions.select(
        "league_id", "team_id", "points", F.col("prediction").alias("predicted_surplus")
    )


def predict_bottom_three(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return each team's predicted probability of a bottom-three finish, along with the actual outcome."""
    df, feature_names = build_preseason_features(
        load_table(spark, data_dir, "season_standings"), season
    )
    is_bottom_three = F.col("rank") > F.col("teams") - BOTTOM_PLACES
    df = df.withColumns(
        {"bottom_three": is_bottom_three, "label": is_bottom_three.cast("double")}
    )
    df = _assemble_features(df, [*map(F.col, feature_names), F.log("teams")])
    train_df = df.filter(F.col("season") < season)
    scoring_df = df.filter(F.col("season") == season)
    if train_df.select("label").distinct().count() < 2:
        predictions = scoring_df.withColumn(
            "risk", F.least(BOTTOM_PLACES / F.col("teams"), F.lit(1.0))
        )
    else:
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(train_df)
        predictions = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return predictions.select("league_id", "team_id", "bottom_three", "risk")


def build_preseason_features(
    season_standings: DataFrame, last_season: int
) -> tuple[DataFrame, list[str]]:
    """Return the results through ``last_season`` with preseason features added, and the feature column names."""
    results = materialize(
        season_results(season_standings.filter(F.col("season") <= last_season)),
        "results",
    )
    history = _build_team_history_features(results)
    feature_names = [
        name for name in history.columns if name not in ("team_id", "season")
    ]
    joined = materialize(
        lookup(results, history, ["team_id", "season"], "left"), "histories"
    )

    def subtract_league_means(df: DataFrame, with_totals: WithTotals) -> DataFrame:
        with_means = with_totals(
            df, {f"mean_{name}": F.avg(name) for name in feature_names}
        )
        centred_cols = [
            (F.col(name) - F.col(f"mean_{name}")).alias(name) for name in feature_names
        ]
        return with_means.select(*results.columns, *centred_cols)

    return (
        materialize(
            apply_by_group(joined, LEAGUE_SEASON_KEY, subtract_league_means), "features"
        ),
        feature_names,
    )


def _build_team_history_features(results: DataFrame) -> DataFrame:
    """Build features per team and season from the team's prior seasons. Missing values default to zero."""
    team_seasons = results.groupBy("team_id", "season").agg(
        F.min("league_id").alias("league_id"),
        F.avg(F.col("surplus") / F.col("teams")).alias("form"),
        F.avg(F.col("goals_diff") / F.col("teams")).alias("goals"),
    )
    team_window = Window.partitionBy("team_id").orderBy("season")
    prior_seasons_window = team_window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_column(name: str, seasons_ago: int = 1) -> Column:
        return F.lag(name, seasons_ago).over(team_window)

    def lag_if_same_league(name: str, seasons_ago: int) -> Column:
        return F.when(
            lag_column("league_id", seasons_ago) == F.col("league_id"),
            lag_column(name, seasons_ago),
        )

    changed_league = lag_column("league_id") != F.col("league_id")
    feature_exprs = {
        "last_form": lag_if_same_league("form", 1),
        "last_goals": lag_if_same_league("goals", 1),
        "second_last_form": lag_if_same_league("form", 2),
        "third_last_form": lag_if_same_league("form", 3),
        "career_form": F.avg("form").over(prior_seasons_window),
        "form_elsewhere": F.when(changed_league, lag_column("form")),
        "promoted": changed_league & (lag_column("form") > 0),
        "relegated": changed_league & (lag_column("form") < 0),
        "newcomer": lag_column("season").isNull(),
    }
    return team_seasons.select(
        "team_id",
        "season",
        *[
            F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
            for name, expr in feature_exprs.items()
        ],
    )


def _assemble_features(df: DataFrame, feature_exprs: list[Column]) -> DataFrame:
    input_cols = {f"input_{index}": expr for index, expr in enumerate(feature_exprs)}
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        df.withColumns(input_cols)
    )
