"""Shared cleaning rules for duplicate, conflicting and malformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.operators.groups import WithTotals, apply_by_group
from feedlake.operators.joins import key_counts, salted_lookup
from feedlake.schemas import TEAM_ATTRIBUTES

# The season that provider 2's current standings belong to.
CURRENT_SEASON = 2022

LEAGUE_RUN_KEY = ("league_id", "run_at")
LEAGUE_SEASON_KEY = ("league_id", "season")


def get_valid_standings(standings: DataFrame) -> DataFrame:
    """Keep provider 2 standings with a league id, team id and valid position, and add an integer ``position``."""
    position = F.col("overall_league_position")
    valid_df = standings.filter(
        text.is_present("league_id")
        & text.is_present("team_id")
        & text.is_positive_integer(position)
    )
    return valid_df.withColumn("position", position.try_cast("int"))


def get_positions_per_run(snapshots: DataFrame) -> DataFrame:
    """Return one ``position`` per league, team and run, keeping the best if a team has duplicates."""
    grouped = get_valid_standings(snapshots).groupBy("league_id", "team_id", "run_at")
    return grouped.agg(F.min("position").alias("position"))


def get_latest_runs(snapshots: DataFrame) -> DataFrame:
    """Return all rows from each league's latest run. Null, '' and 'None' are treated as distinct league ids."""
    run_counts = key_counts(snapshots, LEAGUE_RUN_KEY)
    latest_runs = run_counts.groupBy("league_id").agg(F.max("run_at").alias("run_at"))
    return salted_lookup(
        snapshots, latest_runs, LEAGUE_RUN_KEY, "left_semi", counts=run_counts
    )


def deduplicate_team_snapshots(team_snapshots: DataFrame) -> DataFrame:
    """Keep one row per team and run, taking the maximum attribute struct so non-null values take precedence."""
    return (
        team_snapshots.filter(text.is_present("team_id"))
        .groupBy("team_id", "run_at")
        .agg(F.max(F.struct(*TEAM_ATTRIBUTES)).alias("values"))
        .select("team_id", "run_at", "values.*")
    )


def season_entries(season_standings: DataFrame) -> DataFrame:
    """Keep the best complete result per league, season and team, by rank, then points, then goal difference."""
    keys = ["league_id", "season", "team_id"]
    result_cols = ["rank", "points", "goals_diff"]
    sort_key = F.struct("rank", F.bitwise_not("points"), F.bitwise_not("goals_diff"))
    return (
        season_standings.dropna(subset=keys + result_cols)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*result_cols), sort_key).alias("result"))
        .select(*keys, "result.*")
    )


def season_results(season_standings: DataFrame) -> DataFrame:
    """Return ``season_entries`` with the league season's team count (``teams``) and points above its mean (``surplus``)."""

    def add_season_metrics(df: DataFrame, with_totals: WithTotals) -> DataFrame:
        entries = with_totals(
            season_entries(df), {"teams": F.count("*"), "mean": F.avg("points")}
        )
        return entries.withColumn("surplus", F.col("points") - F.col("mean")).drop(
            "mean"
        )

    return apply_by_group(
        season_standings.drop("team_name").dropna(),
        LEAGUE_SEASON_KEY,
        add_season_metrics,
    )


def get_named_teams(teams: DataFrame) -> DataFrame:
    """Return team ids and names where both are present. Works for either provider."""
    has_id_and_name = text.is_present(
        F.col("team_id").cast("string")
    ) & text.is_present("team_name")
    return teams.filter(has_id_and_name).select("team_id", "team_name")


def get_complete_links(crosswalk: DataFrame) -> DataFrame:
    """Return the crosswalk links that have a team id for both providers."""
    return crosswalk.filter(
        F.col("p1_team_id").isNotNull() & text.is_present("p2_team_id")
    )


def get_latest_links(crosswalk: DataFrame) -> DataFrame:
    """Map each provider 1 team to one provider 2 id. Later links supersede earlier ones; ties go to the smallest id."""
    sort_key = F.struct(
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col("linked_at"), "p2_team_id"
    )
    return (
        get_complete_links(crosswalk)
        .groupBy("p1_team_id")
        .agg(F.min_by("p2_team_id", sort_key).alias("p2_team_id"))
    )
