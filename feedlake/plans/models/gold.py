"""Gold tables from provider 2: teams with their league positions, and their venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.functions import text
from feedlake.operators.joins import many_to_many_join, left_join_one_to_many
from feedlake.operators.payloads import flatten
from feedlake.plans.flattening.entities import load_latest_team_lists
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table


def join_standings(teams: DataFrame, standings: DataFrame) -> DataFrame:
    """Left join teams to standings on the exact team id.

    The team's id is renamed to ``team_key``. Duplicate ids fan out, and '' and 'None' are treated as
    ordinary ids, so records that arrived without an id can form a heavily skewed join key.
    """
    return many_to_many_join(
        teams.withColumnRenamed("team_id", "team_key"),
        standings,
        "team_key",
        "team_id",
        "left",
    )


def gold_teams_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team with its league position, if any, preserving the provider's raw values."""
    return join_standings(
        load_table(spark, data_dir, "raw_teams"),
        load_table(spark, data_dir, "raw_standings"),
    )


def gold_clean(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a cleaned gold table for analysts, with one row per team and league.

    Text is trimmed, missing-value placeholders become null, and years and positions are parsed as numbers.
    Conflicting rows are resolved by taking the minimum of each column.
    """
    teams = (
        _clean_text_columns(load_table(spark, data_dir, "raw_teams"))
        .dropna(subset=["team_id"])
        .groupBy("team_id")
        .agg(
            F.min("team_name").alias("team_name"),
            F.min("team_country").alias("team_country"),
            F.min(text.parse_year("team_founded")).alias("founded_year"),
        )
    )
    standings = (
        _clean_text_columns(load_table(spark, data_dir, "raw_standings"))
        .dropna(subset=["team_id", "league_id"])
        .groupBy("team_id", "league_id")
        .agg(F.min(text.position("overall_league_position")).alias("league_position"))
    )
    return Lake(spark, output).publish(
        "gold_clean", left_join_one_to_many(teams, standings, "team_id")
    )


def venue_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the current teams' venues, with the capacity, surface and team count of each."""
    venues = (
        flatten(load_latest_team_lists(spark, data_dir), layouts.VENUES)
        .dropna(subset=["venue_name", "venue_city"])
        .groupBy("venue_name", "venue_city")
        .agg(
            F.count_distinct("team_id").alias("teams"),
            F.max(text.digits_or_null("venue_capacity", 1, 9).cast("int")).alias(
                "capacity"
            ),
            F.min(F.lower("venue_surface")).alias("surface"),
        )
    )
    return Lake(spark, output).publish("venues", venues)


def _clean_text_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[text.null_if_missing(F.trim(name)).alias(name) for name in df.columns]
    )
