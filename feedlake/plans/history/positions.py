"""League position history. Rows without a league, a team or a parseable position are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import text, times
from feedlake.operators.groups import apply_by_group
from feedlake.operators.joins import key_counts, lookup, salted_lookup
from feedlake.operators.sequences import add_sequence_numbers
from feedlake.plans.cleaning import (
    LEAGUE_RUN_KEY,
    get_valid_standings,
    get_positions_per_run,
)
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table

DAYS_PER_WEEK = 7
MOVING_AVERAGE_WEEKS = 4


def number_league_runs(runs: DataFrame) -> DataFrame:
    """Add ``run_number`` (1-based per league) and ``next_run_at`` to distinct (league, run) pairs."""
    numbered = add_sequence_numbers(
        runs.select(*LEAGUE_RUN_KEY), ["league_id"], "run_at"
    )
    return numbered.withColumnsRenamed(
        {"ordinal": "run_number", "next_time": "next_run_at"}
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each league's consecutive snapshots into a change feed of added, removed and moved teams."""
    standings = get_valid_standings(load_table(spark, data_dir, "standing_snapshots"))
    run_counts = key_counts(standings, LEAGUE_RUN_KEY)
    # Each row supplies the new value in its own run's diff and the old value in the next run's diff.
    diff_run_times = F.array(
        F.when(F.col("run_number") > 1, F.col("run_at")), "next_run_at"
    )
    old_position = F.col("old_position")
    new_position = F.col("new_position")
    change_type = (
        F.when(old_position.isNull(), "added")
        .when(new_position.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        salted_lookup(
            standings,
            number_league_runs(run_counts),
            LEAGUE_RUN_KEY,
            "left",
            counts=run_counts,
            dealt=True,
        )
        .select(
            "league_id",
            "team_id",
            "position",
            F.posexplode(diff_run_times).alias("is_old", "run_at"),
        )
        .filter(F.col("run_at").isNotNull())
        .groupBy("league_id", "run_at", "team_id")
        .agg(
            F.min(F.when(F.col("is_old") == 1, F.col("position"))).alias(
                "old_position"
            ),
            F.min(F.when(F.col("is_old") == 0, F.col("position"))).alias(
                "new_position"
            ),
        )
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            "league_id",
            "run_at",
            "team_id",
            change_type.alias("change_type"),
            old_position,
            new_position,
        )
    )


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive runs in which a team led its league, and the run that ended it."""
    team_key = ["league_id", "team_id"]
    standings = get_valid_standings(load_table(spark, data_dir, "standing_snapshots"))
    # In a single pass, keep each run's leaders and collapse all other teams into one row with a null team_id.
    leader_id = F.when(F.col("position") == 1, F.col("team_id")).alias("team_id")
    run_leaders = materialize(
        standings.select("league_id", "run_at", leader_id).distinct(), "leaders"
    )
    numbered = add_sequence_numbers(run_leaders.dropna(), team_key, "run_at")
    # Gaps and islands: the league's run number minus the team's ordinal is constant within a streak.
    streak_id = (F.col("run_number") - F.col("ordinal")).alias("spell")
    return (
        lookup(
            numbered,
            number_league_runs(run_leaders.select(*LEAGUE_RUN_KEY).distinct()),
            LEAGUE_RUN_KEY,
            "left",
        )
        .groupBy(*team_key, streak_id)
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count("*").alias("runs"),
            F.max_by("next_run_at", "run_at").alias("ended_at"),
        )
        .drop("spell")
    )


def weekly_position_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's weekly closing, best and worst positions, places gained and four-week moving average."""
    snapshots = load_table(spark, data_dir, "standing_snapshots").filter(
        text.is_present("league_id")
    )
    return apply_by_group(
        snapshots, ["league_id"], lambda df, _: _compute_weekly_trend(df)
    )


def _compute_weekly_trend(snapshots: DataFrame) -> DataFrame:
    team_key = ["league_id", "team_id"]
    weekly_positions = (
        get_positions_per_run(snapshots)
        .groupBy(*team_key, times.week_start("run_at").alias("week_start"))
        .agg(
            F.max_by("position", "run_at").alias("closing_position"),
            F.min("position").alias("best_position"),
            F.max("position").alias("worst_position"),
        )
    )
    # Each window partition has one row per calendar week, regardless of how often the league is polled.
    epoch_day = F.unix_date("week_start")
    closing_position = F.col("closing_position")
    team_window = Window.partitionBy(*team_key).orderBy("day")
    is_consecutive_week = F.lag("day").over(team_window) == F.col("day") - DAYS_PER_WEEK
    moving_avg_window = team_window.rangeBetween(
        -(MOVING_AVERAGE_WEEKS - 1) * DAYS_PER_WEEK, 0
    )
    trend_cols = {
        "climb": F.when(
            is_consecutive_week,
            F.lag(closing_position).over(team_window) - closing_position,
        ),
        "average_4w": F.avg(closing_position).over(moving_avg_window),
    }
    return (
        weekly_positions.withColumn("day", epoch_day)
        .withColumns(trend_cols)
        .drop("day")
    )
