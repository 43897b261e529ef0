"""Point-in-time and historical views of the teams and gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import times
from feedlake.operators.as_of import as_of_join
from feedlake.operators.sequences import collapse_runs
from feedlake.plans.cleaning import get_latest_runs, deduplicate_team_snapshots
from feedlake.plans.models.gold import join_standings
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table

DEFAULT_AS_OF = datetime(2023, 3, 1)


def teams_as_of(team_snapshots: DataFrame, moment: datetime) -> DataFrame:
    """Return the latest full load of teams that started at or before ``moment``."""
    run_at = F.col("run_at")
    (last_run,) = (
        team_snapshots.filter(run_at <= times.moment(moment)).agg(F.max(run_at)).first()
    )
    # Filter on a literal so that predicate pushdown skips the other runs' Parquet row groups.
    return team_snapshots.filter(
        run_at == times.moment(last_run) if last_run else F.lit(False)
    ).drop("run_at")


def standings_as_of(standing_snapshots: DataFrame, moment: datetime) -> DataFrame:
    """Return each league's latest run, using only rows stored at or before ``moment``.

    Leagues are fetched on independent schedules, so the latest run is selected per league.
    """
    cutoff = times.moment(moment)
    visible = standing_snapshots.filter(
        (F.col("run_at") <= cutoff) & (F.col("stored_at") <= cutoff)
    ).drop("stored_at")
    return get_latest_runs(visible)


def gold_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the gold table from the data available at ``moment``, for auditing past reports."""
    teams = teams_as_of(load_table(spark, data_dir, "team_snapshots"), moment)
    standings = standings_as_of(
        load_table(spark, data_dir, "standing_snapshots"), moment
    )
    return join_standings(
        teams, standings.withColumnRenamed("run_at", "standings_run_at")
    )


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every historical standing to the team's name, country and founding year as of that run."""
    standings = load_table(spark, data_dir, "standing_snapshots").select(
        "run_at", *schemas.STANDINGS.names
    )
    teams = deduplicate_team_snapshots(
        load_table(spark, data_dir, "team_snapshots")
    ).withColumnRenamed("run_at", "team_run_at")
    joined = as_of_join(
        standings, teams, key="team_id", time="run_at", version_time="team_run_at"
    )
    return joined.select(*standings.columns, *schemas.TEAM_ATTRIBUTES, "team_run_at")


def team_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 table that tracks changes to each team's name, country and founding year.

    A team's absence from a run does not close its version. Reverting to earlier values opens a new one.
    """
    snapshots = deduplicate_team_snapshots(
        load_table(spark, data_dir, "team_snapshots")
    )
    versions = collapse_runs(
        snapshots,
        ["team_id"],
        ["run_at"],
        schemas.TEAM_ATTRIBUTES,
        span=times.week_start,
    ).select(
        "team_id",
        F.col("number").cast("int").alias("version"),
        *schemas.TEAM_ATTRIBUTES,
        F.col("first.run_at").alias("valid_from"),
        F.col("next.run_at").alias("valid_to"),
        F.col("last.run_at").alias("last_seen"),
    )
    return Lake(spark, output).publish("team_history", versions)
