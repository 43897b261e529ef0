"""Streaming queries over standings snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import schemas
from feedlake.functions import text, times
from feedlake.operators.groups import apply_by_group
from feedlake.operators.joins import lookup, salted_lookup
from feedlake.plans.cleaning import get_latest_runs, get_valid_standings
from feedlake.plans.models.gold import join_standings
from feedlake.schemas import DATE, INT, LONG, TEXT, TIME, record
from feedlake.scratch import materialize
from feedlake.session import run_concurrently
from feedlake.sinks.bucketed import BucketedTable
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table
from feedlake.streaming.batches import (
    CATCH_UP_BATCHES,
    AVAILABLE_NOW,
    Trigger,
    for_each_batch,
    stream_table,
)

TEAM = record(league_id=TEXT, team_id=TEXT)
POSITION_STATS = record(
    runs=LONG, current_position=INT, rises=LONG, falls=LONG, last_change_at=TIME
)
# Fields needed to merge one period's position changes with those of adjacent periods.
FIRST_OBSERVATION = record(first_run_at=TIME, first_position=INT)


def live_gold(lake: Lake) -> BucketedTable:
    """Return the gold table as of the latest batch, including each standing's source run."""
    return lake.bucketed(
        "live_gold", record(schemas.GOLD, run_at=TIME), ["team_key"], copies=True
    )


def start_gold(
    snapshots: DataFrame, teams: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each league's latest run into ``current_standings`` and publish ``live_gold`` after every batch.

    Only current or former teams of the leagues in the batch are rejoined and rewritten.
    """
    current_standings = lake.bucketed(
        "current_standings", record(schemas.STANDINGS, run_at=TIME), ["league_id"]
    )
    gold = live_gold(lake)
    if not gold.files.exists():
        gold.replace(join_standings(teams, current_standings.read()))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        leagues = batch_df.select("league_id").distinct()
        existing_df = current_standings.rows_of(leagues)
        latest_df = materialize(
            get_latest_runs(existing_df.unionByName(batch_df)).distinct(), "standings"
        )
        affected_teams = materialize(
            existing_df.unionByName(latest_df).select("team_id").dropna().distinct(),
            "teams",
        )
        other_leagues_df = lookup(
            lookup(current_standings.read(), affected_teams, ["team_id"], "left_semi"),
            leagues,
            ["league_id"],
            "anti",
        )
        gold_updates = join_standings(
            salted_lookup(teams, affected_teams, ["team_id"], "left_semi"),
            latest_df.union(other_leagues_df),
        )
        # Write gold first: a retried batch needs the old standings to find teams that left a league.
        gold.upsert(gold_updates, affected_teams.toDF("team_key"), batch_id)
        current_standings.upsert(latest_df, leagues, batch_id)

    standings = snapshots.filter(text.is_present("league_id")).drop("stored_at")
    return for_each_batch(standings, lake, "gold", upsert_batch, trigger)


def position_changes(lake: Lake) -> BucketedTable:
    """Return the table of each team's run count, current position, rises and falls."""
    return lake.bucketed(
        "position_changes", record(TEAM, POSITION_STATS), ["league_id"]
    )


def start_position_tracking(
    snapshots: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each team's rise and fall counts in ``position_changes``.

    A late-arriving run can fall between any two existing runs, so all positions are logged. Each batch
    recomputes only the leagues and months it contains, then rolls up those leagues' monthly counts.
    Unaffected buckets are not read, and nothing else is written.
    """
    league_month_keys = ["league_id", "month"]
    totals = position_changes(lake)
    position_log = lake.bucketed(
        "position_log",
        record(TEAM, run_at=TIME, position=INT, month=DATE),
        league_month_keys,
    )
    monthly_schema = record(TEAM, POSITION_STATS, FIRST_OBSERVATION, month=DATE)
    monthly_table = lake.bucketed(
        "monthly_moves", monthly_schema, league_month_keys, bucket_by=["league_id"]
    )

    def update_position_stats(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = materialize(
            batch_df.select(*league_month_keys).distinct(), "touched"
        )
        positions = position_log.rows_of(affected_keys).unionByName(batch_df)
        monthly_stats = _apply_per_league(positions, monthly_moves)
        run_concurrently(
            lake.spark,
            lambda: position_log.append(
                _apply_per_league(batch_df, lambda df: df.distinct()), batch_id
            ),
            lambda: monthly_table.upsert(monthly_stats, affected_keys, batch_id),
        )
        leagues = affected_keys.select("league_id").distinct()
        totals.upsert(
            _apply_per_league(monthly_table.rows_of(leagues), chain_moves),
            leagues,
            batch_id,
        )

    positions = get_valid_standings(snapshots).withColumn(
        "month", times.month_start("run_at")
    )
    return for_each_batch(
        positions.select(*position_log.schema.names),
        lake,
        "position_tracking",
        update_position_stats,
        trigger,
    )


def _apply_per_league(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return apply_by_group(
        df, ["league_id"], lambda leagues_df, _: transform(leagues_df)
    )


def monthly_moves(positions: DataFrame) -> DataFrame:
    """Aggregate position changes per team and month. Pre-aggregates by day so no window holds a month of runs."""
    runs = positions.groupBy(*TEAM.names, F.col("run_at").alias("first_run_at")).agg(
        F.min("position").alias("first_position"),
        F.min("position").alias("current_position"),
        F.lit(1).alias("runs"),
        F.lit(0).alias("rises"),
        F.lit(0).alias("falls"),
        F.lit(None).cast(TIME).alias("last_change_at"),
    )
    return chain_moves(
        chain_moves(runs, day=F.to_date("first_run_at")),
        month=times.month_start("first_run_at"),
    )


def chain_moves(periods: DataFrame, **longer_period: Column) -> DataFrame:
    """Roll up each team's position changes over consecutive periods, including changes at period boundaries."""
    keys = [*TEAM.names, *longer_period]
    window = Window.partitionBy(*keys).orderBy("first_run_at")
    position_delta = F.col("step")
    return (
        periods.withColumns(longer_period)
        .withColumn(
            "step", F.col("first_position") - F.lag("current_position").over(window)
        )
        .groupBy(*keys)
        .agg(
            F.sum("runs").alias("runs"),
            F.max_by("current_position", "first_run_at").alias("current_position"),
            (F.sum("rises") + F.count_if(position_delta < 0)).alias("rises"),
            (F.sum("falls") + F.count_if(position_delta > 0)).alias("falls"),
            F.max(
                F.coalesce(
                    "last_change_at", F.when(position_delta != 0, F.col("first_run_at"))
                )
            ).alias("last_change_at"),
            F.min("first_run_at").alias("first_run_at"),
            F.min_by("first_position", "first_run_at").alias("first_position"),
        )
    )


def stream_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Update the gold table as standings snapshots arrive. A league's latest run replaces its earlier ones."""
    lake = Lake(spark, output)
    snapshots = stream_table(lake, data_dir, "standing_snapshots", batches)
    start_gold(
        snapshots, load_table(spark, data_dir, "raw_teams"), lake
    ).awaitTermination()
    return live_gold(lake).read()


def stream_position_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Count each team's rises and falls as snapshots arrive, correcting the counts for late-arriving runs."""
    lake = Lake(spark, output)
    start_position_tracking(
        stream_table(lake, data_dir, "standing_snapshots", batches), lake
    ).awaitTermination()
    return position_changes(lake).read()
