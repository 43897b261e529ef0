"""Rebuild the raw, silver and gold layers, strictly in that order.

A failed stage is retried once; a second failure aborts all downstream stages. Tables not yet
rewritten keep their previous version. Rerunning with the same run time resumes the job, or is a
no-op if it already completed. A run older than the loaded data is rejected unless a rollback is
requested. After a refresh, the session can query the tables by name with Spark SQL.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.cleaning import CURRENT_SEASON
from feedlake.plans.models import providers
from feedlake.plans.models.gold import join_standings
from feedlake.plans.models.sql_models import run_model, silver_models
from feedlake.plans.refresh.ingestion import (
    Run,
    ingest_provider_1,
    ingest_provider_2,
    leagues_to_fetch,
    start_run,
)
from feedlake.retry import retry_once
from feedlake.session import run_concurrently
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table

GOLD_TABLE = "gold_teams_standings"


def refresh(
    run: Run, league_requests: DataFrame, allow_empty: bool = False
) -> DataFrame:
    """Ingest provider 2, rebuild the downstream layers, and return the gold table."""
    retry_once(
        "ingestion", lambda: ingest_provider_2(run, league_requests, allow_empty)
    )
    return rebuild_from_raw(run.lake, run.id)


def rebuild_from_raw(lake: Lake, run_id: str) -> DataFrame:
    """Rebuild silver from the lake's raw tables, then gold from silver, and return the gold table."""
    silver_steps = [
        functools.partial(run_model, model, lake, progress=run_id)
        for model in silver_models()
    ]
    teams, standings = _run_stage(lake, "silver", *silver_steps)
    return retry_once(
        "gold",
        lambda: lake.publish(GOLD_TABLE, join_standings(teams, standings), run_id),
    )


def refresh_all(
    run: Run,
    league_requests: DataFrame,
    crosswalk: DataFrame,
    season: int,
    allow_empty: bool = False,
) -> DataFrame:
    """Ingest both providers, combine them in silver, then publish and return the combined gold table."""
    run.check_order()
    lake = run.lake
    seasons, raw = _run_stage(
        lake,
        "ingestion",
        lambda: ingest_provider_1(run, league_requests, season, allow_empty),
        lambda: ingest_provider_2(run, league_requests, allow_empty),
    )
    _run_stage(
        lake,
        "silver",
        lambda: lake.publish(
            "silver_all_teams", providers.all_teams(raw["teams"], seasons), run.id
        ),
        lambda: lake.publish(
            "silver_all_standings",
            providers.all_standings(raw["standings"], seasons),
            run.id,
        ),
        lambda: lake.publish(
            "consolidated_teams",
            providers.consolidated_teams(raw["teams"], seasons, crosswalk),
            run.id,
        ),
    )
    gold = providers.build_combined_gold(
        raw["teams"], raw["standings"], seasons, crosswalk, season
    )
    return retry_once("gold", lambda: lake.publish("gold_all_providers", gold, run.id))


def refresh_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    replies: str | None = None,
    leagues: Sequence[str] = (),
    allow_empty: bool = False,
    rollback: bool = False,
) -> DataFrame:
    """Run the daily refresh: ingest provider 2, rebuild both silver tables, then publish and return gold."""
    run = start_run(spark, data_dir, output, run_at, replies, rollback)
    return refresh(run, leagues_to_fetch(spark, data_dir, leagues), allow_empty)


def refresh_both_providers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    replies: str | None = None,
    season: int = CURRENT_SEASON,
    leagues: Sequence[str] = (),
    allow_empty: bool = False,
    rollback: bool = False,
) -> DataFrame:
    """Run the full refresh: ingest both providers, union and consolidate them, and publish gold from all sources."""
    run = start_run(spark, data_dir, output, run_at, replies, rollback)
    crosswalk = load_table(spark, data_dir, "team_crosswalk")
    return refresh_all(
        run, leagues_to_fetch(spark, data_dir, leagues), crosswalk, season, allow_empty
    )


def _run_stage(lake: Lake, name: str, *steps: Callable) -> list:
    """Run independent steps concurrently, retrying the stage once. Completed steps are no-ops on retry."""
    return retry_once(name, lambda: run_concurrently(lake.spark, *steps))
