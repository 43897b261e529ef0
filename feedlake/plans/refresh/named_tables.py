"""Query the tables published by the refresh jobs with Spark SQL."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.functions import times
from feedlake.operators.frames import union_labelled
from feedlake.plans.refresh.ingestion import Run
from feedlake.plans.refresh.layers import refresh
from feedlake.sinks.lake import Lake
from feedlake.sources.stored_replies import LatestReplyTransport
from feedlake.sources.tables import load_table

RUN_TIMES = (datetime(2023, 6, 1, 6), datetime(2023, 6, 12, 6))
REPORT_TABLES = (
    "silver_teams",
    "silver_standings",
    "team_snapshots",
    "standing_snapshots",
)


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Replay the daily refresh for past run times, then query each table by name from a new session.

    Each run uses the responses fetched before its run time, and may be empty. The silver tables end up
    with the latest run, and the two snapshot tables with all runs. A rerun resumes from the last loaded run.
    """
    lake = Lake(spark, output).attach()
    read_table = functools.partial(load_table, spark, data_dir)
    loaded_run_id = lake.table("raw_teams").version().progress
    resume_at = next(
        (run_at for run_at in run_times if times.run_id(run_at) == loaded_run_id),
        min(run_times),
    )
    for run_at in sorted(run_at for run_at in run_times if run_at >= resume_at):
        replay_transport = LatestReplyTransport(
            read_table, until=run_at - timedelta.resolution
        )
        refresh(
            Run(replay_transport, lake, run_at),
            read_table("league_requests"),
            allow_empty=True,
        )

    new_session = Lake(spark.newSession(), lake.root).attach().spark
    df = union_labelled(
        "table_name",
        {name: new_session.sql(f"SELECT * FROM {name}") for name in REPORT_TABLES},
    )
    return df.select(
        "table_name",
        "run_at",
        *schemas.TEAMS.names,
        "league_id",
        "overall_league_position",
    )
