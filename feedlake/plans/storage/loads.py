"""Full-table reads, loads and exports."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake import layouts, schemas
from feedlake.functions import json_values as js
from feedlake.operators.conform import cast_to_schema, split_cast_failures
from feedlake.operators.frames import union_all
from feedlake.operators.payloads import (
    document_as,
    parse_ok_responses,
    flatten,
    parse_bodies,
)
from feedlake.plans.history.teams import teams_as_of
from feedlake.plans.models.gold import gold_teams_standings
from feedlake.plans.refresh.ingestion import EmptyLoadError
from feedlake.schemas import LONG, TIME, record
from feedlake.session import run_concurrently
from feedlake.sinks.csv_export import CsvExport
from feedlake.sinks.lake import Lake
from feedlake.sources.stored_replies import get_latest_replies
from feedlake.sources.tables import load_table

log = logging.getLogger(__name__)

TYPED_STANDINGS = record(
    run_at=TIME, league_id=LONG, team_id=LONG, overall_league_position=LONG
)


def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = "season_standings"
) -> DataFrame:
    """Read a table from ``data_dir`` by name, whether it is plain Parquet or was published by a job."""
    return load_table(spark, data_dir, table)


def sink_table_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    moment: datetime = datetime.max,
) -> DataFrame:
    """Restore the raw teams table to the last full snapshot as of ``moment`` (the latest by default)."""
    teams = teams_as_of(load_table(spark, data_dir, "team_snapshots"), moment)
    table = Lake(spark, output).table("raw_teams", schemas.TEAMS)
    if table.exists() and teams.isEmpty():
        raise EmptyLoadError(f"there is no teams snapshot up to {moment}")
    table.replace(teams)
    return table.read()


def append_team_loads(lake: Lake, batches: Iterable[DataFrame]) -> DataFrame:
    """Add batches of teams, each with its ``run_at``, to an append-only table. Columns are matched by name."""
    table = lake.table("team_snapshots", schemas.TABLES["team_snapshots"])
    for batch_df in batches:
        table.append(batch_df)
    return table.read()


def sink_partitioned(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write season standings partitioned by season, overwriting only the partitions present in the reload.

    The table is seeded from the existing history. The reload uses the latest unpaginated response per
    league and season. Partitions are overwritten in full, so leagues missing from a reloaded season are dropped.
    """
    table = Lake(spark, output).table(
        "standings_by_season", schemas.SEASON_STANDINGS, partition_by=["season"]
    )
    if not table.exists():
        table.replace(load_table(spark, data_dir, "season_standings"))

    unpaginated_df = parse_ok_responses(
        load_table(spark, data_dir, "season_replies").filter(F.col("page").isNull())
    )
    valid_df = unpaginated_df.filter(
        document_as(f"struct<response:{js.ANY_ARRAY}>")["response"].isNotNull()
    ).drop("document")
    # Partition by the requested season so that a wrong value in a response body can't overwrite another partition.
    request_keys = ["season", "league_id"]
    layout = layouts.SEASON_STANDINGS.without(*request_keys)
    table.replace_partitions(
        flatten(
            parse_bodies(get_latest_replies(valid_df, request_keys)),
            layout,
            keep=request_keys,
        )
    )
    return table.read()


def load_conformed(
    df: DataFrame, schema: StructType, lake: Lake, name: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``name`` with rows that cast to ``schema`` and ``<name>_quarantine`` with the rest. Return both."""
    valid_df, invalid_df = split_cast_failures(df, schema)
    table = lake.table(name, schema)
    _, quarantine_df = run_concurrently(
        lake.spark,
        lambda: table.replace(valid_df),
        lambda: lake.publish(f"{name}_quarantine", invalid_df),
    )
    return table.read(), quarantine_df


def conform_schema(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the standings history into a table with numeric columns, quarantining rows that fail to cast.

    Returns all rows cast to the target schema. ``misfit`` names the column that failed the cast.
    """
    snapshots = load_table(spark, data_dir, "standing_snapshots")
    loaded_df, quarantine_df = load_conformed(
        snapshots, TYPED_STANDINGS, Lake(spark, output), "typed_standings"
    )
    return union_all([loaded_df, cast_to_schema(quarantine_df, TYPED_STANDINGS)])


def export_gold_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the gold table as CSV with headers, replacing the previous export, and read it back."""
    export = CsvExport(spark, Lake(spark, output).root, "gold_csv", schemas.GOLD)
    export.replace(gold_teams_standings(spark, data_dir))
    log.info("the export's files are in %s", export.path)
    return export.read()
