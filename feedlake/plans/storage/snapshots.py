"""Write, backfill and compact the snapshot history."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts, schemas
from feedlake.functions import times
from feedlake.operators.frames import union_labelled
from feedlake.operators.groups import WithTotals, apply_by_group
from feedlake.operators.payloads import flatten, parse_bodies
from feedlake.plans.refresh.ingestion import (
    reject_stale_run,
    reject_empty_load,
    replace_raw_tables,
)
from feedlake.schemas import DATE, PROVIDER_2, TEXT, TIME, record
from feedlake.scratch import materialize
from feedlake.sinks.lake import Lake
from feedlake.sources.stored_replies import get_latest_valid_replies
from feedlake.sources.tables import load_table

DAILY_STANDINGS = record(record(run_date=DATE), schemas.STANDINGS)
COMPACTED_STANDINGS = record(record(run_month=TEXT, run_at=TIME), schemas.STANDINGS)
ROWS_PER_COMPACTED_FILE = 1_000_000


def sink_parquet_snapshot(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one teams snapshot per historical run, and return the full history with run ids."""
    snapshot_store = Lake(spark, output).snapshots("teams", PROVIDER_2, schemas.TEAMS)
    teams = load_table(spark, data_dir, "team_snapshots")
    snapshot_store.write_runs(teams.withColumn("run_id", times.run_id_column("run_at")))
    return snapshot_store.history()


def sink_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    rollback: bool = False,
) -> DataFrame:
    """Reload standings from each league's latest valid reply into a snapshot and the raw table, parsing once.

    Unlike regular ingestion, this ignores failed replies, so it can restore the table during an outage.
    Returns the union of both outputs, labeled by the ``sink`` column.
    """
    lake = Lake(spark, output)
    run_id = times.run_id(run_at or times.utc_now())
    standings = flatten(
        parse_bodies(
            get_latest_valid_replies(load_table(spark, data_dir, "standing_replies"))
        ),
        layouts.STANDINGS,
    )
    raw_table = lake.table("raw_standings")
    snapshot_store = lake.snapshots("standings", PROVIDER_2, schemas.STANDINGS)
    if not rollback:
        reject_stale_run(run_id, [raw_table])
    snapshot_df = snapshot_store.ensure(
        run_id, lambda: reject_empty_load(run_id, standings, raw_table)
    )
    raw_df = replace_raw_tables(lake, run_id, {"standings": snapshot_df})["standings"]
    return union_labelled("sink", {"snapshot": snapshot_df, "table": raw_df})


def backfill_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild daily standings snapshots from the stored replies, and load the latest day into the raw table.

    Each partition holds the latest valid reply per league for that run date. The whole range is built in
    one pass and committed atomically, so an interrupted backfill is safe to rerun.
    """
    replies = load_table(spark, data_dir, "standing_replies").withColumn(
        "run_date", F.to_date("run_at")
    )
    if first_day:
        replies = replies.filter(F.col("run_date") >= first_day)
    if last_day:
        replies = replies.filter(F.col("run_date") <= last_day)
    latest_replies = parse_bodies(
        get_latest_valid_replies(replies, ["run_date", "league_id"])
    )

    lake = Lake(spark, output)
    daily_table = lake.table(
        "daily_standings", DAILY_STANDINGS, partition_by=["run_date"]
    )
    affected_partitions = daily_table.partitions_of(replies)
    daily_table.replace_partitions(
        flatten(latest_replies, layouts.STANDINGS, keep=["run_date"]),
        clear=affected_partitions,
    )
    if affected_partitions:
        # An empty day has no partition, so the raw table tracks its current day in a table property.
        raw_table = lake.table("raw_standings", schemas.STANDINGS)
        latest_partition = max(
            *affected_partitions,
            *daily_table.partitions(),
            raw_table.version().properties.get("day", ""),
        )
        raw_table.replace(
            daily_table.read([latest_partition]), properties={"day": latest_partition}
        )
    return daily_table.read()


def get_latest_daily_runs(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the latest run per league and date."""
    columns = ["run_at", *schemas.STANDINGS.names]

    def keep_latest_run(df: DataFrame, with_totals: WithTotals) -> DataFrame:
        with_last_run_df = with_totals(df, {"last_run_at": F.max("run_at")})
        return (
            with_last_run_df.filter("run_at = last_run_at").distinct().select(*columns)
        )

    league_day = F.struct("league_id", F.to_date("run_at").alias("day")).alias(
        "league_day"
    )
    return apply_by_group(
        snapshots.select(*columns, league_day), ["league_day"], keep_latest_run
    )


def compact_snapshots(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the standings history to the latest run per league and day, in a separate table partitioned by month."""
    compacted_df = materialize(
        get_latest_daily_runs(load_table(spark, data_dir, "standing_snapshots")), "kept"
    )
    table = Lake(spark, output).table(
        "compacted_standings", COMPACTED_STANDINGS, partition_by=["run_month"]
    )
    # Size partitions by row count: each task sorts its output, and the data compresses too well to size by bytes.
    num_partitions = max(1, math.ceil(compacted_df.count() / ROWS_PER_COMPACTED_FILE))
    table.arrange = lambda df: df.repartitionByRange(
        num_partitions, *compacted_df.columns
    )
    table.replace(compacted_df.withColumn("run_month", times.format_month("run_at")))
    return table.read()
