"""Incremental loads for the standings tables.

Each load writes only the rows it changes. The tables are bucketed by league, which matches the grain of
the provider's responses, so a load reads only the buckets of the leagues it contains.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts, schemas
from feedlake.functions import text, times
from feedlake.operators.joins import salted_lookup
from feedlake.operators.merge import label_actions, validate_changes
from feedlake.operators.payloads import (
    count_records,
    validate_responses,
    flatten,
    parse_bodies,
)
from feedlake.plans.cleaning import get_valid_standings
from feedlake.schemas import INT, TEXT, TIME, record
from feedlake.scratch import materialize
from feedlake.session import run_concurrently
from feedlake.sinks.bucketed import BucketedTable
from feedlake.sinks.lake import Lake
from feedlake.sources.stored_replies import get_latest_replies, get_latest_valid_replies
from feedlake.sources.tables import load_table

log = logging.getLogger(__name__)

LEAGUE_TEAM_KEY = ("league_id", "team_id")
LAST_POSITIONS = record(
    league_id=TEXT, team_id=TEXT, last_position=INT, first_run_at=TIME, last_run_at=TIME
)
CATCH_UP_CUTOFFS = (datetime(2023, 2, 1), datetime(2023, 4, 1))


def stage_standings(standings: DataFrame) -> DataFrame:
    """Write deduplicated rows to a staging table, flagging missing or conflicting keys in ``problem``."""
    has_key = text.is_present("league_id") & text.is_present("team_id")
    return materialize(validate_changes(standings, LEAGUE_TEAM_KEY, has_key), "staged")


def merge_staged(target: BucketedTable, staged_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert staged rows by league and team, and return the table with each row's ``action``.

    Rows with a ``problem`` are excluded from the merge and written to ``merge_quarantine``.
    """
    changes = staged_df.filter(F.col("problem").isNull()).drop("problem")
    pre_merge_df = target.read()
    run_concurrently(
        lake.spark,
        lambda: target.upsert(changes, changes.select(*LEAGUE_TEAM_KEY)),
        lambda: lake.publish("merge_quarantine", staged_df.dropna(subset=["problem"])),
    )
    return label_actions(target.read(), pre_merge_df, changes, LEAGUE_TEAM_KEY)


def merge_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each league's latest valid reply into the standings, labeling rows 'updated', 'inserted' or 'kept'."""
    lake = Lake(spark, output)
    source_df = flatten(
        parse_bodies(
            get_latest_valid_replies(load_table(spark, data_dir, "standing_replies"))
        ),
        layouts.STANDINGS,
    )
    target, staged_df = run_concurrently(
        spark,
        lambda: _init_table_from_raw(
            lake, "merged_standings", LEAGUE_TEAM_KEY, data_dir
        ),
        lambda: stage_standings(source_df),
    )
    return merge_staged(target, staged_df, lake)


def replace_leagues(target: BucketedTable, replies: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the leagues whose latest reply has standings, and return the table with a ``refreshed`` flag.

    Skipped leagues keep their existing rows and are listed, with the reason, in ``leagues_held_back``.
    """
    problem = F.coalesce(
        "problem", F.when(count_records(layouts.STANDINGS) == 0, "no_standings")
    ).alias("problem")
    responses = materialize(
        validate_responses(get_latest_replies(replies)).select(
            "league_id", "reply_id", "status", "body", problem
        )
    )
    valid_df = responses.filter(F.col("problem").isNull()).select(
        F.col("league_id").cast("string"), "body"
    )

    leagues = valid_df.select("league_id")
    # Key rows by the requested league_id so that the next refresh overwrites them.
    standings = flatten(
        parse_bodies(valid_df),
        layouts.STANDINGS.without("league_id"),
        keep=["league_id"],
    )
    _, skipped_count = run_concurrently(
        lake.spark,
        lambda: target.upsert(standings, leagues),
        lambda: lake.publish(
            "leagues_held_back", responses.dropna(subset=["problem"]).drop("body")
        ).count(),
    )
    if skipped_count:
        log.warning(
            "%d leagues keep their earlier standings; see %s",
            skipped_count,
            lake.path("leagues_held_back"),
        )
    flagged_df = salted_lookup(
        target.read(),
        leagues.withColumn("refreshed", F.lit(True)),
        ["league_id"],
        "left",
    )
    return flagged_df.fillna({"refreshed": False})


def replace_fetched_leagues(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh standings per league, removing teams no longer listed. Failed or empty replies are skipped."""
    lake = Lake(spark, output)
    target = _init_table_from_raw(lake, "league_standings", ["league_id"], data_dir)
    return replace_leagues(
        target, load_table(spark, data_dir, "standing_replies"), lake
    )


def load_new_positions(
    table: BucketedTable, snapshots: DataFrame, cutoff: datetime | None = None
) -> None:
    """Merge snapshot rows stored since the last load, and before ``cutoff`` if given, into the table.

    The ``stored_at`` watermark is committed atomically with the rows. The lower bound is inclusive
    because more rows may have arrived with the same timestamp. The merge is idempotent, so an
    interrupted load is safe to rerun.
    """
    if cutoff:
        snapshots = snapshots.filter(F.col("stored_at") < times.moment(cutoff))
    if watermark := table.files.version().properties.get("read_until"):
        snapshots = snapshots.filter(
            F.col("stored_at") >= times.moment(datetime.fromisoformat(watermark))
        )
    (new_watermark,) = snapshots.agg(F.max("stored_at")).first()
    if new_watermark is None:
        return

    def aggregate_positions(df: DataFrame) -> DataFrame:
        return df.groupBy(*LEAGUE_TEAM_KEY).agg(
            F.max_by(
                "last_position", F.struct("last_run_at", -F.col("last_position"))
            ).alias("last_position"),
            F.min("first_run_at").alias("first_run_at"),
            F.max("last_run_at").alias("last_run_at"),
        )

    positions = get_valid_standings(snapshots).select(
        *LEAGUE_TEAM_KEY, "position", "run_at", "run_at"
    )
    updates = materialize(
        aggregate_positions(positions.toDF(*LAST_POSITIONS.names)), "positions"
    )
    table.update(
        updates,
        lambda existing_df: aggregate_positions(existing_df.unionByName(updates)),
        read_until=new_watermark.isoformat(),
    )


def incremental_current_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cuts: Sequence[datetime] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Incrementally update each team's last known position from snapshot rows added since the last load.

    A large backlog is split into batches at the ``cuts`` timestamps; cutoffs behind the watermark are skipped.
    Late-arriving rows never overwrite a position from a newer run.
    """
    table = Lake(spark, output).bucketed(
        "last_positions", LAST_POSITIONS, LEAGUE_TEAM_KEY, bucket_by=["league_id"]
    )
    snapshots = load_table(spark, data_dir, "standing_snapshots")
    for cutoff in [*sorted(cuts), None]:
        load_new_positions(table, snapshots, cutoff)
    return table.read()


def _init_table_from_raw(
    lake: Lake, name: str, key: Sequence[str], data_dir: str
) -> BucketedTable:
    """Return the job's target table, seeding it from the raw standings if it doesn't exist."""
    table = lake.bucketed(
        name, schemas.STANDINGS, key, bucket_by=["league_id"], copies=True
    )
    if not table.files.exists():
        table.replace(load_table(lake.spark, data_dir, "raw_standings"))
    return table
