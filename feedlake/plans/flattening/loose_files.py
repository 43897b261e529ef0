"""Load responses that arrive as files, for example from a partner or a manual download."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.operators.payloads import HTTP_OK, flatten, parse_bodies
from feedlake.scratch import materialize, scratch_dir
from feedlake.sinks.lake import Lake
from feedlake.sources.reply_files import read_reply_files, write_reply_files
from feedlake.sources.stored_replies import get_latest_replies
from feedlake.sources.tables import load_table

log = logging.getLogger(__name__)


def replay_reply_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    folder: str | None = None,
    export: bool = True,
) -> DataFrame:
    """Export each league's latest teams response as a file, then load the teams from those files alone.

    The result is what a recipient of the folder would be able to load. Set ``export=False`` to load
    an externally supplied folder as is.
    """
    folder = folder or scratch_dir(spark, "reply-files")
    if export:
        ok_replies = load_table(spark, data_dir, "team_replies").filter(
            F.col("status") == HTTP_OK
        )
        write_reply_files(
            get_latest_replies(ok_replies.dropna(subset=["body"])), folder
        )
    return load_team_files(folder, Lake(spark, output))


def load_team_files(folder: str, lake: Lake) -> DataFrame:
    """Load teams from a folder of responses. Files that aren't JSON arrays are listed in ``unusable_files``."""
    # Opening many small files is the bottleneck, so materialize them once for both outputs.
    files = materialize(read_reply_files(lake.spark, folder), "reply-files")
    invalid_files = lake.publish(
        "unusable_files", files.filter(F.col("problem").isNotNull()).drop("body")
    )
    if invalid_count := invalid_files.count():
        log.warning(
            "%d files in %s are not JSON arrays; see %s",
            invalid_count,
            folder,
            lake.path("unusable_files"),
        )
    return flatten(parse_bodies(files), layouts.TEAMS, keep=["league_id"])
