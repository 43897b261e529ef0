"""Archive of all raw replies, so that any load can be replayed without calling the provider again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedlake.operators.frames import empty_df, union_all, union_labelled
from feedlake.schemas import INT, LONG, REPLY_TABLES, TEXT, record, reply_schema
from feedlake.sinks.lake import Lake
from feedlake.sinks.table import TableNotFoundError
from feedlake.sources.stored_replies import deduplicate_replies

ARCHIVE_SCHEMA = record(
    reply_schema(
        league_id=LONG, league_name=TEXT, country_name=TEXT, season=LONG, page=INT
    ),
    source=TEXT,
)


class Archive:
    """Replies from all endpoints, partitioned by source table and fetch date."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._log = lake.reply_log("archive", ARCHIVE_SCHEMA, origin=["source"])

    def add(self, replies: Mapping[str, DataFrame]) -> None:
        """Append replies that aren't already archived. ``replies`` is keyed by source table name."""
        deduplicated_df = union_labelled(
            "source",
            {source: deduplicate_replies(df) for source, df in replies.items()},
        )
        self._log.add(
            union_all([empty_df(self._spark, ARCHIVE_SCHEMA), deduplicated_df]),
            union_labelled("source", replies),
        )

    def read(self) -> DataFrame:
        """Return all archived replies, with their ``source`` and ``fetch_date``."""
        return self._log.read()

    def replies(self, source: str) -> DataFrame:
        """Return the archived replies for one source, in that table's original schema."""
        if not self._log.files.exists():
            raise TableNotFoundError(f"there is no archive at {self._log.files.path}")
        partitions = [
            name
            for name in self._log.files.partitions()
            if name.startswith(f"source={source}/")
        ]
        return self._log.read(partitions).select(*REPLY_TABLES[source].names)
