"""An append-only table with idempotent writes: each reply's rows are appended only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators.joins import lookup
from feedlake.schemas import DATE, record
from feedlake.sinks.table import Table


class ReplyLog:
    """A log of rows with ``reply_id`` and ``fetched_at``, partitioned by ``origin`` and fetch date.

    ``origin`` lists the columns that identify the source table when the log has several sources.
    A duplicate reply has the same fetch date as the original, so deduplication scans only the
    partitions being written, regardless of how late duplicates arrive or how large the log is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        origin: Sequence[str] = (),
    ):
        self.files = Table(
            spark, path, record(schema, fetch_date=DATE), [*origin, "fetch_date"]
        )
        self._keys = [*origin, "reply_id"]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        return self.files.read(partitions)

    def partitions_of(self, replies: DataFrame) -> list[str]:
        """Return the partitions that these replies, and any duplicates of them, belong to."""
        return self.files.partitions_of(_add_fetch_date(replies))

    def add(self, df: DataFrame, replies: DataFrame) -> None:
        """Append ``df``, which is derived from ``replies``, skipping rows whose reply is already logged."""
        if self.files.exists():
            existing_keys = (
                self.read(self.partitions_of(replies)).select(*self._keys).distinct()
            )
            df = lookup(df, existing_keys, self._keys, "left_anti")
        self.files.append(_add_fetch_date(df))


def _add_fetch_date(df: DataFrame) -> DataFrame:
    return df.withColumn("fetch_date", F.to_date("fetched_at"))
