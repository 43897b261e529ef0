"""Access the tables in a job's output directory by name."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.filesystem import Folder
from feedlake.scratch import scratch_dir
from feedlake.session import configure_session
from feedlake.sinks.bucketed import BucketedTable
from feedlake.sinks.reply_log import ReplyLog
from feedlake.sinks.snapshots import Snapshots
from feedlake.sinks.table import MANIFEST_DIR, Progress, Table, TableNotFoundError
from feedlake.sources.tables import RUN_HISTORIES, load_table

# Session config key that holds the root path of the attached lake.
ATTACHED_SETTING = "spark.feedlake.attached"


class Lake:
    """A collection of tables under ``root``, which defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/") if root else scratch_dir(spark, "lake")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        table = Table(self.spark, self.path(name), schema, partition_by)
        self._follow(table, name)
        return table

    def bucketed(
        self, name: str, schema: StructType, key: Sequence[str], **options
    ) -> BucketedTable:
        table = BucketedTable(self.spark, self.path(name), schema, key, **options)
        self._follow(table.files, name)
        return table

    def reply_log(
        self, name: str, schema: StructType, origin: Sequence[str] = ()
    ) -> ReplyLog:
        log = ReplyLog(self.spark, self.path(name), schema, origin)
        self._follow(log.files, name)
        return log

    def snapshots(self, entity: str, provider: str, schema: StructType) -> Snapshots:
        snapshot_store = Snapshots(
            self.spark, self.path(f"{entity}/{provider}"), schema
        )
        for name, history in RUN_HISTORIES.items():
            if history.folder == f"{entity}/{provider}":
                self._follow(snapshot_store.files, name)
        return snapshot_store

    def publish(
        self, name: str, df: DataFrame, progress: Progress | None = None
    ) -> DataFrame:
        """Create or replace a table, including its schema, and read it back."""
        table = self.table(name)
        table.replace(df, progress)
        return table.read()

    def names(self) -> list[str]:
        """List the published tables in this lake that ``load_table`` can read."""
        root_dir = Folder(self.spark, self.root)
        history_names = [
            name
            for name, history in RUN_HISTORIES.items()
            if root_dir.exists(f"{history.folder}/{MANIFEST_DIR}")
        ]
        return sorted(
            {
                *history_names,
                *(
                    path.partition("/")[0]
                    for path in root_dir.glob(f"*/{MANIFEST_DIR}")
                ),
            }
        )

    def attach(self) -> Lake:
        """Register this lake's tables as temporary views, dropping those of the previously attached lake.

        Each view points to a committed version and is refreshed whenever this session publishes
        the table. Call ``attach`` again to pick up commits from other sessions.
        """
        if (
            previous_root := self.spark.conf.get(ATTACHED_SETTING, self.root)
        ) != self.root:
            for name in Lake(self.spark, previous_root).names():
                self.spark.catalog.dropTempView(name)
        self.spark.conf.set(ATTACHED_SETTING, self.root)
        for name in self.names():
            self._name(name)
        return self

    def _follow(self, table: Table, name: str) -> None:
        table.on_publish = functools.partial(self._name, name)

    def _name(self, name: str) -> None:
        if (
            self.spark.conf.get(ATTACHED_SETTING, None) == self.root
            and name.isidentifier()
        ):
            with contextlib.suppress(TableNotFoundError):
                load_table(self.spark, self.root, name).createOrReplaceTempView(
                    f"`{name}`"
                )
