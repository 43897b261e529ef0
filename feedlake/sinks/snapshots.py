"""Per-run Parquet snapshots, retained indefinitely."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.schemas import TEXT, record
from feedlake.sinks.table import Table


class SnapshotExistsError(FileExistsError):
    """Raised when a run already has a committed snapshot."""


class Snapshots:
    """Snapshot store for one entity, partitioned by ``run_id``.

    Data files contain exactly the declared columns; the run id is derived from the partition path.
    Only committed snapshots are read, and only ``rewrite`` modifies a committed snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.files = Table(spark, path, record(record(run_id=TEXT), schema), ["run_id"])

    def run_ids(self) -> list[str]:
        """Return the ids of runs with a committed snapshot, oldest first."""
        return [
            partition.removeprefix("run_id=") for partition in self.files.partitions()
        ]

    def write(self, run_id: str, df: DataFrame) -> None:
        """Write a run's snapshot, ignoring any earlier uncommitted attempt."""
        if run_id in self.run_ids():
            raise SnapshotExistsError(f"{self.files.path} already holds run {run_id}")
        self.files.append(
            df.withColumn("run_id", F.lit(run_id)), partition=f"run_id={run_id}"
        )

    def rewrite(self, run_id: str, df: DataFrame) -> None:
        """Overwrite a run's snapshot."""
        self.files.replace_partitions(
            df.withColumn("run_id", F.lit(run_id)), clear=[f"run_id={run_id}"]
        )

    def ensure(self, run_id: str, build_snapshot: Callable[[], DataFrame]) -> DataFrame:
        """Return a run's snapshot, building and writing it first if it isn't already committed."""
        if run_id not in self.run_ids():
            self.write(run_id, build_snapshot())
        return self.read(run_id)

    def write_runs(self, df: DataFrame) -> None:
        """Write snapshots for multiple runs in one pass. ``df`` must have a ``run_id`` column."""
        committed_run_ids = self.run_ids()
        conflict = (
            committed_run_ids
            and df.select("run_id")
            .filter(F.col("run_id").isin(committed_run_ids))
            .first()
        )
        if conflict:
            raise SnapshotExistsError(
                f"{self.files.path} already holds run {conflict.run_id}"
            )
        self.files.append(df)

    def read(self, run_id: str) -> DataFrame:
        """Return the committed snapshot for a run."""
        if run_id not in self.run_ids():
            raise FileNotFoundError(f"{self.files.path} holds no finished run {run_id}")
        return self.files.read([f"run_id={run_id}"]).drop("run_id")

    def history(self) -> DataFrame:
        """Return all committed snapshots, including the ``run_id`` column."""
        return self.files.read()
