"""A versioned Parquet table with atomic, manifest-based commits.

Overwriting a plain Parquet table deletes the old data before the new data exists. Instead, each write
goes to new subdirectories and is published by a manifest listing the table's current directories::

    <table>/[<partition>=<value>/]load_id=<id>/part-*.parquet
    <table>/_published/0000000007.json

A failed write never appears in a manifest, so readers still see the previous version. Assumes a single writer.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.filesystem import Folder, escape_glob
from feedlake.operators.conform import select_schema_columns
from feedlake.operators.frames import empty_df
from feedlake.schemas import TEXT, record

log = logging.getLogger(__name__)

LOAD_COLUMN = "load_id"
MANIFEST_DIR = "_published"

Progress = int | str
Properties = Mapping[str, Any] | None


class TableNotFoundError(LookupError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class Version:
    """The manifest contents for one published table version."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    progress: Progress | None = None
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at ``path``.

    If ``schema`` is given, every write is conformed to it by column name, and reads return an empty
    DataFrame before the first write. Otherwise, each overwrite sets the schema from its input.

    Writes accept a ``progress`` marker, such as a batch ID or run ID, which is committed with the data
    to make job reruns idempotent. Incremental writes are skipped if the table is at or past that marker;
    full overwrites are skipped only if the markers are equal.
    ``properties`` are also committed with the data and carry over to later versions until overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        properties: Properties = None,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._rows_per_file = rows_per_file
        self._folder = Folder(spark, path)
        self._known = Version(properties=dict(properties or {}))
        self.path = self._folder.uri
        self.on_publish: Callable[[], None] = lambda: None
        # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
        self.arrange: Callable[[DataFrame], DataFrame] = lambda df: df.hint(
            "rebalance", *self.partition_by
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the schema and partition columns from its manifest."""
        version = cls(spark, path).version()
        if version.schema is None:
            raise TableNotFoundError(f"no table has been published at {path}")
        return cls(
            spark, path, StructType.fromJson(version.schema), version.partition_by
        )

    def version(self) -> Version:
        """Return the latest version (number 0 if unpublished). Skips the directory listing once one is cached."""
        if not self._known.number and (
            latest_path := self._folder.last(f"{MANIFEST_DIR}/*.json")
        ):
            self._known = Version(**json.loads(self._folder.read_text(latest_path)))
        while self._known.number and self._folder.exists(
            next_path := _manifest_path(self._known.number + 1)
        ):
            self._known = Version(**json.loads(self._folder.read_text(next_path)))
        return self._known

    def exists(self) -> bool:
        return self.version().number > 0

    def has_reached(self, progress: Progress | None) -> bool:
        return _has_reached(self.version(), progress)

    def folders(self) -> list[str]:
        """Return the current version's data directories, for use by external readers."""
        return [f"{self.path}/{load_dir}" for load_dir in self.version().folders]

    def size(self) -> int:
        """Return the total size of the current version's files in bytes."""
        return sum(map(self._folder.size, self.version().folders))

    def partitions(self) -> list[str]:
        """Return the current partition paths, such as ``season=2022``."""
        return sorted(
            {posixpath.dirname(load_dir) for load_dir in self.version().folders}
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths for ``df``. Only supports values that need no path escaping."""
        segments = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        ]
        paths_df = (
            df.select(*self.partition_by).distinct().select(F.concat_ws("/", *segments))
        )
        return [path for (path,) in paths_df.collect()]

    def superseded(self) -> list[str]:
        """Return the directories of overwritten or failed loads. A retention policy may delete them between writes."""
        current_dirs = set(self.version().folders)
        return [
            f"{self.path}/{load_dir}"
            for load_dir in self._load_folders("*")
            if load_dir not in current_dirs
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes, pruning the file listing to ``partitions`` if given."""
        version = self.version()
        subset = None if partitions is None else set(partitions)
        return self._read(
            version,
            [
                d
                for d in version.folders
                if subset is None or posixpath.dirname(d) in subset
            ],
        )

    def read_loads(self, load_dirs: Iterable[str]) -> DataFrame:
        """Read the given load directories, specified as they appear in the manifest."""
        return self._read(self.version(), sorted(load_dirs))

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        properties: Properties = None,
    ) -> None:
        """Create or fully overwrite the table."""
        self._load(df, progress, keep=None, properties=properties)

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        partition: str = "",
        properties: Properties = None,
    ) -> None:
        """Create or append to the table. Pass ``partition`` for a single-partition write to avoid a shuffle."""
        self._load(
            df,
            progress,
            keep=lambda old, new: old,
            partition=partition,
            properties=properties,
        )

    def replace_partitions(
        self, df: DataFrame, progress: Progress | None = None, clear: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``clear``, leaving the others unchanged."""

        def get_retained_dirs(old_dirs: list[str], new_dirs: list[str]) -> list[str]:
            replaced_partitions = {*clear, *map(posixpath.dirname, new_dirs)}
            return [
                load_dir
                for load_dir in old_dirs
                if posixpath.dirname(load_dir) not in replaced_partitions
            ]

        self._load(df, progress, keep=get_retained_dirs)

    def compact(self) -> None:
        """Compact small files into fewer, larger ones."""
        df = self.read()
        self.replace(df if self.partition_by else df.hint("rebalance"))

    def _read(self, version: Version, load_dirs: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise TableNotFoundError(f"no table has been published at {self.path}")
        if not load_dirs:
            return empty_df(self.spark, schema)
        paths = [escape_glob(f"{self.path}/{load_dir}") for load_dir in load_dirs]
        df = self.spark.read.load(
            paths, "parquet", record(schema, **{LOAD_COLUMN: TEXT}), basePath=self.path
        )
        return df.select(*schema.names)

    def _load(
        self,
        df: DataFrame,
        progress: Progress | None,
        keep: Callable[[list[str], list[str]], list[str]] | None,
        partition: str = "",
        properties: Properties = None,
    ) -> None:
        """Write ``df`` and publish a new version. ``keep`` selects the existing directories to retain."""
        current = self.version()
        if _has_reached(current, progress) and (keep or current.progress == progress):
            log.info(
                "%s is already at %s, so the load for %s is skipped",
                self.path,
                current.progress,
                progress,
            )
            return
        if self.schema is not None:
            df = select_schema_columns(df, self.schema)
        if keep and current.schema:
            # New files must match the existing partitioning and schema so they can be read together.
            if tuple(current.partition_by) != self.partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {current.partition_by}"
                )
            df = select_schema_columns(df, StructType.fromJson(current.schema))
        new_dirs = self._write(df, partition)
        new_version = Version(
            number=current.number + 1,
            schema=df.schema.toNullable().jsonValue(),
            partition_by=list(self.partition_by),
            folders=[*(keep(current.folders, new_dirs) if keep else []), *new_dirs],
            progress=current.progress if progress is None else progress,
            properties={**current.properties, **(properties or {})},
        )
        self._folder.create_text(
            _manifest_path(new_version.number), json.dumps(asdict(new_version))
        )
        log.info("published version %d of %s", new_version.number, self.path)
        self.on_publish()

    def _write(self, df: DataFrame, partition: str) -> list[str]:
        load_id = uuid.uuid4().hex
        if partition or not self.partition_by:
            load_dir = posixpath.join(partition, f"{LOAD_COLUMN}={load_id}")
            writer = df.drop(*self.partition_by).write
            writer.save(
                f"{self.path}/{load_dir}",
                "parquet",
                maxRecordsPerFile=self._rows_per_file,
            )
            return [load_dir]
        output_df = self.arrange(df).withColumn(LOAD_COLUMN, F.lit(load_id))
        writer = output_df.write.mode("append").partitionBy(
            *self.partition_by, LOAD_COLUMN
        )
        writer.save(self.path, "parquet", maxRecordsPerFile=self._rows_per_file)
        return self._load_folders(load_id)

    def _load_folders(self, load_id: str) -> list[str]:
        segments = [f"{name}=*" for name in self.partition_by]
        return self._folder.glob("/".join([*segments, f"{LOAD_COLUMN}={load_id}"]))


def _manifest_path(version_number: int) -> str:
    return f"{MANIFEST_DIR}/{version_number:010d}.json"


def _has_reached(version: Version, progress: Progress | None) -> bool:
    return (
        progress is not None
        and version.progress is not None
        and version.progress >= progress
    )
