"""A bucketed merge-on-read table for frequent updates, each of which writes only the changed rows.

An update appends its rows with a new change sequence number, plus a tombstone for each key it replaces.
Readers filter out rows superseded by a later tombstone. Buckets that accumulate many updates are
compacted, and the bucket count increases as the table grows to keep compaction cheap.
"""

from __future__ import annotations

import math
import posixpath
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators.conform import select_schema_columns
from feedlake.operators.frames import union_all
from feedlake.operators.joins import lookup, salted_lookup
from feedlake.schemas import BOOLEAN, INT, record
from feedlake.sinks.table import Progress, Table

METADATA_SCHEMA = record(_change=INT, _is_marker=BOOLEAN, bucket=INT)
BUCKET_BYTES = 64 << 20
MAX_LOADS_PER_BUCKET = 16


class BucketedTable:
    """A table upserted by ``key`` and hash-partitioned on ``bucket_by``, which must be a subset of the key.

    ``buckets`` is the initial bucket count. Set ``copies`` if rows may be heavily duplicated, so reads use a salted join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        buckets: int = 1,
        copies: bool = False,
    ):
        self.schema = schema
        properties = {
            "key": list(key),
            "bucket_by": list(bucket_by or key),
            "buckets": buckets,
            "copies": copies,
        }
        self.files = Table(
            spark, path, record(schema, METADATA_SCHEMA), ["bucket"], properties
        )

    @classmethod
    def over(cls, table: Table) -> BucketedTable:
        """Create a ``BucketedTable`` from the schema and properties of its underlying published table."""
        schema = StructType(
            [field for field in table.schema if field.name not in METADATA_SCHEMA.names]
        )
        return cls(table.spark, table.path, schema, table.version().properties["key"])

    def read(self, buckets: set[str] | None = None) -> DataFrame:
        """Return the current rows in the given buckets, or in all buckets by default."""
        version = self.files.version()
        load_dirs = [
            name
            for name in version.folders
            if buckets is None or posixpath.dirname(name) in buckets
        ]
        rows = self.files.read_loads(load_dirs)
        properties = version.properties
        current_df = rows.filter(~F.col("_is_marker"))
        if len(load_dirs) > len(set(map(posixpath.dirname, load_dirs))):
            tombstones = (
                rows.filter("_is_marker")
                .groupBy(*properties["key"])
                .agg(F.max("_change").alias("_latest"))
            )
            join_fn = salted_lookup if properties["copies"] else lookup
            current_df = join_fn(
                current_df,
                tombstones,
                properties["key"],
                "left_anti",
                where=F.col("_change") < F.col("_latest"),
            )
        return current_df.select(*self.schema.names)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must be distinct and include the ``bucket_by`` columns."""
        matching_buckets = (
            set(self.files.partitions_of(self._in_buckets(keys)))
            if len(self._loads()) > 1
            else None
        )
        return lookup(self.read(matching_buckets), keys, keys.columns, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        self.files.replace(self._in_buckets(self._numbered(rows)))
        self._divide_if_outgrown()

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows without replacing existing rows that have the same key."""
        self._add(self._numbered(rows), progress, {})

    def upsert(
        self,
        rows: DataFrame,
        keys: DataFrame,
        progress: Progress | None = None,
        **properties,
    ) -> None:
        """Replace all existing rows matching ``keys`` with ``rows`` in a single commit. ``keys`` must be distinct."""
        self._add(
            self._numbered(rows, keys if self.files.exists() else None),
            progress,
            properties,
        )

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        **properties,
    ) -> None:
        """Apply ``merge_fn`` to the existing rows for the keys in ``changes``, and replace them with the result.

        ``changes`` is evaluated several times, so it should be materialized or cheap to compute.
        """
        if not self.files.has_reached(progress):
            keys = changes.select(*self.files.version().properties["key"]).distinct()
            self.upsert(merge_fn(self.rows_of(keys)), keys, progress, **properties)

    def compact(self) -> None:
        """Rewrite the whole table, dropping superseded rows and tombstones."""
        self.replace(self.read())

    def _add(
        self, versioned_df: DataFrame, progress: Progress | None, properties: dict
    ) -> None:
        self.files.append(
            self._in_buckets(versioned_df), progress, properties=properties
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in self._loads().items()
            if count > MAX_LOADS_PER_BUCKET
        }:
            self.files.replace_partitions(
                self._in_buckets(self._numbered(self.read(buckets_to_compact))),
                clear=buckets_to_compact,
            )
            self._divide_if_outgrown()

    def _divide_if_outgrown(self) -> None:
        target_buckets = math.ceil(self.files.size() / BUCKET_BYTES)
        if target_buckets > 2 * self.files.version().properties["buckets"]:
            self.files.replace(
                self._in_buckets(self._numbered(self.read()), target_buckets),
                properties={"buckets": target_buckets},
            )

    def _loads(self) -> Counter[str]:
        return Counter(map(posixpath.dirname, self.files.version().folders))

    def _numbered(
        self, rows: DataFrame, replaced_keys: DataFrame | None = None
    ) -> DataFrame:
        dfs = [
            select_schema_columns(rows, self.schema).withColumn(
                "_is_marker", F.lit(False)
            )
        ]
        if replaced_keys is not None:
            dfs.append(replaced_keys.withColumn("_is_marker", F.lit(True)))
        return union_all(dfs).withColumn("_change", F.lit(self.files.version().number))

    def _in_buckets(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        properties = self.files.version().properties
        bucket_hash = F.xxhash64(
            *[
                F.col(name).cast(self.schema[name].dataType)
                for name in properties["bucket_by"]
            ]
        )
        return rows.withColumn(
            "bucket",
            F.pmod(bucket_hash, F.lit(buckets or properties["buckets"])).cast("int"),
        )


def open_table(spark: SparkSession, path: str) -> Table | BucketedTable:
    """Open the table at ``path`` as a ``BucketedTable`` if it has a key, otherwise as a plain ``Table``."""
    table = Table.open(spark, path)
    return BucketedTable.over(table) if "key" in table.version().properties else table
