"""Stream files from a directory and process each micro-batch with a handler function."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake import schemas
from feedlake.filesystem import Folder, escape_glob
from feedlake.session import configure_session
from feedlake.sinks.lake import Lake
from feedlake.sinks.table import LOAD_COLUMN, Table
from feedlake.sources.tables import load_new_parts

Trigger = Mapping[str, Any]

AVAILABLE_NOW: Trigger = {"availableNow": True}
CATCH_UP_BATCHES = 3


def watch_folder(
    spark: SparkSession,
    pattern: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from the directories matching a glob, using the declared schema of ``table_name``."""
    reader = configure_session(spark).readStream.schema(schemas.TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def stream_table(
    lake: Lake, data_dir: str, table_name: str, num_batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Stream a stored table, splitting its current data into roughly ``num_batches`` micro-batches.

    A Parquet directory is streamed in place. Spark cannot stream a single file or a published table,
    so their new parts are staged in the lake's inbox table, which tracks the parts already copied.
    In both cases, later runs pick up every newly added row, regardless of its timestamps.
    """
    spark = lake.spark
    folder = Folder(spark, f"{data_dir}/{table_name}.parquet")
    subdir_glob = ""
    if not folder.is_directory():
        inbox = lake.table(f"inbox/{table_name}")
        seen = set(inbox.version().properties.get("parts", ()))
        new_df, parts = load_new_parts(spark, data_dir, table_name, seen)
        if parts - seen:
            staging_table = Table(
                spark, inbox.path, rows_per_file=math.ceil(new_df.count() / num_batches)
            )
            staging_table.append(new_df, properties={"parts": sorted(parts)})
        folder = Folder(spark, inbox.path)
        subdir_glob = f"{LOAD_COLUMN}=*/"
    files_per_batch = math.ceil(folder.count(f"{subdir_glob}*.parquet") / num_batches)
    return watch_folder(
        spark, f"{escape_glob(folder.uri)}/{subdir_glob}", table_name, files_per_batch
    )


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint stored in the lake alongside its tables.

    ``handler`` receives each non-empty micro-batch and its ID. The batch is cached because it is read multiple times.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    configure_session(stream_df.sparkSession)
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", lake.path(f"progress/{name}")).start()
