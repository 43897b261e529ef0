"""Read and write raw response files: one JSON document per file, named ``<league id>.json``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.filesystem import Folder, escape_glob
from feedlake.operators.frames import union_all
from feedlake.operators.payloads import body_error_reason, parse_bodies

FILE_EXTENSION = ".json"


def write_reply_files(replies: DataFrame, directory: str) -> None:
    """Write each ``body`` to an empty directory from the executors. Expects one row per ``league_id``."""
    filesystem, root = _open(replies.sparkSession, directory)
    filesystem.create_dir(root)
    if filesystem.get_file_info(fs.FileSelector(root)):
        raise FileExistsError(f"{directory} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Write to a temporary file and then rename it, so a failed task leaves no truncated JSON file.
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for reply in batch.to_pylist():
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(reply["body"])
                filesystem.move(
                    temp_path, f"{root}/{reply['league_id']}{FILE_EXTENSION}"
                )
            yield batch.select(["league_id"])

    files_df = replies.select("league_id", F.col("body").cast("binary"))
    files_df.mapInArrow(write_partition, "league_id bigint").write.save(
        format="noop", mode="append"
    )


def read_reply_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file with ``file_name``, ``league_id``, ``body`` and ``problem`` (null for JSON arrays)."""
    raw_df = spark.read.text(
        escape_glob(str(directory)), wholetext=True, pathGlobFilter=f"*{FILE_EXTENSION}"
    )
    files_df = raw_df.select("_metadata.file_name", F.col("value").alias("body"))
    if empty_files := _list_empty_files(spark, directory):
        files_df = union_all(
            [files_df, spark.createDataFrame(pa.table({"file_name": empty_files}))]
        )
    league_id = (
        F.regexp_extract("file_name", r"\A(-?[0-9]+)\.[^.]+\z", 1)
        .try_cast("bigint")
        .alias("league_id")
    )
    return parse_bodies(files_df).select(
        "file_name", league_id, "body", body_error_reason().alias("problem")
    )


def _list_empty_files(spark: SparkSession, directory: str) -> list[str]:
    """List zero-byte response files. Spark's readers skip them, but they must still be reported."""
    filesystem, root = _open(spark, directory)
    listing = filesystem.get_file_info(fs.FileSelector(root))
    return [
        file.base_name
        for file in listing
        if file.size == 0 and file.base_name.endswith(FILE_EXTENSION)
    ]


def _open(spark: SparkSession, directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory path to the equivalent PyArrow filesystem and path."""
    scheme, _, path = Folder(spark, directory).uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
