"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_shared_dir(spark).rstrip('/')}/feedlake/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage, prevents recomputation of steps that must not run twice, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="feedlake-")
