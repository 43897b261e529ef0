"""Archive the API response tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import REPLY_TABLES
from feedlake.sinks.archive import Archive
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_table


def raw_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive all responses from both providers, including failures, and return each stored body's size and SHA-256.

    Responses that are already archived are skipped. To replay the archive, pass the output directory
    as the ``replies`` option of an ingestion or refresh job.
    """
    archive = Archive(Lake(spark, output))
    archive.add({name: load_table(spark, data_dir, name) for name in REPLY_TABLES})
    return archive.read().select(
        "source",
        "reply_id",
        "fetch_date",
        "status",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )
