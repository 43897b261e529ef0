"""Log the records that flattening would otherwise drop silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.frames import union_labelled
from feedlake.operators.payloads import validate_elements
from feedlake.schemas import INT, LONG, TEXT, TIME, record
from feedlake.scratch import materialize
from feedlake.session import run_concurrently
from feedlake.sinks.lake import Lake
from feedlake.sources.endpoints import PROVIDER_2_ENDPOINTS
from feedlake.sources.tables import load_table

LINEAGE = record(
    entity=TEXT, reply_id=LONG, element_index=INT, league_id=LONG, fetched_at=TIME
)
REJECTS = record(LINEAGE, reason=TEXT, status=INT, error=TEXT, offending_text=TEXT)
ACCEPTED = record(LINEAGE, element=TEXT)


def reject_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log every failed request, invalid body and rejected element from provider 2, with the reason.

    Response-level rejects use element index 0. The persisted log also includes the offending text and
    the transport error message. Valid elements are written to a separate table.
    """
    responses_by_entity = {
        e.name: load_table(spark, data_dir, e.reply_table) for e in PROVIDER_2_ENDPOINTS
    }
    _, rejects = validate_replies(
        union_labelled("entity", responses_by_entity), Lake(spark, output)
    )
    return rejects.select(*LINEAGE.names, "reason")


def validate_replies(responses: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Validate responses, append to ``accepted_elements`` and ``reject_log``, and return both tables.

    The appends are idempotent: previously processed responses add no rows.
    """
    accepted_table = lake.reply_log("accepted_elements", ACCEPTED, origin=["entity"])
    rejects_table = lake.reply_log("reject_log", REJECTS, origin=["entity"])
    validated = validate_elements(responses).select(
        *REJECTS.names, F.col("element").cast("string")
    )
    validated = materialize(validated.distinct(), "screened")
    run_concurrently(
        lake.spark,
        lambda: accepted_table.add(validated.filter("reason IS NULL"), validated),
        lambda: rejects_table.add(validated.filter("reason IS NOT NULL"), validated),
    )
    return accepted_table.read(), rejects_table.read()
