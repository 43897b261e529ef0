"""Date and time helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run start time in snapshot names.
RUN_ID_FORMAT = "%Y%m%d-%H%M%S"


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def moment(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(value).isoformat(" ")).cast("timestamp_ntz")


def run_id(run_at: datetime) -> str:
    """Format a run's start time as its run ID. Run IDs sort chronologically."""
    return as_utc(run_at).strftime(RUN_ID_FORMAT)


def run_id_column(name: str) -> Column:
    """Format a timestamp column as run IDs, matching ``run_id``."""
    truncated_to_seconds = F.substring(F.col(name).cast("string"), 1, 19)
    return F.translate(truncated_to_seconds, " -:", "-")


def minute_start(name: str) -> Column:
    return hour_start(name) + F.make_dt_interval(mins=F.minute(name))


def hour_start(name: str) -> Column:
    return F.to_date(name).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(name)
    )


def week_start(name: str) -> Column:
    """Return the Monday on or before each date."""
    return F.trunc(F.to_date(name), "week")


def month_start(name: str) -> Column:
    return F.trunc(F.to_date(name), "month")


def format_month(name: str) -> Column:
    """Format the month as yyyy-MM."""
    return F.substring(F.to_date(name).cast("string"), 1, 7)


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval hour").cast("bigint")
