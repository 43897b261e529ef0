"""As-of (point-in-time) joins against versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import times
from feedlake.operators.frames import union_all
from feedlake.operators.joins import HOT_KEY_ROWS, find_hot_keys, lookup, salted_lookup
from feedlake.scratch import materialize
from feedlake.session import run_concurrently

TIME_BUCKETS = (times.month_start, F.to_date, times.hour_start, times.minute_start)
MAX_VERSIONS_PER_BUCKET = 32


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time: str, version_time: str
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's ``time``.

    ``versions`` must have one row per non-null key and ``version_time``. Rows are matched against
    validity intervals, which avoids sorting them by key. If any key has many versions, time is
    bucketed so that each row is compared only with the few versions in its own bucket.
    Only hot keys are salted, so filters on the result are pushed down to the scan for all other rows.
    """

    def materialize_and_count() -> tuple[DataFrame, list[int]]:
        materialized = materialize(versions, "versions")
        return materialized, _max_version_counts(materialized, key, version_time)

    versions_and_counts, hot_keys = run_concurrently(
        df.sparkSession, materialize_and_count, lambda: _hot_key_counts(df, [key])
    )
    versions, (max_per_key, *max_per_bucket) = versions_and_counts
    value_cols = [name for name in versions.columns if name not in (key, version_time)]
    candidates = versions.select(
        key, version_time, F.struct(version_time, *value_cols).alias("_version")
    )
    probe_df, join_keys = df, [key]
    if max_per_key > MAX_VERSIONS_PER_BUCKET:
        bucket_fn = next(
            (
                fn
                for fn, max_count in zip(TIME_BUCKETS, max_per_bucket)
                if max_count <= MAX_VERSIONS_PER_BUCKET
            ),
            TIME_BUCKETS[-1],
        )
        probe_df, join_keys = df.withColumn("_span", bucket_fn(time)), [key, "_span"]
        candidates = _carry_forward_versions(
            candidates.withColumn("_span", bucket_fn(version_time)), probe_df, key
        )
        hot_keys = hot_keys and _hot_key_counts(probe_df, join_keys)

    valid_from = F.col("_version")[version_time]
    valid_to = F.col("_until")
    version_window = Window.partitionBy(*join_keys).orderBy(valid_from)
    intervals = candidates.select(
        *join_keys, "_version", F.lead(valid_from).over(version_window).alias("_until")
    )
    in_interval = (valid_from <= F.col(time)) & (
        valid_to.isNull() | (F.col(time) < valid_to)
    )
    if hot_keys:
        regular_df, hot_df = (
            lookup(probe_df, hot_keys.select(*join_keys), join_keys, how)
            for how in ("left_anti", "left_semi")
        )
        salted = salted_lookup(
            hot_df, intervals, join_keys, "left", in_interval, counts=hot_keys
        )
        joined = lookup(
            regular_df, intervals, join_keys, "left", in_interval
        ).unionByName(salted)
    else:
        joined = lookup(probe_df, intervals, join_keys, "left", in_interval)
    return joined.select(*df.columns, "_version.*")


def _hot_key_counts(df: DataFrame, keys: list[str]) -> DataFrame | None:
    hot_keys = find_hot_keys(df.groupBy(*keys).count(), HOT_KEY_ROWS)
    collected = hot_keys.toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def _max_version_counts(versions: DataFrame, key: str, version_time: str) -> list[int]:
    """Return the maximum version count per key, first overall and then per bucket at each granularity."""
    buckets = F.array(
        F.lit(None),
        *[bucket_fn(version_time).cast("timestamp_ntz") for bucket_fn in TIME_BUCKETS],
    )
    grouped = versions.select(
        key, F.posexplode(buckets).alias("_level", "_period")
    ).groupBy(key, "_level", "_period")
    max_by_level = dict(grouped.count().groupBy("_level").max("count").collect())
    return [max_by_level.get(level, 0) for level in range(len(TIME_BUCKETS) + 1)]


def _carry_forward_versions(
    versions: DataFrame, probe_df: DataFrame, key: str
) -> DataFrame:
    """Forward-fill each key's latest earlier version into every time bucket that has rows."""
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        union_all([versions, probe_df.select(key, "_span").distinct()])
        .groupBy(key, "_span")
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_version", F.last("_version", ignorenulls=True).over(preceding_buckets)
        )
        .filter(F.col("_version").isNotNull())
    )
    return union_all([versions, carried_forward])
