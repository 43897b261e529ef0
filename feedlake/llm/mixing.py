"""Interleave sources so that every prefix of the mix matches their target weights.

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots holding one
block each. Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before
slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline, so no source
is ever a full block ahead of or behind its share (Baruah et al., "Proportionate progress", 1996).
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.llm.schedule import count_released_before, build_schedule
from feedlake.operators.joins import HOT_KEY_ROWS, lookup
from feedlake.scratch import materialize
from feedlake.session import configure_session

BLOCK_SIZE = 8
MAX_SOURCES = 50_000
# Documents are numbered in this many equal-sized groups, plus up to one extra group per source.
NUMBERING_GROUPS = 65_536
GROUP_KEYS = ["stream", "part"]
SCHEDULE_COLUMNS = ["release", "deadline", "slot"]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Hashable, float],
    num_slots: int,
    *,
    block_size: int = BLOCK_SIZE,
    length: str | None = None,
    repeat: bool = False,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Build a mix of ``num_slots`` blocks and return its documents sorted by ``position``.

    Also adds ``slot``, the source's ``block`` with its ``release`` and ``deadline``, and ``epoch``. All are
    zero-based and replace input columns of the same name. A source with more documents than its share is
    randomly downsampled. One with fewer starts another epoch if ``repeat`` is set, and otherwise leaves
    its remaining positions empty.

    Blocks and positions are measured in documents, unless ``length`` names a column such as a token count.
    Each document then has that length (at least 1) and belongs entirely to the block in which it starts.

    Null is treated as a regular source, and sources without a positive weight are excluded. Duplicate rows
    count as separate documents. Rows that share a key, including null, are adjacent in arbitrary order,
    or are spread across their source if there are too many for one task. Texts are passed through
    unchanged. Empty input returns an empty mix. No task has to process an entire source.
    """
    spark = configure_session(docs.sparkSession)
    if block_size < 1 or num_slots < 0 or len(weights) > MAX_SOURCES:
        raise ValueError(
            f"blocks need a size, the mix a length, and there can be at most {MAX_SOURCES} sources"
        )
    names = sorted(
        (name for name, weight in weights.items() if weight > 0),
        key=lambda name: (name is None, name),
    )
    shares = to_integer_weights([weights[name] for name in names])
    # The schedule repeats once every source has received its share, if the mix is that long.
    period = max(min(sum(shares), num_slots), 1)
    schedule = materialize(build_schedule(spark, shares, period), "turns")
    quotas = pd.DataFrame(
        {
            "share": count_released_before(shares, period),
            "blocks": count_released_before(shares, num_slots),
        }
    )
    quotas = _broadcast(spark, quotas.astype("int64"), "stream")

    sizes = source_sizes(docs, source, length)
    df = stash_columns(docs, source=source, key=key, length=_document_length(length))
    numbered, groups = _numbered(df, {name: sizes.get(name, 0) for name in names}, seed)

    # Only blocks released before the end of the mix can be scheduled, which bounds the number of epochs.
    max_length = F.col("blocks") * block_size
    last_epoch = F.expr("(wanted - 1 - number) div size") if repeat else F.lit(0)
    sampled = (
        numbered.join(quotas, "stream")
        .withColumn("wanted", max_length)
        .where("number < wanted")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
        .withColumn("draw", F.expr("epoch * size + number"))
        .withColumn("block", F.expr(f"draw div {block_size}"))
        .withColumn("turn", F.expr("block % share"))
    )
    absolute_times = {
        name: F.expr(f"block div share * {period} + {name}")
        for name in SCHEDULE_COLUMNS
    }
    if repeat:
        # Over many epochs, one group can have more schedule entries than fit in a single row.
        scheduled = sampled.join(schedule, ["stream", "turn"])
    else:
        scheduled = _join_by_group(
            sampled, groups.join(quotas, "stream"), schedule, block_size
        )
    mixed = scheduled.withColumns(absolute_times).where(F.col("slot") < num_slots)
    mixed = mixed.withColumn(
        "position", F.col("slot") * block_size + F.col("draw") % block_size
    )
    return restore_columns(
        mixed, docs, "position", "slot", "block", "release", "deadline", "epoch"
    ).orderBy("position")


def mix_with_temperature(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = BLOCK_SIZE,
    source: str = "source",
) -> DataFrame:
    """Run ``mix_sources`` with weights that downsample large sources and never repeat a document.

    Sources up to the mean size are included in full. A source ``k`` times the mean size contributes only
    ``k ** exponent`` times the mean.
    """
    sizes = source_sizes(docs, source)
    mean = sum(sizes.values()) / max(len(sizes), 1)
    block_counts = {
        name: math.ceil(min(size, mean * (size / mean) ** exponent) / block_size)
        for name, size in sizes.items()
    }
    return mix_sources(
        docs,
        block_counts,
        sum(block_counts.values()),
        block_size=block_size,
        source=source,
    )


def source_sizes(
    docs: DataFrame, source: str = "source", length: str | None = None
) -> dict[Hashable, int]:
    """Return each source's row count, or its total length if ``length`` is given."""
    sizes = (
        docs.groupBy(source).agg(F.sum(_document_length(length))).take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; mix groups of them"
        )
    return dict(sizes)


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratios as the weights."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def _document_length(column: str | None) -> Column:
    return (F.greatest(F.col(column), F.lit(1)) if column else F.lit(1)).cast("long")


def _join_by_group(
    sampled: DataFrame, groups: DataFrame, schedule: DataFrame, block_size: int
) -> DataFrame:
    """Add the schedule columns to each row, joining on the group keys to avoid shuffling the texts again."""
    blocks = groups.withColumn(
        "block",
        F.expr(f"explode(sequence(first div {block_size}, last div {block_size}))"),
    )
    scheduled = (
        blocks.where("block < blocks")
        .withColumn("turn", F.expr("block % share"))
        .join(schedule, ["stream", "turn"])
    )
    group_schedules = scheduled.groupBy(*GROUP_KEYS).agg(
        F.expr("sort_array(collect_list(struct(block, release, deadline, slot))) times")
    )
    entry = F.expr(f"get(times, int(block - first div {block_size}))")
    return sampled.join(group_schedules.hint("merge"), GROUP_KEYS).withColumns(
        {name: entry[name] for name in SCHEDULE_COLUMNS}
    )


def _numbered(
    df: DataFrame, sizes: Mapping[Hashable, int], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Add the source index as ``stream``, its ``size``, and the row's start offset in the source as ``number``.

    Also returns the numbering groups, each with its ``first`` and ``last`` number.
    """
    spark = df.sparkSession
    total = max(sum(sizes.values()), 1)
    streams = spark.createDataFrame(
        [
            (name, i, size, size * NUMBERING_GROUPS // total + 1)
            for i, (name, size) in enumerate(sizes.items())
        ],
        f"source {df.schema['source'].dataType.simpleString()}, stream long, size long, parts long",
    )
    grouped = _assign_partitions(
        lookup(df, F.broadcast(streams), ["source"]), F.xxhash64("key", F.lit(seed))
    )
    groups = _group_sizes(grouped)
    skewed_groups = groups.loc[
        groups["rows"] > 2 * groups["rows"].mean() + HOT_KEY_ROWS, GROUP_KEYS
    ]
    if len(skewed_groups):
        # Duplicates differ only by input position, so the salt is nondeterministic. Materialize it before counting.
        skewed_df = _broadcast(spark, skewed_groups)
        salted_hash = F.xxhash64("lot", F.monotonically_increasing_id())
        salted = materialize(
            _assign_partitions(
                grouped.join(skewed_df, GROUP_KEYS, "left_semi"), salted_hash
            ),
            "hot-keys",
        )
        grouped = grouped.join(skewed_df, GROUP_KEYS, "left_anti").unionByName(salted)
        groups = _group_sizes(grouped)

    end_offsets = groups.groupby("stream")["total"].cumsum()
    group_ranges = _to_spark_df(
        spark,
        groups[GROUP_KEYS].assign(
            first=end_offsets - groups["total"], last=end_offsets - 1
        ),
    )
    running_window = (
        Window.partitionBy(*GROUP_KEYS)
        .orderBy("lot", "key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = grouped.withColumn(
        "offset", F.sum("length").over(running_window) - F.col("length")
    )
    return (
        with_offsets.join(F.broadcast(group_ranges), GROUP_KEYS).withColumn(
            "number", F.col("first") + F.col("offset")
        ),
        group_ranges,
    )


def _assign_partitions(df: DataFrame, partition_hash: Column) -> DataFrame:
    return df.withColumn("lot", partition_hash).withColumn(
        "part", F.pmod("lot", "parts")
    )


def _group_sizes(grouped: DataFrame) -> pd.DataFrame:
    sizes = grouped.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("rows"), F.sum("length").alias("total")
    )
    return sizes.toArrow().to_pandas().sort_values(GROUP_KEYS)


def _broadcast(
    spark: SparkSession, pdf: pd.DataFrame, index: str | None = None
) -> DataFrame:
    return F.broadcast(_to_spark_df(spark, pdf, index))


def _to_spark_df(
    spark: SparkSession, pdf: pd.DataFrame, index: str | None = None
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.reset_index(drop=index is None, names=index))
    )
