"""Earliest-deadline-first scheduling with exact proportional shares, computed as one slot range per task.

A task doesn't need to replay the slots before its range. At the start of the range, every block that is
due has been scheduled, and each source has at most one more released block. Which of those are still
pending follows from the backlog (the number of released but unscheduled blocks), which depends only on
the shares.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.tasks import prepare_tasks

# Controls partitioning only. The schedule is the same for any range size.
SLOTS_PER_RANGE = 65_536
MAX_LONG = 2**63 - 1


class SlotAssignment(NamedTuple):
    """A block's slot and scheduling window. ``stream`` is the source index and ``turn`` the block index within it."""

    stream: int
    turn: int
    release: int
    deadline: int
    slot: int


def build_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    range_size: int = SLOTS_PER_RANGE,
) -> DataFrame:
    """Return a ``SlotAssignment`` row for each of the first ``num_slots`` slots, capping deadlines at ``MAX_LONG``."""
    num_slots = num_slots if shares else 0
    num_ranges = max(-(-num_slots // range_size), 1)

    def find_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            start = range_id * range_size
            slots, backlogs = (
                _backlog_minima(shares, start - range_size, start)
                if start
                else ([0], [0])
            )
            yield pa.record_batch(
                {"id": [range_id] * len(slots), "slot": slots, "backlog": backlogs}
            )

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["id"] * range_size
            assignments = earliest_deadline_first(
                shares, min(start + range_size, num_slots), start, row["lows"]
            )
            if columns := [
                [min(value, MAX_LONG) for value in column]
                for column in zip(*assignments)
            ]:
                yield pa.record_batch(columns, names=SlotAssignment._fields)

    ranges_df = prepare_tasks(spark).range(num_ranges, numPartitions=num_ranges)
    minima_df = ranges_df.mapInArrow(find_minima, "id long, slot long, backlog long")
    # Only the latest minimum for each backlog value matters, so a range receives at most len(shares) + 1 minima.
    next_id = F.lead("id", default=num_ranges).over(
        Window.partitionBy("backlog").orderBy("id")
    )
    propagated_df = minima_df.withColumn("last", next_id - 1).withColumn(
        "id", F.explode(F.sequence("id", "last"))
    )
    states_df = (
        propagated_df.repartition(num_ranges, "id")
        .groupBy("id")
        .agg(F.expr("collect_list(array(slot, backlog)) lows"))
    )
    return states_df.mapInArrow(
        schedule_ranges, ", ".join(f"{name} long" for name in SlotAssignment._fields)
    )


def earliest_deadline_first(
    shares: Sequence[int],
    end: int,
    start: int = 0,
    minima: Iterable[Sequence[int]] = (),
) -> Iterator[SlotAssignment]:
    """Yield the assignment for each slot in ``[start, end)``. Deadline ties go to the lower source index.

    A non-zero ``start`` requires ``minima``: (slot, backlog before that slot) pairs that include ``start``
    and every earlier slot whose backlog is lower than all later ones up to ``start``.
    """
    period = sum(shares)
    releases_by_slot: dict[int, list[tuple]] = defaultdict(list)
    ready_queue: list[tuple] = []

    def enqueue_block(source_idx: int, block_idx: int, earliest_slot: int) -> None:
        release, deadline = _scheduling_window(block_idx, shares[source_idx], period)
        releases_by_slot[max(release, earliest_slot)].append(
            (deadline, source_idx, block_idx, release)
        )

    for source_idx, block_idx in enumerate(
        _count_scheduled_before(shares, start, minima)
    ):
        enqueue_block(source_idx, block_idx, start)
    for slot in range(start, end if shares else 0):
        for block in releases_by_slot.pop(slot, ()):
            heapq.heappush(ready_queue, block)
        deadline, source_idx, block_idx, release = heapq.heappop(ready_queue)
        yield SlotAssignment(source_idx, block_idx, release, deadline, slot)
        enqueue_block(source_idx, block_idx + 1, slot + 1)


def count_released_before(shares: Sequence[int], slot: int) -> list[int]:
    """Return the number of blocks released before ``slot`` for each source."""
    period = sum(shares)
    return [-(-slot * share // period) for share in shares]


def _scheduling_window(block_idx: int, share: int, period: int) -> tuple[int, int]:
    return block_idx * period // share, -(-(block_idx + 1) * period // share)


def _backlog_minima(
    shares: Sequence[int], start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and values of the backlog's strict suffix minima over ``(start, end]``."""
    period = sum(shares)
    released_counts = count_released_before(shares, start)
    block_ranges = zip(shares, released_counts, count_released_before(shares, end))
    releases = [
        i * period // share - start
        for share, first, last in block_ranges
        for i in range(first, last)
    ]
    backlog = (
        sum(released_counts)
        - start
        + np.cumsum(
            np.bincount(np.array(releases, np.int64), minlength=end - start) - 1
        )
    )
    suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
    indices = np.flatnonzero(np.append(backlog[:-1] < suffix_min[1:], True))
    return start + 1 + indices, backlog[indices]


def _count_scheduled_before(
    shares: Sequence[int], start: int, minima: Iterable[Sequence[int]]
) -> list[int]:
    """Return the number of blocks scheduled before ``start`` for each source.

    The backlog at each minimum bounds how many blocks released before it are still pending. The pending
    blocks are those with the latest deadlines.
    """
    period = sum(shares)
    counts = count_released_before(shares, start)
    last_released = [
        (*_scheduling_window(counts[i] - 1, share, period), i)
        for i, share in enumerate(shares)
    ]
    not_due = sorted(
        (block for block in last_released if block[1] > start), reverse=True
    )
    pending: list[tuple] = []
    for slot, backlog in sorted(minima):
        while not_due and not_due[-1][0] < slot:
            _, deadline, source_idx = not_due.pop()
            heapq.heappush(pending, (deadline, source_idx))
        while len(pending) > backlog:
            heapq.heappop(pending)
    for _, source_idx in pending:
        counts[source_idx] -= 1
    return counts
