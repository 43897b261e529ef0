"""Generate similarity join candidates with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash positions on
average and, for each position, partitions its sets by their token there. A pair at the threshold is
therefore expected to collide on one path, while less similar pairs are separated. Recursion stops when a
bucket is small enough for pairwise sketch comparison, or its sets are too similar for splitting to help.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.jaccard.forests import update_component_roots
from feedlake.llm.jaccard.shingles import SKETCH_SIZE, TOKEN_BYTES
from feedlake.llm.tasks import to_byte_buffer, sizes_to_offsets
from feedlake.operators.frames import union_all
from feedlake.operators.joins import lookup
from feedlake.scratch import materialize

SMALL_BUCKET_SIZE = 500
# Buckets whose mean similarity reaches this fraction of the threshold go straight to exact verification.
DENSE_BUCKET_RATIO = 0.7
# Recursion depth assumed when planning the initial runs. More runs are added if the search goes deeper.
EXPECTED_DEPTH = 6
# Fraction of the false negative budget allocated to sketch comparison.
SKETCH_MISS_FRACTION = 0.1


def candidate_edges(
    sets: DataFrame,
    threshold: float,
    recall: float,
    small_bucket: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return candidate edges (``a``, ``b``) between the ids of set signatures, each with its ``cluster``.

    A cluster consists of the similar sets in one bucket, and its edges connect each to the minimum id. Two
    sets at or above the threshold share a cluster with a probability of at least ``recall``.
    """
    estimator = RecallEstimator(threshold, recall)
    edges, runs, depth = [], range(0), EXPECTED_DEPTH
    while additional_runs := estimator.runs_needed(depth):
        runs = range(runs.stop, runs.stop + additional_runs)
        new_edges, depth = _search(
            sets, runs, threshold, estimator.least_agreement, small_bucket
        )
        estimator.record(additional_runs, depth)
        edges.append(new_edges)
    return union_all(edges)


class RecallEstimator:
    """Track the probability that all runs so far missed a pair at the threshold, per number of matching positions."""

    def __init__(self, threshold: float, recall: float):
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, count)) for count in match_counts]
        )
        self._likelihood = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SKETCH_SIZE - match_counts)
        )
        self._allowed = 1 - recall
        self._draws = 1 / threshold
        self._missed = np.ones(SKETCH_SIZE + 1)
        self.least_agreement = int(
            np.searchsorted(
                np.cumsum(self._likelihood), self._allowed * SKETCH_MISS_FRACTION
            )
        )
        self._agreement = np.where(
            match_counts >= self.least_agreement, match_counts / SKETCH_SIZE, 0
        )

    def record(self, runs: int, depth: int) -> None:
        self._missed = self._missed * self._lost_in_one_run(depth) ** runs

    def runs_needed(self, depth: int) -> int:
        """Return the number of additional runs at this depth needed to reach the target recall."""
        miss_prob = self._lost_in_one_run(depth)
        return next(
            n
            for n in itertools.count()
            if self._likelihood @ (self._missed * miss_prob**n) <= self._allowed
        )

    def _lost_in_one_run(self, depth: int) -> np.ndarray:
        extra_draw_prob, min_draws = math.modf(self._draws)
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(depth):
            draw_miss_prob = 1 - self._agreement * (1 - miss_prob)
            miss_prob = draw_miss_prob**min_draws * (
                1 - extra_draw_prob + extra_draw_prob * draw_miss_prob
            )
        return miss_prob


def _search(
    sets: DataFrame,
    runs: range,
    threshold: float,
    least_agreement: int,
    small_bucket: int,
) -> tuple[DataFrame, int]:
    """Execute the given runs in parallel and return their edges and the recursion depth reached."""
    roots = sets.withColumn(
        "bucket", F.explode(F.sequence(F.lit(runs.start), F.lit(runs.stop - 1)))
    )
    # The first split leaves most sets in singleton buckets, so drop those before joining the sketches.
    collisions = _drop_singleton_buckets(
        _split_buckets(roots, "tokens", TOKEN_BYTES, threshold).select("bucket", "id"),
        dense=F.lit(False),
    )
    level = lookup(collisions, sets.select("id", "sketch"), ["id"], "left")

    is_small = F.col("members") <= small_bucket
    levels = []
    while True:
        levels.append(materialize(level, "chosen-paths"))
        oversized = (
            levels[-1]
            .filter(~is_small & ~F.col("dense"))
            .select("bucket", "id", "sketch")
        )
        if oversized.isEmpty():
            break
        # Materialize the new buckets to avoid computing them twice, for the count and for the join.
        split_entries = materialize(
            _split_buckets(oversized, "sketch", 1, threshold), "split"
        )
        level = _drop_singleton_buckets(
            split_entries, _mean_similarity() >= DENSE_BUCKET_RATIO * threshold
        )

    entries = union_all(levels)
    star_edges = entries.filter(~is_small & F.col("dense")).selectExpr(
        "least AS a", "id AS b", "bucket"
    )
    buckets = (
        entries.filter(is_small)
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("id", "sketch")).alias("sets"))
    )
    compare = functools.partial(_compare_sketches, least_agreement=least_agreement)
    sketch_edges = buckets.select(F.sort_array("sets"), "bucket").mapInArrow(
        compare, "a long, b long, bucket long"
    )
    return star_edges.union(sketch_edges).select(
        "a", "b", F.xxhash64("bucket", "a").alias("cluster")
    ), len(levels)


def _split_buckets(
    entries: DataFrame, tokens_col: str, token_bytes: int, threshold: float
) -> DataFrame:
    """Assign each set to one child bucket per sampled position.

    Sampling is seeded by the bucket id, so all sets in a bucket use the same positions.
    """
    extra_draw_prob, min_draws = math.modf(1 / threshold)
    num_draws = int(min_draws) + (
        F.pmod(F.xxhash64("bucket"), F.lit(2**20)) < extra_draw_prob * 2**20
    ).cast("int")
    path_hash = F.xxhash64("bucket", "draw")
    token = F.substring(
        tokens_col,
        F.pmod(path_hash, F.lit(SKETCH_SIZE)).cast("int") * token_bytes + 1,
        token_bytes,
    )
    exploded = entries.withColumn("draw", F.explode(F.sequence(F.lit(1), num_draws)))
    return exploded.withColumn("bucket", F.xxhash64(path_hash, token)).drop("draw")


def _drop_singleton_buckets(entries: DataFrame, dense: Column) -> DataFrame:
    """Drop singleton buckets and add the bucket size (``members``), minimum id (``least``) and ``dense`` aggregate."""
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("id").alias("least"), dense.alias("dense")
    )
    return lookup(entries, bucket_stats.filter("members > 1"), ["bucket"])


def _mean_similarity(num_positions: int = 48) -> Column:
    """Build an aggregate that estimates a bucket's mean pairwise similarity.

    Tokens are hashed to +1 or -1, so different tokens cancel out in expectation.
    """
    signs = (
        f"xxhash64(substring(sketch, {position + 1}, 1)) >> 63 | 1"
        for position in range(num_positions)
    )
    return (
        F.expr(" + ".join(f"pow(sum({sign}) / count(*), 2)" for sign in signs))
        / num_positions
    )


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise per bucket, and connect sets with enough matches to their component's minimum id."""
    for batch in batches:
        entries = batch.column(0).flatten()
        ids = entries.field("id").to_numpy()
        sketches = to_byte_buffer(entries.field("sketch"))[0].reshape(-1, SKETCH_SIZE)
        sizes = pc.list_value_length(batch.column(0)).to_numpy()
        bucket_ends = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
        roots = left = np.arange(len(ids))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            unmerged = left[roots[left] != roots[left + offset]]
            match_counts = (sketches[unmerged] == sketches[unmerged + offset]).sum(
                axis=1, dtype=np.uint8
            )
            matched = unmerged[match_counts >= least_agreement]
            roots = update_component_roots(roots, matched, matched + offset)
        is_non_root = ids[roots] != ids
        buckets = np.repeat(batch["bucket"].to_numpy(), sizes)
        yield pa.record_batch(
            {
                "a": ids[roots[is_non_root]],
                "b": ids[is_non_root],
                "bucket": buckets[is_non_root],
            }
        )
