"""String similarity joins that avoid comparing all pairs.

Both joins use blocking: similar strings share a block, and comparisons happen only within blocks.
Common words can produce oversized blocks, which are split without losing matches. Callers pass
distinct strings, so a name that is repeated a million times is still compared once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import (
    repartition_by_row_count,
    repartition_for_parallelism,
    union_all,
)
from feedlake.operators.joins import (
    PAIRS_PER_TASK,
    shuffle_join,
    lookup,
    many_to_many_join,
)
from feedlake.scratch import materialize

HOT_BLOCK_THRESHOLD = 100

MAX_EDITS = 2
SEGMENTS = 6

NGRAM_LENGTH = 3
# A pair with similarity 0.7 shares a band with probability 0.99.
BANDS, HASHES_PER_BAND = 24, 5
MIN_SIMILARITY = 0.7
# Up to this size, filtering all pairs in a band's block is cheaper than splitting it.
HOT_BAND_THRESHOLD = 1_000
# Prevents rounding errors from excluding a pair that is exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


def edit_distance_join(
    probes: DataFrame,
    indexed: DataFrame,
    hot_block_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all (``probe``, ``indexed``) pairs from two single-column DataFrames with edit ``distance`` <= 2.

    Each indexed string is split into six segments. Two edits affect at most two of them, so a matching
    pair agrees on the other four. An indexed string gets one block per pair of segments, and a probe
    gets one per pair of segments and possible change in their lengths. Oversized blocks are split by
    repeating the process on just those two segments. No matches are lost.

    Probes generate about eight times as many blocks, so they should be the smaller side.
    """
    probes, indexed = (
        df.toDF(name).selectExpr(
            name, f"{name} AS rest", "0 AS block", "int(NULL) AS growth"
        )
        for name, df in (("probe", probes), ("indexed", indexed))
    )
    index_patterns = [
        (i, j, 0, 0) for i, j in itertools.combinations(range(SEGMENTS), 2)
    ]
    candidates = []
    while True:
        probes = _segment_blocks(probes, _edit_patterns())
        indexed = materialize(_segment_blocks(indexed, index_patterns), "blocks")
        # Once only two characters remain, all strings in a block are within two edits.
        hot_blocks = _find_oversized_blocks(
            indexed.filter(F.length("rest") > MAX_EDITS), hot_block_threshold
        )
        regular_df = (
            indexed
            if hot_blocks is None
            else lookup(indexed, hot_blocks, ["block"], "left_anti")
        )
        join_sides = probes.select("block", "probe"), regular_df.select(
            "block", "indexed"
        )
        candidates.append(shuffle_join(*join_sides, "block", indexed.count()))
        if hot_blocks is None:
            break
        probes, indexed = (
            materialize(lookup(side, hot_blocks, ["block"], "left_semi").distinct())
            for side in (probes, indexed)
        )

    distance = F.levenshtein("probe", "indexed", MAX_EDITS).alias("distance")
    return (
        union_all(candidates)
        .select("probe", "indexed", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _edit_patterns() -> list[tuple[int, int, int, int]]:
    """Return (segment i, segment j, length delta of i, length delta of j) tuples for up to two edits."""
    per_segment_deltas = list(itertools.product((-1, 0, 1), repeat=2))
    # For adjacent segments only the total delta matters, which also covers two edits in one segment.
    combined_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    pairs = itertools.combinations(range(SEGMENTS), 2)
    return [
        (i, j, *deltas)
        for i, j in pairs
        for deltas in (combined_deltas if j == i + 1 else per_segment_deltas)
    ]


def _segment_blocks(
    rows: DataFrame, patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit one row per pattern, hashing unedited segments into ``block`` and keeping edited ones in ``rest``.

    Within a block, ``growth`` (the row's length minus the indexed strings' length) is fixed, so only
    patterns with that total delta are used to split it.
    """
    patterns_sql = ", ".join(
        f"struct({i}, {j}, {delta_i}, {delta_j})" for i, j, delta_i, delta_j in patterns
    )
    pattern_cols = ("i", "j", "grown_i", "grown_j")
    exploded_df = repartition_for_parallelism(rows, "rest").select(
        "*", F.inline(F.expr(f"array({patterns_sql})")).alias(*pattern_cols)
    )
    i, j, delta_i, delta_j = map(F.col, pattern_cols)
    length = F.length("rest")
    total_delta = delta_i + delta_j
    indexed_length = length - total_delta
    compatible_df = exploded_df.filter(
        F.col("growth").isNull() | (F.col("growth") == total_delta)
    )

    def get_offset(segment: Column) -> Column:
        return (segment * indexed_length / SEGMENTS).cast("int")

    # Adjacent segments can shrink by more than the length of the second one.
    end = get_offset(j + 1) + total_delta
    boundaries = [
        F.lit(0),
        get_offset(i),
        F.least(get_offset(i + 1) + delta_i, end),
        F.least(get_offset(j) + delta_i, end),
        end,
        length,
    ]
    substrings = [
        F.substring("rest", left + 1, right - left)
        for left, right in itertools.pairwise(boundaries)
    ]
    block_key = F.xxhash64("block", indexed_length, i, j, *substrings[0::2])
    remainder = F.concat(*substrings[1::2])
    return compatible_df.withColumns(
        {"block": block_key, "rest": remainder, "growth": total_delta}
    ).select(*rows.columns)


def grams(column: Column | str) -> Column:
    """Return the distinct character trigrams of a string column."""
    return F.array_distinct(
        F.regexp_extract_all(column, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1)
    )


def jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(a, b))
    return F.try_divide(intersection_size, F.size(a) + F.size(b) - intersection_size)


def find_similar_pairs_by_ngrams(
    strings: DataFrame,
    threshold: float = MIN_SIMILARITY,
    pairs_per_task: int = PAIRS_PER_TASK,
    crowded_band: int = HOT_BAND_THRESHOLD,
) -> DataFrame:
    """Return pairs (``a`` < ``b``) from a single-column DataFrame with n-gram ``similarity`` >= ``threshold``.

    Blocking uses MinHash bands, so about 1% of pairs with similarity 0.7 are missed, and far fewer
    above that. Every candidate is verified, so the Jaccard similarities are exact. Blocks skewed by a
    common word are split by rare n-grams, and any that remain large are spread over several tasks.
    """
    if threshold < MIN_SIMILARITY:
        raise ValueError(
            f"the bands are sized for thresholds of at least {MIN_SIMILARITY}"
        )
    banded_df = materialize(
        _add_minhash_bands(materialize(strings.toDF("text"), "texts")), "bands"
    )
    entries = _drop_singleton_blocks(
        banded_df.withColumn("block", F.explode("bands")).drop("bands")
    )
    entries = _split_oversized_blocks(entries, threshold, crowded_band)

    left, right = (
        entries.toDF(side, f"size_{side}", f"parity_{side}", f"block_{side}")
        for side in "ab"
    )
    pairs = many_to_many_join(
        left, right, "block_a", "block_b", pairs_per_task=pairs_per_task
    )
    # Each n-gram flips one parity bit. Shared n-grams cancel out, so the XOR gives a lower bound on the symmetric difference.
    min_difference = F.expr(
        "greatest(bit_count(parity_a ^ parity_b), abs(size_a - size_b))"
    )
    allowed_difference = (F.col("size_a") + F.col("size_b")) * (
        (1 - threshold) / (1 + threshold) + FLOAT_TOLERANCE
    )
    candidates = (
        pairs.filter((min_difference <= allowed_difference) & F.expr("a < b"))
        .select("a", "b")
        .distinct()
    )
    ngrams_df = candidates.withColumns({"grams_a": grams("a"), "grams_b": grams("b")})
    # The explode prevents the filter and its expensive comparison from being pushed into the join condition.
    similarity = F.explode(F.array(jaccard(F.col("grams_a"), F.col("grams_b")))).alias(
        "similarity"
    )
    return ngrams_df.select("a", "b", similarity).filter(
        F.col("similarity") >= threshold
    )


def _add_minhash_bands(texts: DataFrame) -> DataFrame:
    """Add the n-gram count (``size``), ``parity`` bitmap and MinHash ``bands`` to each materialized text."""
    seeds = [
        range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        for band in range(1, BANDS + 1)
    ]
    bands = [
        F.xxhash64(*[F.expr(f"min(xxhash64(gram, {seed}))") for seed in band])
        for band in seeds
    ]
    ngrams_df = repartition_by_row_count(
        texts, texts.count() * BANDS, "text"
    ).withColumn("gram", F.explode(grams("text")))
    return ngrams_df.groupBy("text").agg(
        F.count("*").alias("size"),
        F.expr("bit_xor(shiftleft(1L, pmod(hash(gram), 64)))").alias("parity"),
        F.array(*bands).alias("bands"),
    )


def _drop_singleton_blocks(entries: DataFrame) -> DataFrame:
    """Drop single-entry blocks and materialize the remaining entries with their block size in ``members``."""
    block_sizes = (
        entries.groupBy("block")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(
        lookup(entries, block_sizes.hint("shuffle_hash"), ["block"]), "blocks"
    )


def _split_oversized_blocks(
    entries: DataFrame, threshold: float, crowded_band: int
) -> DataFrame:
    """Split oversized blocks by prefix filtering, keeping similar texts together.

    A similar text can lack at most ``spare`` of a text's n-grams, so their rarest shared n-gram is among
    the first ``spare + 1`` of each. Each text is assigned to one sub-block per n-gram in that prefix.
    Oversized sub-blocks are split again by the next shared n-gram, as long as that at least halves
    their pair count. Returns ``text``, ``size``, ``parity`` and ``block``.
    """
    output_cols = ["text", "size", "parity", "block"]
    is_hot = F.col("members") > crowded_band
    if entries.filter(is_hot).isEmpty():
        return entries.select(*output_cols)
    sorted_ngrams = materialize(
        _sort_ngrams_by_frequency(entries.filter(is_hot).select("text").distinct()),
        "grams",
    )
    max_missing = F.floor(F.col("size") * (1 - threshold + FLOAT_TOLERANCE)).cast("int")
    entries, result_dfs = (
        entries.withColumns({"passed": F.lit(0), "spare": max_missing}),
        [],
    )
    # The empty string is a sentinel that groups texts with no further n-grams in common.
    prefix_ngrams = F.expr(
        "posexplode(slice(array_append(grams, ''), passed + 1, spare + 1))"
    ).alias("skipped", "gram")
    update_exprs = [
        "xxhash64(block, gram) AS block",
        "passed + skipped + 1 AS passed",
        "spare - skipped AS spare",
    ]
    while not (hot_df := entries.filter(is_hot)).isEmpty():
        sub_blocks = lookup(
            hot_df, sorted_ngrams.hint("merge"), ["text"], "left"
        ).select(*hot_df.columns, prefix_ngrams)
        sub_block_sizes = sub_blocks.groupBy("block", "members", "gram").count()
        pair_ratios = sub_block_sizes.groupBy("block").agg(
            F.sum(F.pow(F.col("count") / F.col("members"), 2)).alias("share")
        )
        unsplit_blocks = materialize(
            pair_ratios.filter("share > 0.5").select("block"), "alike"
        )
        result_dfs += [
            entries.filter(~is_hot),
            lookup(hot_df, unsplit_blocks, ["block"], "left_semi"),
        ]
        entries = _drop_singleton_blocks(
            lookup(sub_blocks, unsplit_blocks, ["block"], "left_anti").selectExpr(
                "text", "size", "parity", *update_exprs
            )
        )
    return union_all(df.select(*output_cols) for df in [*result_dfs, entries])


def _sort_ngrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text with its ``grams`` in a consistent global order, by ascending frequency."""
    ngrams_df = texts.withColumn("gram", F.explode(grams("text")))
    frequencies_df = lookup(
        ngrams_df, ngrams_df.groupBy("gram").count(), ["gram"], "left"
    )
    return frequencies_df.groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias("grams")
    )


def _find_oversized_blocks(
    rows: DataFrame, hot_block_threshold: int
) -> DataFrame | None:
    block_sizes = rows.groupBy("block").count()
    hot_blocks = materialize(
        block_sizes.filter(F.col("count") > hot_block_threshold).select("block"),
        "crowded",
    )
    return None if hot_blocks.isEmpty() else hot_blocks
