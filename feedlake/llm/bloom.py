"""A blocked Bloom filter stored as a DataFrame, built with an aggregation and probed with a broadcast join.

A key sets one bit in each of the eight words of a single block, so a probe reads one 64-byte row
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.scratch import materialize

WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the broadcast bitset at 32 MB. Above 16 million keys, false positives increase but false negatives never occur.
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
    ) -> BloomFilter:
        """Build a Bloom filter from all values in the key column. Scans the input twice."""
        block_count = min(
            max(math.ceil(df.count() * bits_per_key / BLOCK_BITS), 1), MAX_BLOCKS
        )
        words = [
            F.bit_or(mask).alias(name)
            for name, mask in zip(WORD_COLUMNS, _bit_masks(key))
        ]
        blocks = df.groupBy(_block_index(key, block_count).alias("_bloom_block")).agg(
            *words
        )
        return cls(materialize(blocks, "bloom"), block_count)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column: true if the key might be in the filter, false if it is definitely absent."""
        joined = df.join(
            F.broadcast(self.blocks),
            _block_index(key, self.block_count) == F.col("_bloom_block"),
            "left",
        )
        bit_checks = [
            F.col(name).bitwiseAND(mask) != 0
            for name, mask in zip(WORD_COLUMNS, _bit_masks(key))
        ]
        might_contain = functools.reduce(operator.and_, bit_checks).eqNullSafe(True)
        return joined.withColumn(output_col, might_contain).drop(
            "_bloom_block", *WORD_COLUMNS
        )


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> list[Column]:
    key_hash = F.xxhash64(F.lit("bits"), key)
    offsets = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(WORD_COLUMNS))
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
