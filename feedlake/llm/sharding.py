"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a lookup table round-robin, each claiming the first free slot in its own permutation of
the slots. Slot counts differ by at most one between shards, and adding or removing a shard moves
few rows between the others.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.filesystem import escape_glob
from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.session import configure_session

# Must be prime. With at least 100 slots per shard, the imbalance between shards is under 1%.
TABLE_SIZE = 65_537
# Limits the broadcast to about 40 MB.
MAX_TABLE_SIZE = 1_048_583


def build_lookup_table(shards: Collection[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard id for each slot. The result depends only on the set of shard ids and the table size."""
    if not 0 < len(set(shards)) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"there must be a shard, a slot for each shard, and at most {MAX_TABLE_SIZE} slots"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size {size} is not a prime")
    shard_by_slot: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(set(shards))]
    )
    for shard, permutation in itertools.islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. Because ``size`` is prime, any step visits each slot once."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def assign_shards(
    df: DataFrame,
    shards: int | Collection[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and its ``shard``, replacing input columns of those names.

    ``shards`` is a shard count or a collection of shard ids. The lookup table is broadcast to avoid a
    shuffle. The shard depends only on the key, so rows with the same key, including null, share a shard.
    No rows are dropped, and empty input produces empty output.
    """
    shard_by_slot = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    shard_array = F.split(F.lit(",".join(map(str, shard_by_slot))), ",").cast(
        "array<int>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    hashed_df = stash_columns(
        df, slot=F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    )
    return restore_columns(
        hashed_df.join(F.broadcast(lookup_df), "slot", "left"), df, "slot", "shard"
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    A skewed shard, such as one with a hot key, is written by several tasks. Empty shards get no
    ``shard=N`` partition directory.
    """
    spark = configure_session(assigned_df.sparkSession)
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(assigned_df.schema).parquet(escape_glob(path))
