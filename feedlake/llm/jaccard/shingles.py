"""Build sets of word n-grams (shingles) and the fixed-size MinHash signatures used for candidate search."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from feedlake.llm.tasks import binary_array, sizes_to_offsets, map_chunks
from feedlake.llm.words import TokenizedBatch, extend_hash

# MinHash signature length. Two sets match at a given position with probability equal to their Jaccard similarity.
SKETCH_SIZE = 128
TOKEN_BYTES = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle.
    """
    words = TokenizedBatch(texts)
    hashes = words.hashes()
    offsets = sizes_to_offsets(words.counts)
    shingle_starts, shingle_hashes = words.windows(hashes, width)
    shingle_offsets = np.searchsorted(shingle_starts, offsets)

    def build_shingle_set(i: int) -> np.ndarray:
        if words.counts[i] < width:
            return np.array(
                [
                    xxhash.xxh3_64_intdigest(
                        hashes[offsets[i] : offsets[i + 1]].tobytes()
                    )
                ],
                np.uint64,
            )
        sorted_hashes = np.sort(
            shingle_hashes[shingle_offsets[i] : shingle_offsets[i + 1]]
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [build_shingle_set(i) for i in range(len(texts))]


def shingle_signature(text: Column | str, width: int) -> Column:
    """Return a struct of the shingle set's ``digest``, ``size``, MinHash ``tokens`` and ``sketch`` (1 byte per token)."""
    schema = "digest binary, size long, tokens binary, sketch binary"
    return map_chunks(
        functools.partial(_compute_signature_batch, width=width), text, schema
    )


def _compute_signature_batch(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    starts = sizes_to_offsets(sizes)[:-1]

    # Each odd multiplier permutes the hash space, and each position stores the minimum under its permutation.
    multipliers = extend_hash(
        np.zeros(SKETCH_SIZE, np.uint64), np.arange(SKETCH_SIZE)
    ) | np.uint64(1)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    tokens = extend_hash(min_hashes, min_hashes).astype(f"<u{TOKEN_BYTES}")
    row_offsets = np.arange(len(sets) + 1) * SKETCH_SIZE
    fields = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "size": pa.array(sizes, pa.int64()),
        "tokens": binary_array(tokens, row_offsets * TOKEN_BYTES),
        "sketch": binary_array(tokens.astype(np.uint8), row_offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
