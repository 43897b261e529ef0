"""Tokenize a batch of texts into flat arrays of words, splitting on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedlake.llm.tasks import sizes_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that spreads neighbouring values far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``. Null texts have no words."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[sizes_to_offsets(self.counts)])

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and a hash of ``values`` for each n-gram of ``width`` words within a single text."""
        window_count = max(len(values) - width + 1, 0)
        window_hashes = np.zeros(window_count, np.uint64)
        for offset in range(width):
            window_hashes = extend_hash(
                window_hashes, values[offset : offset + window_count]
            )
        starts = np.flatnonzero(
            self.owners[:window_count]
            == self.owners[width - 1 : width - 1 + window_count]
        )
        return starts, window_hashes[starts]


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each sequence's running hash with its next value mixed in."""
    mixed = (
        hashes * GOLDEN_RATIO_64
        + values.astype(np.uint64, copy=False)
        + GOLDEN_RATIO_64
    )
    for _ in range(2):
        mixed ^= mixed >> np.uint64(32)
        mixed *= GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))
