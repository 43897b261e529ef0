"""Encode integer sequences as compact binary values, for shuffles that would otherwise far exceed the corpus size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedlake.llm.tasks import binary_array, to_byte_buffer, sizes_to_offsets


def pack_fixed(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Pack the low ``width`` bytes of each integer, with one binary value per slice between consecutive offsets."""
    return binary_array(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width], offsets * width
    )


def unpack_fixed(
    packed: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode fixed-width integers into a flat array and return it with the slice offsets."""
    data, byte_offsets = to_byte_buffer(packed)
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<u8").ravel(), byte_offsets // width


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints: seven bits per byte, least significant first, plus a continuation bit."""
    widths = np.searchsorted(128 ** np.arange(1, 9), values, side="right") + 1
    byte_offsets = sizes_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = values
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return binary_array(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = to_byte_buffer(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    for bytes_read in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > bytes_read)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
    return values
