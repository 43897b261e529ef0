"""Helpers for running vectorised text processing in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedlake.session import configure_session

# Intermediate arrays use about 50 times as much memory as the input text.
CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size if unset, and pickle this package by value so its code ships with each task."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return configure_session(spark)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` text bytes or list items each, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)) + 1
    )
    for start, end in itertools.pairwise([0, *boundaries, len(values)]):
        yield values[start:end]


def map_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column | str, returns: str
) -> Column:
    """Apply ``func`` to ``column`` one chunk at a time, as an Arrow UDF with return type ``returns``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(chunk) for batch in batches for chunk in iter_chunks(batch))

    return F.arrow_udf(apply, returns)(column)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = ensure_contiguous(values.cast(pa.large_binary()))
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ensure_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
