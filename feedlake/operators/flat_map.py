"""Apply a user-defined Python function to every record."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.session import register_pickle_by_value

OUTPUT_BATCH_ROWS = 10_000

Record = Mapping[str, Any]


def flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[Record] | None], schema: StructType
) -> DataFrame:
    """Call ``func`` with each row as a dict and flatten the dicts it returns into rows.

    Rows are sent to Python in Arrow batches, and the output is streamed in batches of bounded size, so
    one record may produce any number of rows. Select only the columns that ``func`` needs beforehand.
    """
    register_pickle_by_value(func)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs = (
            out
            for batch in batches
            for record in batch.to_pylist()
            for out in func(record) or ()
        )
        while chunk := list(itertools.islice(outputs, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
