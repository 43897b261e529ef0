"""CSV exports that round-trip without data loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.filesystem import Folder, escape_glob
from feedlake.operators.conform import select_schema_columns

# RFC 4180 quoting in UTF-8, with a header in every file and no trimming.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """A plain directory of CSV files at ``<parent_dir>/<name>``, readable by any tool.

    Nulls are written as empty fields and empty strings as ``""``. A new export is written under ``_staged``
    and swapped in once complete. The previous export is archived under ``_earlier``.
    """

    def __init__(
        self, spark: SparkSession, parent_dir: str, name: str, schema: StructType
    ):
        self._spark = spark
        self._parent = Folder(spark, parent_dir)
        self._name = name
        self._schema = schema
        self.path = f"{self._parent.uri}/{name}"

    def replace(self, df: DataFrame) -> None:
        export_id = f"{self._name}-{uuid.uuid4().hex}"
        writer = select_schema_columns(df, self._schema).write.options(
            **DIALECT, nullValue="", emptyValue='""'
        )
        writer.csv(f"{self._parent.uri}/_staged/{export_id}")
        if self._parent.exists(self._name):
            self._parent.move(self._name, f"_earlier/{export_id}")
        self._parent.move(f"_staged/{export_id}", self._name)

    def read(self) -> DataFrame:
        # The reader substitutes nullValue for unquoted empty fields and then converts every matching
        # value to null, so use a sentinel that can't collide with real data.
        reader = self._spark.read.options(
            **DIALECT, multiLine="true", emptyValue="", nullValue=uuid.uuid4().hex
        )
        return reader.csv(escape_glob(self.path), self._schema)
