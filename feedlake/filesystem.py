"""Directory listing and small text file I/O through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def is_directory(self) -> bool:
        return self._fs.isDirectory(self._hadoop_path(self.uri))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching the glob pattern, in sorted order."""
        return [self._name(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the matching relative path that sorts last, or None if nothing matches."""
        statuses = self._matches(pattern)
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def state(self, name: str) -> str:
        """Return a change-detection string built from the file's URI, size and modification time."""
        status = self._fs.getFileStatus(self._child(name))
        return f"{self.uri}/{name} of {status.getLen()} bytes at {status.getModificationTime()}"

    def move(self, name: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        self._fs.mkdirs(self._child(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._child(name), self._child(target)
        ):
            raise FileExistsError(f"{self.uri}/{target}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]
