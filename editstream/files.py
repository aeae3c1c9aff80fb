"""File and directory operations using the Hadoop FileSystem configured for Spark."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or local disk. Not used for row data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path)
        return [status.getPath().toString() for status in matches or ()]

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self.glob(pattern))

    def modified_at(self) -> datetime:
        mtime_ms = self._system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> StoragePath:
        self._system.mkdirs(self._path)
        return self

    def make_temporary_folder(self) -> StoragePath:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.deleteOnExit(self.make_folder()._path)
        return self

    def touch(self) -> None:
        """Create a new empty file; fails if it exists."""
        self._system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by renaming a temporary file; fails if it exists."""
        temp_path = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
