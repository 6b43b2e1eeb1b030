"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on any Hadoop-compatible file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, for readers that do not know the session's default file system."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a single file, which can be the case for small tables."""
        return self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file in the directory, excluding subdirectories."""
        entries = self._files.listStatus(self._path)
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(".parquet")
        ]

    def n_bytes(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self._path, f"draft-{uuid.uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the directory recursively. The library only calls this on directories it wrote in the same run."""
        self._files.delete(self._path, True)
