"""Output tables that a job commits atomically.

Overwriting Parquet in place is not atomic: a job can fail after deleting the old rows but before
writing the new ones. Instead, every write goes to a new folder, and a small versioned manifest
records the folders that make up each table, along with the job's progress::

    <root>/ledger/write_id=<id>/block_month=2026-01-01/*.parquet
    <root>/_manifests/0000000003.json

A store supports one writer at a time. A writer deletes only its own superseded writes, and only on request.
``unused_folders`` lists the orphaned folders left by earlier runs. To isolate a table from them, it can be
rewritten to a new base folder, which ``location`` then returns.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Container, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructType

from tallyhour.sources.folders import HadoopFolder
from tallyhour.sources.schemas import InputError
from tallyhour.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_WRITE_ID_COLUMN = "write_id"
_COPY_MARKER = "-copy-"
# A partition column with this name only affects the file layout and is excluded from the table schema.
BUCKET = "bucket"

# Addresses account for most of a row's size. Parquet's default dictionary page fills up at about 20,000 of them
# and then falls back to plain encoding, which the default codec cannot compress for this kind of text.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 * 2**20}

# A tuple of values for all partition columns, or a single value that matches every partition containing it.
Partition = tuple | date | int
PartitionColumns = str | Sequence[str]


class Store:
    """The latest published tables under ``root``, plus any writes made through this instance since."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._manifests = HadoopFolder(spark, f"{self.root}/_manifests")
        latest_name = max(
            (name for name in self._manifests.names() if name.endswith(".json")),
            default=None,
        )
        manifest = (
            json.loads(self._manifests.read_text(latest_name)) if latest_name else {}
        )
        self.version: int = manifest.get("version", 0)
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._pinned: dict[str, str] = manifest.get("pinned", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.has_unpublished_writes = False
        self._own_writes: dict[str, set[str]] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str | os.PathLike | None) -> Store:
        """Open the store at ``root``, or create one in the session's scratch space if ``root`` is None."""
        return cls(spark, new_scratch_path(spark, "store") if root is None else root)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def pin(self, **settings: object) -> None:
        """Record the settings used to build the tables, raising ``InputError`` if any has changed."""
        for name, value in settings.items():
            if self._pinned.setdefault(name, str(value)) != str(value):
                raise InputError(
                    f"{name}: changed since {self.root} was started; use a new output folder"
                )

    def read(
        self,
        table: str,
        partitions: Iterable[Partition] | None = None,
        with_bucket: bool = False,
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if table not in self:
            raise KeyError(
                f"{self.root} has no table {table!r}, only {sorted(self._tables)}"
            )
        folders = self._folders(table)
        return self._read(
            table,
            (
                folders
                if partitions is None
                else _filter_partition_folders(folders, partitions)
            ),
            with_bucket,
        )

    def read_writes(
        self, table: str, write_ids: Container[str], with_bucket: bool = False
    ) -> DataFrame:
        """Read the rows from the given writes that are still part of the table."""
        return self._read(
            table,
            [f for f in self._folders(table) if _parse_write_id(f) in write_ids],
            with_bucket,
        )

    def _read(self, table: str, folders: list[str], with_bucket: bool) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if with_bucket:
            schema.add(BUCKET, IntegerType())
        columns = list(schema.names)
        if not folders:
            # limit(0) tells the optimizer that the DataFrame is empty.
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = self.location(table)
        reader = self.spark.read.schema(
            schema.add(_WRITE_ID_COLUMN, StringType())
        ).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            columns
        )

    def location(self, table: str) -> str:
        """Return the base path of a table's files."""
        return f"{self.root}/{self._home(table)}"

    def write_sizes(self, table: str) -> dict[str, int]:
        """Return the size in bytes of each write in a table, oldest first."""
        cached_sizes = self._tables[table].get("bytes", {})
        self._tables[table]["bytes"] = {
            write_id: cached_sizes.get(write_id)
            or HadoopFolder(self.spark, f"{self.location(table)}/{write_id}").n_bytes()
            for write_id in dict.fromkeys(map(_parse_write_id, self._folders(table)))
        }
        return self._tables[table]["bytes"]

    def partitions(self, table: str) -> dict[tuple, list[str]]:
        """Map each partition of a table to its folder paths."""
        partition_paths: dict[tuple, list[str]] = {}
        for folder in self._folders(table):
            partition_paths.setdefault(_parse_partition_values(folder), []).append(
                f"{self.location(table)}/{folder}"
            )
        return partition_paths

    def replace(
        self, table: str, rows: DataFrame, partition_by: PartitionColumns = ()
    ) -> None:
        """Overwrite a table with ``rows``, optionally partitioned by a date, a ``BUCKET`` or both."""
        self._write(table, rows, partition_by, keep=[])

    def relocate(
        self, table: str, rows: DataFrame, partition_by: PartitionColumns = ()
    ) -> None:
        """Overwrite a table with ``rows``, moving it to a new, empty ``location``."""
        self._write(
            table,
            rows,
            partition_by,
            keep=[],
            home=f"{table}{_COPY_MARKER}{self._new_name()}",
        )

    def append(
        self, table: str, rows: DataFrame, partition_by: PartitionColumns = ()
    ) -> None:
        """Append ``rows`` to a table, creating it if it does not exist."""
        self._write(table, rows, partition_by, keep=self._folders(table))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: PartitionColumns,
        partitions: Iterable[Partition],
    ) -> None:
        """Drop the given partitions and append ``rows``, which may also belong to other partitions."""
        replaced = set(_filter_partition_folders(self._folders(table), partitions))
        self._write(
            table,
            rows,
            partition_by,
            keep=[f for f in self._folders(table) if f not in replaced],
        )

    def replace_writes(
        self,
        table: str,
        rows: DataFrame,
        partition_by: PartitionColumns,
        write_ids: Container[str],
    ) -> None:
        """Drop the given writes from a table and append ``rows``."""
        self._write(
            table,
            rows,
            partition_by,
            keep=[
                f for f in self._folders(table) if _parse_write_id(f) not in write_ids
            ],
        )

    def publish(self, **progress: Any) -> None:
        """Commit all pending writes and the job's progress metadata, making them visible to other readers."""
        version = self.version + 1
        progress = self.progress | progress
        manifest = {
            "version": version,
            "progress": progress,
            "pinned": self._pinned,
            "tables": self._tables,
        }
        self._manifests.publish_text(f"{version:010d}.json", json.dumps(manifest))
        self.version, self.progress, self.has_unpublished_writes = (
            version,
            progress,
            False,
        )
        log.info("published version %d of %s %s", version, self.root, progress)

    def remove_own_replaced(self) -> None:
        """Delete folders written by this instance that neither it nor the published version references."""
        used_paths = self._used_paths()
        if all(paths and paths <= used_paths for paths in self._own_writes.values()):
            return
        used_paths |= Store(self.spark, self.root)._used_paths()
        for write_path, paths in self._own_writes.items():
            for path in (
                [write_path] if used_paths.isdisjoint(paths) else paths - used_paths
            ):
                HadoopFolder(self.spark, path).remove()
        self._own_writes = {
            write_path: paths & used_paths
            for write_path, paths in self._own_writes.items()
            if paths & used_paths
        }

    def wrote(self, paths: Iterable[str]) -> bool:
        """Return whether this instance wrote all ``paths`` (from ``partitions``) and may delete them once replaced."""
        return set().union(*self._own_writes.values()).issuperset(paths)

    def unused_folders(self) -> list[str]:
        """List the table locations, writes and partition folders that were superseded or never published.

        They are safe to delete once no job is writing to the store or reading an older version of it.
        """
        unused = []
        root_folders = HadoopFolder(self.spark, self.root).names()
        for table in self._tables:
            base_path, used = self.location(table), set(self._folders(table))
            locations = (
                f"{self.root}/{name}"
                for name in root_folders
                if name.partition(_COPY_MARKER)[0] == table
            )
            unused += [path for path in locations if path != base_path]
            partition_depths = {
                _parse_write_id(folder): folder.count("/") for folder in used
            }
            for write_id in self._subfolders(base_path, "", 1):
                folders = self._subfolders(
                    base_path, write_id, partition_depths.get(write_id, 0)
                )
                unused += [
                    f"{base_path}/{f}"
                    for f in folders
                    if f not in used and f.startswith(_WRITE_ID_COLUMN)
                ]
        return unused

    def _used_paths(self) -> set[str]:
        return {
            f"{self.location(table)}/{folder}"
            for table in self._tables
            for folder in self._folders(table)
        }

    def _home(self, table: str) -> str:
        return self._tables.get(table, {}).get("home", table)

    def _new_name(self) -> str:
        return f"{self.version + 1}-{uuid.uuid4().hex}"

    def _folders(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def _subfolders(self, base_path: str, folder: str, depth: int) -> list[str]:
        folders = [folder]
        for _ in range(depth):
            children = (
                (f, name)
                for f in folders
                for name in HadoopFolder(self.spark, f"{base_path}/{f}").names()
                if "=" in name
            )
            folders = [f"{f}/{name}".lstrip("/") for f, name in children]
        return folders

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: PartitionColumns,
        keep: list[str],
        home: str | None = None,
    ) -> None:
        partition_columns = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        home = home or self._home(table)
        base_path = f"{self.root}/{home}"
        write_id = f"{_WRITE_ID_COLUMN}={self._new_name()}"
        rows.write.options(**_PARQUET_OPTIONS).parquet(
            f"{base_path}/{write_id}", partitionBy=partition_columns or None
        )
        new_folders = self._subfolders(base_path, write_id, len(partition_columns))
        self._own_writes[f"{base_path}/{write_id}"] = {
            f"{base_path}/{folder}" for folder in new_folders
        }
        entry = {
            "home": home,
            "schema": rows.drop(BUCKET).schema.jsonValue(),
            "folders": keep + new_folders,
        }
        self._tables[table] = self._tables.get(table, {}) | entry
        self.has_unpublished_writes = True


def get_distinct_partitions(rows: DataFrame, *columns: str) -> list[Partition]:
    """Return the distinct values of the given partition columns, i.e. the partitions affected by a batch."""
    return sorted(
        tuple(row) if len(row) > 1 else row[0]
        for row in rows.select(*columns).distinct().collect()
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _filter_partition_folders(
    folders: list[str], partitions: Iterable[Partition]
) -> list[str]:
    requested = {
        tuple(map(str, values)) if isinstance(values, tuple) else str(values)
        for values in partitions
    }
    return [
        folder
        for folder in folders
        if not requested.isdisjoint(
            [_parse_partition_values(folder), *_parse_partition_values(folder)]
        )
    ]
