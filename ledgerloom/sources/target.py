"""Atomic writes to Parquet.

Spark's built-in append exposes the files of a partially completed job, and its overwrite deletes before it writes.
Here every write goes to a new folder, and a small commit file then lists the folders that make up each table. Rows,
rejects and progress markers therefore become visible atomically, and no data is ever moved or deleted, which also
suits object stores. A target supports one writer at a time.
"""

import copy
import json
import logging
import uuid
from collections.abc import Sequence
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.keyed import (
    semi_join,
    anti_join,
    bloom_anti_join,
    get_latest_per_key,
)
from ledgerloom.sources.files import Folder
from ledgerloom.sources.frames import create_empty_df
from ledgerloom.workspace import write_and_count

ROWS = "rows"
REJECTS = "rejects"

# Maximum number of upsert folders before the table is compacted.
MAX_UPSERT_FOLDERS = 16
# Appends below this size are compacted together once there are more than MAX_SMALL_APPENDS of them.
SMALL_APPEND_BYTES = 256 << 20
MAX_SMALL_APPENDS = 16

# Write folders use Hive-style partition names, so Spark reads multiple partitioned writes as one table.
_WRITE_ID = "write_id"

logger = logging.getLogger(__name__)


class Target:
    """A folder holding a main table, ``rows``, and auxiliary tables such as ``rejects``. A missing target is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def begin(self) -> "Change":
        """Begin a transaction from the latest commit. As a context manager, it commits unless its block raises."""
        return Change(self.spark, self.path)

    def read(self, table: str = ROWS, schema: StructType | None = None) -> DataFrame:
        """Read the committed rows of ``table``; see :meth:`Change.read`."""
        return self.begin().read(table, schema)

    @property
    def marks(self) -> dict[str, Any]:
        """The progress markers and metrics report saved by the latest commit."""
        return self.begin().marks

    def declare(self, schema: StructType) -> None:
        """Ensure the main table exists with the columns of ``schema``, so it can be read while empty."""
        with self.begin() as change:
            change.declare(schema)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the main table with ``rows`` and return the committed table."""
        with self.begin() as change:
            change.report(rows=change.overwrite(rows, partition_by=partition_by))
        return change.read()

    def start_from(self, parquet_path: str, schema: StructType) -> "Target":
        """Initialize a new target as a shallow clone of a Parquet table, if that table exists."""
        source = Folder(self.spark, parquet_path)
        with self.begin() as change:
            if not change.has(ROWS) and source.exists():
                change.share(source.address(), schema)
        return self


class Change:
    """A transaction on one target. Its writes are visible only to this object until :meth:`commit`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._version = self._last_version()
        self._committed = {"tables": {}, "marks": {}}
        if self._version:
            self._committed = json.loads(
                self._folder.read_text(_commit_file(self._version))
            )
        self._tables = copy.deepcopy(self._committed["tables"])
        self.marks = copy.deepcopy(self._committed["marks"])

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.commit()

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return table in self._tables

    def paths(self, table: str = ROWS) -> list[str]:
        """Return the folders and files that make up ``table``. They are immutable, so equal paths imply equal rows."""
        metadata = self._tables[table]
        return metadata.get("shared", []) + [
            f"{self._path}/{table}/{folder}" for folder in metadata["folders"]
        ]

    def partition_columns(self, table: str = ROWS) -> list[str]:
        """Return the partition columns of ``table``."""
        return self._tables[table].get("partition_by", [])

    def read(
        self,
        table: str = ROWS,
        schema: StructType | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of ``table``, unaffected by later writes. Given ``schema``, a missing table reads as empty.

        For an upserted table, ``matching`` limits the read to the keys it contains. It may omit some key columns.
        """
        metadata = self._tables.get(table)
        if metadata is None:
            if schema is None:
                raise FileNotFoundError(
                    f"{self._path} has no committed table '{table}'"
                )
            return create_empty_df(self._spark, schema)
        paths = self.paths(table)
        rows = self._scan(table, paths)
        if "keys" not in metadata:
            return rows
        if matching is not None:
            rows = semi_join(
                rows,
                matching,
                [key for key in metadata["keys"] if key in matching.columns],
            )
        return (
            get_latest_per_key(rows, metadata["keys"], ["_version"])
            if len(paths) > 1
            else rows
        ).drop("_version")

    def share(self, parquet_path: str, schema: StructType, table: str = ROWS) -> None:
        """Register existing Parquet files as the contents of ``table``. The files are never modified."""
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "shared": [parquet_path],
            "folders": [],
        }

    def declare(self, schema: StructType, table: str = ROWS) -> None:
        """Create an empty ``table``, or add missing columns to its schema. New columns are null in existing rows."""
        metadata = self._tables.setdefault(
            table, {"schema": StructType().jsonValue(), "folders": []}
        )
        fields = {
            field.name: field for field in StructType.fromJson(metadata["schema"])
        }
        for field in schema.toNullable():
            stored_type = fields.setdefault(field.name, field).dataType.simpleString()
            if stored_type != field.dataType.simpleString():
                raise TypeError(
                    f"{table}.{field.name} holds {stored_type}, not {field.dataType.simpleString()}"
                )
        metadata["schema"] = StructType(list(fields.values())).jsonValue()

    def append(
        self,
        rows: DataFrame,
        table: str = ROWS,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> int:
        """Append ``rows`` and return the row count. Small appends are compacted as they accumulate.

        ``regroup`` rebalances the data so that a small partition gets one file and a large one is split across
        tasks. This requires a shuffle, which is not worthwhile for only a few partitions.
        """
        self.declare(rows.schema, table)
        metadata = self._tables[table]
        if metadata.setdefault("partition_by", list(partition_by)) != list(
            partition_by
        ):
            raise ValueError(
                f"{table} is divided by {metadata['partition_by']}, not by {list(partition_by)}"
            )
        if partition_by and regroup:
            rows = rows.hint("rebalance", *partition_by)
        folder = f"{_WRITE_ID}={uuid.uuid4()}"
        row_count = write_and_count(
            rows, f"{self._path}/{table}/{folder}", *partition_by
        )
        if row_count:
            metadata["folders"].append(folder)
            if "keys" not in metadata:
                self._merge_small_appends(table, folder)
        return row_count

    def append_unlisted(self, rows: DataFrame, keys: Sequence[str], table: str) -> int:
        """Append the ``rows`` whose ``keys`` are not already in ``table``, and return the number inserted."""
        self.declare(rows.schema, table)
        return self.append(anti_join(rows, self.read(table), keys), table)

    def delete(
        self, deletes_df: DataFrame, keys: Sequence[str], table: str = ROWS
    ) -> None:
        """Delete the rows whose ``keys`` appear in ``deletes_df`` from an unpartitioned table.

        This is copy-on-write: only files with a matching row are rewritten, and the commit reuses the rest.
        """
        if not self.has(table) or not self.paths(table):
            return
        with_file_df = self._scan(
            table, self.paths(table), F.col("_metadata.file_name").alias("_file")
        )
        # Safe to collect: this is a subset of the files the driver already lists for every scan.
        matched_names = {
            unquote(name)
            for name, in semi_join(with_file_df, deletes_df, keys)
            .select("_file")
            .distinct()
            .collect()
        }
        metadata = self._tables[table]
        files_to_rewrite = []

        def split_off_affected_files(path: str) -> list[str]:
            files = [unquote(file) for file in self._scan(table, [path]).inputFiles()]
            affected_files = {
                file for file in files if _basename(file) in matched_names
            }
            files_to_rewrite.extend(affected_files)
            return sorted(set(files) - affected_files) if affected_files else [path]

        metadata["shared"] = [
            retained
            for path in metadata.get("shared", [])
            for retained in split_off_affected_files(path)
        ]
        managed_paths = [
            retained
            for folder in metadata["folders"]
            for retained in split_off_affected_files(f"{self._path}/{table}/{folder}")
        ]
        metadata["folders"] = [
            path[path.rindex(f"{_WRITE_ID}=") :] for path in managed_paths
        ]
        if files_to_rewrite:
            self.append(
                bloom_anti_join(self._scan(table, files_to_rewrite), deletes_df, keys),
                table,
            )

    def overwrite(
        self,
        rows: DataFrame,
        table: str = ROWS,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> int:
        """Replace all rows of ``table``. The new rows may be computed from the old ones."""
        self._tables.pop(table, None)
        return self.append(rows, table, partition_by, regroup)

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Sequence[str], table: str = ROWS
    ) -> int:
        """Overwrite the partitions ``values`` of a table partitioned by ``column``. Other partitions keep their files."""
        if self.has(table):
            replaced_partitions = {f"{column}={value}" for value in values}
            partition_folders = self._partition_folders(table, column)
            self._tables[table]["folders"] = [
                folder
                for folder in partition_folders
                if folder.split("/")[1] not in replaced_partitions
            ]
        return self.append(rows, table, [column])

    def upsert(self, rows: DataFrame, keys: Sequence[str], table: str = ROWS) -> None:
        """Insert or replace one row per key. Call at most once per table in each commit.

        This is merge-on-read: only ``rows`` are written, and readers select the latest row for each key. The table
        is compacted periodically.
        """
        self.append(self._versioned(rows), table)
        self._tables[table]["keys"] = list(keys)
        if len(self._tables[table]["folders"]) > MAX_UPSERT_FOLDERS:
            self.compact(table)

    def compact(self, table: str = ROWS) -> None:
        """Rewrite ``table`` as one folder of well-sized files, which is worthwhile after many small writes."""
        rows = self.read(table).hint("rebalance")
        metadata = self._tables[table]
        metadata.update(shared=[], folders=[])
        self.append(
            self._versioned(rows) if "keys" in metadata else rows,
            table,
            self.partition_columns(table),
        )

    def unused_folders(self) -> list[str]:
        """List the write folders that no table references: replaced, empty or never committed.

        They are safe to delete once there is no active writer and no reader of an earlier commit.
        """
        unreferenced = []
        for table, metadata in self._tables.items():
            referenced = {folder.split("/")[0] for folder in metadata["folders"]}
            write_folders = [
                name
                for name in self._folder.children(table)
                if name.startswith(f"{_WRITE_ID}=")
            ]
            unreferenced += [
                f"{self._path}/{table}/{name}"
                for name in sorted(write_folders)
                if name not in referenced
            ]
        return unreferenced

    def report(self, **metrics: Any) -> None:
        """Log this transaction's metrics and save them with the commit in ``marks["report"]``."""
        logger.info("%s: %s", self._path, metrics)
        self.marks["report"] = metrics

    def commit(self) -> None:
        """Publish all pending writes atomically. Raises ``FileExistsError`` if another writer committed first."""
        state = {"tables": self._tables, "marks": self.marks}
        if state != self._committed:
            self._folder.publish_text(
                _commit_file(self._version + 1), json.dumps(state)
            )
            self._version += 1
            self._committed = copy.deepcopy(state)

    def _scan(
        self, table: str, paths: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        stored_schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return create_empty_df(self._spark, stored_schema)
        reader = self._spark.read.schema(stored_schema)
        if self.partition_columns(table):
            reader = reader.option("basePath", f"{self._path}/{table}")
        return reader.parquet(*paths).select("*", *extra_columns).drop(_WRITE_ID)

    def _merge_small_appends(self, table: str, new_folder: str) -> None:
        """Compact small appends. To limit write amplification, pick folders at most half the size of the merged output."""
        metadata = self._tables[table]
        sizes = {
            **metadata.get("small", {}),
            new_folder: self._folder.size(f"{table}/{new_folder}"),
        }
        small_sizes = {
            name: size
            for name, size in sizes.items()
            if size < SMALL_APPEND_BYTES and name in metadata["folders"]
        }
        metadata["small"] = small_sizes
        if len(small_sizes) <= MAX_SMALL_APPENDS:
            return
        sorted_folders = sorted(small_sizes, key=small_sizes.get)
        running_totals = enumerate(accumulate(map(small_sizes.get, sorted_folders)))
        to_merge = sorted_folders[
            : 1
            + max(
                (
                    i
                    for i, total in running_totals
                    if total >= 2 * small_sizes[sorted_folders[i]]
                ),
                default=1,
            )
        ]
        metadata["folders"] = [
            name for name in metadata["folders"] if name not in to_merge
        ]
        rows = self._scan(table, [f"{self._path}/{table}/{name}" for name in to_merge])
        self.append(rows.hint("rebalance"), table, self.partition_columns(table))

    def _versioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_version", F.lit(self._version + 1))

    def _last_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions having no gaps."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _partition_folders(self, table: str, column: str) -> list[str]:
        partition_folders = []
        for folder in self._tables[table]["folders"]:
            if "/" in folder:
                partition_folders.append(folder)
            else:
                names = self._folder.children(f"{table}/{folder}")
                partition_folders += [
                    f"{folder}/{name}"
                    for name in names
                    if name.startswith(f"{column}=")
                ]
        return partition_folders


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"
