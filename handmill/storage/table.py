"""Parquet tables with atomic, idempotent writes.

Each write goes to a new versioned subdirectory and is committed once Spark adds its `_SUCCESS`
marker. Readers therefore never see partial writes, and previously read DataFrames stay valid.
Nothing is ever deleted; `Table.superseded` lists what a retention policy may remove.
Concurrent writers are not supported.

A table may be clustered by a time column. Each write is then sorted by that column, so date-range
reads can skip data using Parquet statistics, avoiding the small files of daily partitioning.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from handmill.functions.columns import literal
from handmill.storage import files

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# All appends since the previous snapshot or bundle, compacted into a few large files.
_BUNDLE = "bundle"
_UPSERTS = "upserts"


class _Write(NamedTuple):
    """A versioned table subdirectory containing a full snapshot or incremental changes."""

    version: int
    kind: str
    label: str = ""

    @classmethod
    def parse(cls, folder_name: str) -> "_Write":
        version, *rest = folder_name.split("-", 2)
        return cls(int(version), *rest)

    @property
    def folder_name(self) -> str:
        return "-".join(filter(None, [f"{self.version:08d}", self.kind, self.label]))


class _StoredTable(ABC):
    """Base class for tables stored as versioned writes under one directory."""

    def __init__(
        self, spark: SparkSession, location: str, clustered_by: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.clustered_by = clustered_by
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_finished, reversed(self._attempted())))

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current version of the table."""

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self._schema = df.schema
        return self._scan([self._write(df, _SNAPSHOT, label)], self._schema)

    @abstractmethod
    def compact(self) -> None:
        """Compact small writes into a single write with well-sized files."""

    def publish(self) -> str:
        """Register the table as a `<layer>.<table>` view that is refreshed after each write."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._view.partition('.')[0]}")
        create_view = (
            f"CREATE OR REPLACE VIEW {self._view} COMMENT {literal(self.location)}"
        )
        self.spark.sql(f"{create_view} AS {self._as_sql()}")
        return self._view

    def superseded(self) -> list[str]:
        """List the subdirectories superseded by later writes, which new readers will not open."""
        active_writes = self._current()
        older_writes = (
            write for write in self._attempted() if write < active_writes[-1]
        )
        return [
            self._folder(write) for write in older_writes if write not in active_writes
        ]

    @property
    def _view(self) -> str:
        return ".".join(self.location.split("/")[-2:])

    def _is_published(self) -> bool:
        catalog, view = self.spark.catalog, self._view
        return (
            catalog.tableExists(view)
            and catalog.getTable(view).description == self.location
        )

    def _as_sql(self) -> str:
        return f"SELECT * FROM {self._files(self._current())}"

    def _files(self, writes: list[_Write]) -> str:
        return f"parquet.`{self.location}/{{{','.join(write.folder_name for write in writes)}}}`"

    def _folder(self, write: _Write) -> str:
        return f"{self.location}/{write.folder_name}"

    def _attempted(self) -> list[_Write]:
        names = files.list_child_names(self.spark, self.location)
        return [_Write.parse(name) for name in names if name[:8].isdigit()]

    def _is_finished(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{self._folder(write)}/_SUCCESS")

    def _labelled(self, label: str) -> list[_Write]:
        writes = self._attempted() if label else []
        return [
            write
            for write in writes
            if write.label == label and self._is_finished(write)
        ]

    def _current(self) -> list[_Write]:
        """Return the active writes, oldest first, without inspecting superseded directories."""
        active_writes = []
        for write in reversed(self._attempted()):
            is_compacted = (
                write.kind == _CHANGES
                and active_writes
                and active_writes[0].kind == _BUNDLE
            )
            if not is_compacted and self._is_finished(write):
                active_writes.insert(0, write)
                if write.kind == _SNAPSHOT:
                    break
        if not active_writes:
            raise FileNotFoundError(f"no finished write in {self.location}")
        return active_writes

    def _in_large_files(self, df: DataFrame) -> DataFrame:
        if self.clustered_by:
            # The hash lets rows with the same timestamp be split across range partitions.
            return df.repartitionByRange(self.clustered_by, xxhash64(*df.columns))
        return df.hint("rebalance")

    def _next_version(self) -> int:
        return max((write.version for write in self._attempted()), default=0) + 1

    def _write(self, df: DataFrame, kind: str, label: str = "") -> _Write:
        write = _Write(self._next_version(), kind, label)
        if self.clustered_by:
            df = df.sortWithinPartitions(self.clustered_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(write))
        if self._is_published():
            self.publish()
        return write

    def _scan(self, writes: list[_Write], schema: StructType | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(self._folder, writes))


class Table(_StoredTable):
    """A table that supports full overwrites and appends."""

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` unless `label` is already committed, and return that write's rows."""
        self._schema = df.schema
        writes = self._labelled(label) or [self._write(df, _CHANGES, label)]
        return self._scan(writes, self._schema)

    def read(self) -> DataFrame:
        """Read the latest snapshot and all subsequent appends."""
        writes = self._current()
        if any(write.kind == _UPSERTS for write in writes):
            raise ValueError(
                f"{self.location} has taken upserts, so open it as a keyed table"
            )
        return self._scan(writes, self._schema)

    def compact(self) -> None:
        """Compact the appends since the last compaction, without rewriting older rows."""
        if appends := [write for write in self._current() if write.kind == _CHANGES]:
            self._write(
                self._in_large_files(self._scan(appends, self._schema)), _BUNDLE
            )


class KeyedTable(_StoredTable):
    """A merge-on-read table that supports upserts and deletes by key, with null-safe matching.

    An upsert writes only the changed rows, and `read` merges them with the latest snapshot.
    Call `compact` periodically to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        clustered_by: str | None = None,
    ):
        super().__init__(spark, location, clustered_by)
        self.key = list(key)

    def upsert(
        self, df: DataFrame, label: str = "", deleted: str | None = None
    ) -> None:
        """Insert or replace the rows for each key in `df`, unless `label` is already committed.

        `deleted` optionally names a boolean column of `df` that marks tombstones: rows that only
        delete the existing rows for their key.
        """
        columns = [name for name in df.columns if name != deleted]
        changes = df.selectExpr(
            *columns,
            f"{self._next_version()}L AS _version",
            f"{deleted or 'false'} AS _deleted",
        )
        self._schema = changes.schema[: len(columns)]
        if not self.holds(label):
            self._write(changes, _UPSERTS, label)

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Upsert `df` and delete any of `keys` that are missing from it, in a single write."""
        tombstones = keys.selectExpr(*self.key, "true AS _gone")
        changes = df.selectExpr("*", "false AS _gone").unionByName(tombstones, True)
        self.upsert(changes, deleted="_gone")

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding deleted keys."""
        snapshot, upserts = self._parts()
        if not upserts:
            return self._scan(snapshot, self._schema)
        scans = {"upserts": self._scan(upserts, self._change_schema())}
        if snapshot:
            scans["snapshot"] = self._scan(snapshot, self._schema)
        return self.spark.sql(self._merged(*(f"{{{name}}}" for name in scans)), **scans)

    def compact(self) -> None:
        """Apply all changes and write the result as a new snapshot."""
        self.replace(self._in_large_files(self.read()))

    def _as_sql(self) -> str:
        snapshot, upserts = self._parts()
        if not upserts:
            return super()._as_sql()
        return self._merged(
            *(self._files(writes) for writes in (upserts, snapshot) if writes)
        )

    def _parts(self) -> tuple[list[_Write], list[_Write]]:
        writes = self._current()
        snapshot = [write for write in writes if write.kind == _SNAPSHOT]
        return snapshot, writes[len(snapshot) :]

    def _merged(self, upserts: str, snapshot: str | None = None) -> str:
        window_spec = f"PARTITION BY {', '.join(self.key)} ORDER BY _version DESC"
        changed_sql = f"""
            SELECT * EXCEPT (_age, _version, _deleted)
            FROM (SELECT *, rank() OVER ({window_spec}) AS _age FROM {upserts})
            WHERE _age = 1 AND NOT _deleted"""
        join_condition = " AND ".join(
            f"old.{column} <=> new.{column}" for column in self.key
        )
        unchanged_sql = f"SELECT * FROM {snapshot} old LEFT ANTI JOIN {upserts} new ON {join_condition}"
        return f"{changed_sql} UNION ALL {unchanged_sql}" if snapshot else changed_sql

    def _change_schema(self) -> StructType | None:
        if self._schema is None:
            return None
        return (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
