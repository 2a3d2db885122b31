"""Atomically published tables and folders.

Plain Parquet and CSV have no transactions, so data is always written to a new folder and then committed by updating
a small ``CURRENT`` pointer file. If a job fails before the commit, the previous version stays current.
Superseded folders are left in place, since a reader may still be using them; see ``list_superseded_folders``.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.errors import MissingInputError
from kerbline.operators.ranking import first_per_group
from kerbline.operators.reshaping import union_all

CURRENT = "CURRENT"
# Pointer to a version that has been built but has yet to pass validation.
CANDIDATE = "CANDIDATE"
_VERSION_NAME = re.compile(r"\d{8}T\d{6}Z-[0-9a-f]{12}")

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
# Each open file buffers a row group in memory.
_ROW_GROUP_BYTES = 16 * 2**20
# Per session: the number of partitioned writes in progress and the original config value to restore.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_writes_lock = threading.Lock()


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, which also handles partition columns and empty tables."""
    return spark.read.schema(schema).parquet(path).to(schema)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers on the session until its last active write ends; no per-write option exists."""
    with _writes_lock:
        write_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(_OPEN_FILES_SETTING))
        )
        spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        _active_writes[spark] = write_count + 1, original_value
    try:
        yield
    finally:
        with _writes_lock:
            write_count, original_value = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_OPEN_FILES_SETTING, original_value)


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet, with each task keeping one file open per output partition to avoid a shuffle and a sort.

    A task that writes to more than ``_MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    if not partition_by:
        rows.write.parquet(path)
        return
    with _concurrent_output_writers(rows.sparkSession):
        rows.write.partitionBy(*partition_by).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    _write(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema.toNullable())


def materialise_by(rows: DataFrame, column: str) -> DataFrame:
    """Like ``materialise``, but partitioned by a low-cardinality column so that filters on it prune partitions."""
    temp_path = storage.new_temp_path(rows.sparkSession, "intermediate")
    materialised_df = write_parquet(rows, temp_path, [column])
    storage.remove_on_exit(rows.sparkSession, temp_path)
    return materialised_df


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the version folders that no pointer references. They can be deleted once no job reads or writes them."""
    names = storage.list_folder(spark, root)
    states = [
        storage.read_json(spark, f"{root}/{pointer}")
        for pointer in (CURRENT, CANDIDATE)
        if pointer in names
    ]
    in_use = {
        name for state in states for name in state.get("segments") or [state["version"]]
    }
    return [
        f"{root}/{name}"
        for name in names
        if _VERSION_NAME.fullmatch(name) and name not in in_use
    ]


class _PublishedRoot:
    """A root folder with a pointer file, ``CURRENT`` by default."""

    def __init__(self, spark: SparkSession, root: str, pointer: str = CURRENT) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointer = f"{self.root}/{pointer}"

    def exists(self) -> bool:
        return storage.exists(self.spark, self._pointer)

    def new_folder(self) -> str:
        """Return a unique path under the root, which readers ignore until it is published."""
        return f"{self.root}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"

    def _name(self, folder: str) -> str:
        return folder.removeprefix(f"{self.root}/")

    def _state(self) -> dict[str, Any]:
        if not self.exists():
            raise MissingInputError(f"nothing has been published under {self.root}")
        return storage.read_json(self.spark, self._pointer)

    def _switch(self, **state: Any) -> None:
        storage.write_json(self.spark, self._pointer, state)


class VersionedFolder(_PublishedRoot):
    """A set of files that is replaced atomically, such as a warehouse or an export."""

    def current(self) -> str:
        """Return the path of the published version."""
        return f"{self.root}/{self._state()['version']}"

    def publish(self, folder: str) -> None:
        """Make a fully written folder from ``new_folder`` the current version."""
        self._switch(version=self._name(folder))

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new folder to write to, and publish it if the block exits without an error."""
        folder = self.new_folder()
        yield folder
        self.publish(folder)


class StoredTable(_PublishedRoot):
    """A Parquet table made of atomically committed segments. Concurrent writers are not supported."""

    def segments(self) -> list[str]:
        """Return the folder names of the table's segments."""
        return self._state()["segments"] if self.exists() else []

    def notes(self) -> dict[str, Any]:
        """Return the metadata saved when the table was last replaced, such as its source or the streaming batch."""
        return self._state().get("notes", {}) if self.exists() else {}

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the DataFrame."""
        return union_all(self.read_segments())

    def read_segments(self) -> list[DataFrame]:
        """Return one DataFrame per current segment."""
        state = self._state()
        schema = StructType.fromJson(state["schema"])
        return [
            read_parquet(self.spark, f"{self.root}/{name}", schema)
            for name in state["segments"]
        ]

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        """Atomically overwrite the table and its ``notes`` metadata. ``rows`` may be derived from the table itself.

        Callable values in ``notes`` are evaluated after the rows are written.
        """
        self._add(rows, [], partition_by, notes)

    def append(self, rows: DataFrame) -> None:
        """Append the rows as a new segment."""
        self._add(rows, self.segments(), (), self.notes())

    def _add(
        self,
        rows: DataFrame,
        segments: list[str],
        partition_by: Sequence[str],
        notes: dict[str, Any],
    ) -> None:
        folder = self.new_folder()
        _write(rows, folder, partition_by)
        notes = {
            name: value() if callable(value) else value for name, value in notes.items()
        }
        self._switch(
            segments=[*segments, self._name(folder)],
            notes=notes,
            schema=rows.schema.toNullable().jsonValue(),
        )


class UpsertTable:
    """A merge-on-read table that holds the row with the highest version for each key.

    An upsert only appends its own rows, and reads deduplicate by key. Write cost is therefore proportional to
    the size of the change, and upserts are idempotent and order-independent. Segments are compacted into one
    whenever there are more than ``max_segments``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        version: Sequence[str],
        max_segments: int = 16,
    ) -> None:
        self._table = StoredTable(spark, root)
        self._key = key
        self._version = version
        self._max_segments = max_segments

    def exists(self) -> bool:
        return self._table.exists()

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys, and update existing keys where the incoming row has a higher version."""
        self._table.append(self._winners(rows))
        if len(self._table.segments()) > self._max_segments:
            self._table.replace(self.read())

    def retain(self, condition: Column) -> None:
        """Delete the keys whose latest row does not match the condition."""
        if self.exists():
            self._table.replace(self.read().filter(condition))

    def keys(self, condition: Column) -> DataFrame:
        """Return the keys of all stored rows that match the condition, possibly with duplicates.

        This is a plain scan, so Spark can estimate its size.
        """
        return self._table.read().filter(condition).select(self._key)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in ``keys_df``."""
        segments = self._table.read_segments()
        rows = union_all(segments)
        if keys_df is not None:
            rows = rows.join(keys_df, self._key, "left_semi")
        # Each segment is deduplicated on write, so duplicate keys can only occur across segments.
        return self._winners(rows) if len(segments) > 1 else rows

    def _winners(self, rows: DataFrame) -> DataFrame:
        return first_per_group(
            rows, [self._key], [desc(name) for name in self._version]
        )
