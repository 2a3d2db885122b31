"""Write and checksum byte-exact files on the executors.

Spark's writers choose their own file names and append line terminators, and its binary reader skips empty files,
so this module uses Arrow file systems inside tasks instead.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.operators.execution import pickle_by_value

_BLOCK_BYTES = 1 << 22
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_raw_files(files_df: DataFrame, root: str, drafts: str) -> DataFrame:
    """Write each row's ``content`` as UTF-8 to its ``path`` under ``root``, when the result is evaluated.

    The result replaces ``content`` with ``bytes``, ``sha256`` and ``kept``, which is true if an identical file
    already existed and the write was skipped. Files are staged in the ``drafts`` folder and then renamed,
    so a failed task leaves no partial file at the target path and is safe to retry.
    """
    schema = _add_checksum_fields(files_df.drop("content").schema).add(
        "kept", "boolean"
    )
    folders = (
        storage.make_folder(files_df.sparkSession, folder) for folder in (root, drafts)
    )
    return files_df.mapInArrow(
        partial(pickle_by_value(_write_batches), *folders), schema
    )


def checksum_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Add ``bytes`` and ``sha256`` for the file at each ``path`` under ``root``; null if the file is missing."""
    checksum_fn = partial(
        pickle_by_value(_checksum_batches),
        storage.make_folder(paths_df.sparkSession, root),
    )
    return paths_df.mapInArrow(checksum_fn, _add_checksum_fields(paths_df.schema))


@contextmanager
def create_file(root: str, name: str) -> Iterator[pa.NativeFile]:
    """Within a task, write to a temporary file and rename it on success. ``root`` comes from ``make_folder``."""
    file_system, base_path = _resolve_filesystem(root)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, f"{base_path}/{name}")


def open_file(root: str, name: str) -> pa.NativeFile:
    """Within a task, open a file for random-access reads. ``root`` comes from ``make_folder``."""
    file_system, base_path = _resolve_filesystem(root)
    return file_system.open_input_file(f"{base_path}/{name}")


def _add_checksum_fields(schema: StructType) -> StructType:
    return StructType(list(schema)).add("bytes", "long").add("sha256", "string")


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")


def _compute_checksum(
    file_system: fs.FileSystem, path: str
) -> tuple[int | None, str | None]:
    info = file_system.get_file_info(path)
    if not info.is_file:
        return None, None
    digest = hashlib.sha256()
    with file_system.open_input_file(path) as file:
        for offset in range(0, info.size, _BLOCK_BYTES):
            digest.update(file.read(min(_BLOCK_BYTES, info.size - offset)))
    return info.size, digest.hexdigest()


def _append_checksums(batch: pa.RecordBatch, checksums: list[tuple]) -> pa.RecordBatch:
    batch = batch.append_column(
        "bytes", pa.array([size for size, _ in checksums], pa.int64())
    )
    return batch.append_column(
        "sha256", pa.array([digest for _, digest in checksums], pa.string())
    )


def _checksum_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    for batch in batches:
        paths = batch["path"].to_pylist()
        yield _append_checksums(
            batch,
            [_compute_checksum(file_system, f"{base_path}/{path}") for path in paths],
        )


def _write_batches(
    root: str, drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    _, drafts = _resolve_filesystem(drafts)
    for batch in batches:
        target_paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
        for folder in {drafts, *map(posixpath.dirname, target_paths)}:
            file_system.create_dir(folder)
        checksums, unchanged_flags = [], []
        for target_path, content in zip(target_paths, batch["content"]):
            data = content.as_buffer()
            checksums.append((data.size, hashlib.sha256(data).hexdigest()))
            unchanged_flags.append(
                _compute_checksum(file_system, target_path) == checksums[-1]
            )
            if not unchanged_flags[-1]:
                temp_path = f"{drafts}/{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(data)
                file_system.move(temp_path, target_path)
        result_batch = _append_checksums(batch.drop_columns("content"), checksums)
        yield result_batch.append_column("kept", pa.array(unchanged_flags, pa.bool_()))
