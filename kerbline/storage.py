"""Utilities for small files and temporary folders on any file system that Spark is configured for."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cache
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from kerbline.errors import MissingInputError


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def encode_path_segment(name: str) -> str:
    """Encode a data value as a single safe path segment. Distinct values never collide."""
    segment = quote(name, safe="")
    # Spark ignores names that start with a dot or an underscore, and '..' would allow path traversal.
    return segment if segment[:1].isalnum() else f"@{segment}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if needed, and return its fully qualified URI with any Hadoop mount point resolved."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or folder, in seconds since the epoch."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime() / 1000


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    file_system, hadoop_path = _resolve(spark, folder)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or folder. A file overwrites any existing file at the target."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        # HDFS requires the OVERWRITE option to rename onto an existing file.
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(source_path, target_path, options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingInputError(f"{path} does not exist")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


@contextmanager
def _atomic_output_stream(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield a Hadoop output stream that replaces the file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        yield stream
    move(spark, temp_path, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with _atomic_output_stream(spark, path) as stream:
        stream.write(content)


class FilePart(NamedTuple):
    """The contents of a file from byte offset ``start`` to the end."""

    path: str
    start: int = 0


def write_concatenated(
    spark: SparkSession, path: str, parts: Iterable[str | FilePart]
) -> None:
    """Concatenate strings and file parts into one file. File parts are streamed through a small buffer."""
    with _atomic_output_stream(spark, path) as stream:
        for part in parts:
            if isinstance(part, str):
                stream.write(part.encode())
                continue
            file_system, source_path = _resolve(spark, part.path)
            with closing(file_system.open(source_path)) as source:
                source.seek(part.start)
                source.transferTo(stream)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_local_temp_dir().name}"
    return f"{root.rstrip('/')}/kerbline/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="kerbline-", ignore_cleanup_errors=True)


def remove_on_exit(spark: SparkSession, temp_path: str) -> None:
    """Mark a folder that this run got from ``new_temp_path`` for deletion when the application exits."""
    file_system, hadoop_path = _resolve(spark, temp_path)
    file_system.deleteOnExit(hadoop_path)
