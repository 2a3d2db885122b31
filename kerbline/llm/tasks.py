"""Shared utilities for operators that run Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from kerbline import storage

Item = TypeVar("Item")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 10_000


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless the session already sets one.

    Importing the code, instead of serialising it with each task, lets workers cache tokenizer tables across tasks.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(storage.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.new_temp_path(spark, 'package')}.zip"
    storage.write_bytes(spark, path, archive.getvalue())
    storage.remove_on_exit(spark, path)
    folder, _, file_name = path.rpartition("/")
    spark.sparkContext.addPyFile(f"{storage.make_folder(spark, folder)}/{file_name}")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row for batch in batches for row in batch.to_pylist())


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int = _BATCH_BYTES
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing when the total size reaches ``limit`` or the count reaches ``_BATCH_ROWS``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
