"""Execution helpers for truncating lineage, running concurrent jobs and safely collecting summaries."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.errors import TooManyRowsError
from kerbline.functions.text import split_codegen_sql, quoted

Key = TypeVar("Key")
Value = TypeVar("Value")
Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)

# Summaries have one row per year, column, region or retrieval, so exceeding this limit indicates an upstream problem.
MAX_SUMMARY_ROWS = 200_000
_MAX_CONCURRENT_JOBS = 12


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    Unlike a cache, the result survives executor loss and gives the planner accurate size statistics. The files
    are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = storage.new_temp_path(spark, "intermediate")
    rows.write.parquet(path)
    storage.remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and return it with its row count."""
    materialised = materialise(rows)
    return materialised, materialised.count()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialise, df) for df in dfs)
    )


def with_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Add a salt column that is unique even for duplicate rows. Partitions are sorted so retries are deterministic."""
    sorted_df = rows.sortWithinPartitions(xxhash64(*map(quoted, rows.columns)))
    return sorted_df.withColumn(salt_col, monotonically_increasing_id())


def _row_hash_sql(rows: DataFrame) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in rows.columns
    )
    return f"xxhash64({hash_args})"


def _digest_aggregates(row_hash: str) -> list[Column]:
    return [
        expr("count(*) AS row_count"),
        expr(f"sum(CAST({row_hash} AS DECIMAL(20))) AS total"),
    ]


def observe_digest(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Observation]:
    """Return the transformed DataFrame and an observation that records the input's content digest on write.

    ``transform`` must preserve every row and pass integer columns through. It is applied before the observation,
    which would otherwise split it from the scan's codegen stage and slow it down.
    """
    observation = Observation()
    hashed = rows.selectExpr(
        "*", f"{split_codegen_sql(_row_hash_sql(rows))} AS _row_hash"
    )
    return (
        transform(hashed)
        .observe(observation, *_digest_aggregates("_row_hash"))
        .drop("_row_hash"),
        observation,
    )


def compute_content_digest(rows: DataFrame | Observation) -> str:
    """Return a checksum of the data that is independent of row order and partitioning.

    Triggers a scan unless given an observation from ``observe_digest``.
    """
    metrics = (
        rows.get
        if isinstance(rows, Observation)
        else rows.agg(*_digest_aggregates(_row_hash_sql(rows))).first()
    )
    return f"{metrics['row_count']}:{metrics['total']}"


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Key, Value], Result],
    items: Mapping[Key, Value],
) -> dict[Key, Result]:
    """Run ``action(key, value)`` for each item concurrently, so small Spark jobs do not queue behind large ones."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key, value)
            for key, value in items.items()
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda _, action: action(), dict(enumerate(actions))
        ).values()
    )


def collect_summary(
    summary: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[dict[str, Any]]:
    """Collect a summary to the driver as dicts. Raises rather than truncating if it exceeds ``max_rows``."""
    rows = summary.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(
            f"expected at most {max_rows} rows of {', '.join(summary.columns)}"
        )
    return [row.asDict(recursive=True) for row in rows]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata whose exact size is known to the planner."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pickle_by_value(func: Function) -> Function:
    """Register the function's module for pickling by value, so executors do not need this package installed."""
    unwrapped = func.func if isinstance(func, partial) else func
    cloudpickle.register_pickle_by_value(sys.modules[unwrapped.__module__])
    return func
