"""Run streaming jobs over an input folder of Parquet files, or backfill them from a stored table's history."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.errors import ChangedSourceError
from kerbline.operators.execution import compute_content_digest
from kerbline.sources.stored import VersionedFolder

# Caps the micro-batch size when processing a backlog, which limits the work lost on failure.
DEFAULT_BATCH_BYTES = 64 << 30
_SOURCE_MARKER = "_source"


class StreamJob(ABC):
    """A streaming job that maintains tables under ``root``. It checkpoints there too, so it can be restarted."""

    schema: StructType

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the input schema, used to derive the schemas of the job's tables."""
        return self.spark.createDataFrame([], self.schema)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on any streaming source, triggered every ``interval`` or, by default, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_path: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> None:
        """Process all files in ``input_path`` that earlier runs have not processed, then stop."""
        df = (
            self.spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(input_path)
        )
        self.start(df).awaitTermination()


def backfill(
    table_path: str, history_df: DataFrame, job: StreamJob, num_batches: int = 3
) -> DataFrame:
    """Backfill a job in batches from ``history_df``, which is stored at ``table_path``, and return its result.

    The file stream source cannot split a file across batches, so a folder is streamed in place only if it has at
    least one Parquet file per batch. A resumed job keeps the backfill strategy it started with.
    """
    files = history_df.inputFiles()
    can_stream_in_place = len(files) >= num_batches and all(
        name.endswith(".parquet") for name in files
    )
    has_backlog, has_started = (
        storage.exists(job.spark, f"{job.root}/{name}")
        for name in ("backlog", "checkpoint")
    )
    if not has_backlog and (has_started or can_stream_in_place):
        return backfill_from_folder(table_path, job, num_batches)
    return backfill_from_dataframe(history_df, job, num_batches)


def backfill_from_folder(
    table_path: str, job: StreamJob, num_batches: int = 3
) -> DataFrame:
    """Backfill a job by streaming a folder of Parquet files in place. A rerun processes only new files."""
    job.drain(
        table_path,
        min(
            storage.size(job.spark, table_path) // num_batches + 1, DEFAULT_BATCH_BYTES
        ),
    )
    return job.result()


def backfill_from_dataframe(
    history_df: DataFrame, job: StreamJob, num_batches: int = 3
) -> DataFrame:
    """Backfill a job from data that cannot be streamed in place, such as a single file, and return its result.

    The rows are staged as Parquet files once. The job then runs for each batch of files, resuming from its
    checkpoint as a scheduled run would. A rerun processes only the remaining files.

    Raises:
        ChangedSourceError: if the job was previously backfilled from different data.
    """
    spark, input_path = job.spark, f"{job.root}/inbox"
    backlog = VersionedFolder(spark, f"{job.root}/backlog")
    source_digest = compute_content_digest(history_df)
    if not backlog.exists():
        with backlog.replacing() as folder:
            history_df.write.option(
                "maxRecordsPerFile", math.ceil(history_df.count() / num_batches)
            ).parquet(folder)
            storage.write_text(spark, f"{folder}/{_SOURCE_MARKER}", source_digest)

    folder = backlog.current()
    if storage.read_text(spark, f"{folder}/{_SOURCE_MARKER}") != source_digest:
        raise ChangedSourceError(
            f"the job in {job.root} was backfilled from other rows; use a new folder"
        )
    pending_files = [
        name for name in storage.list_folder(spark, folder) if name.endswith(".parquet")
    ]
    if not pending_files:
        job.drain(input_path)
    for file_batch in batched(
        pending_files, max(math.ceil(len(pending_files) / num_batches), 1)
    ):
        for name in file_batch:
            storage.move(spark, f"{folder}/{name}", f"{input_path}/{name}")
        job.drain(input_path)
    return job.result()
