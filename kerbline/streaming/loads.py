"""Append-only streaming jobs. The commit log of Spark's file sink guarantees exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, sha2
from pyspark.sql.streaming import DataStreamWriter

from kerbline.analytics.scope import crash_count
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.names import area_match_name
from kerbline.functions.numbers import sum_aggregates
from kerbline.operators.joins import join_lookup
from kerbline.schemas import (
    CRASH_SCHEMA,
    FSI,
    MATCH_NAME,
    SOURCE_SCHEMAS,
    WEIGHTED_BURDEN,
)
from kerbline.streaming.feeds import StreamJob
from kerbline.warehouse.facts import prepare_crash_records, fact_crash, with_match_name


class FactLoad(StreamJob):
    """Appends incoming crashes to a fact table partitioned by year, flagging whether their area has population data."""

    schema = CRASH_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        wide_population_df: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        self._names = with_match_name(wide_population_df).select(MATCH_NAME).distinct()
        self._path = f"{self.root}/fact_crash"

    def _fact(self, raw_df: DataFrame) -> DataFrame:
        crashes_df = prepare_crash_records(raw_df, self.settings.weights)
        keyed_df = crashes_df.withColumn("own_name", area_match_name("lga"))
        joined_df = keyed_df.join(
            self._names, col("own_name") == col(MATCH_NAME), "left"
        )
        return fact_crash(
            joined_df.withColumn("population_matched", isnotnull(MATCH_NAME)),
            "population_matched",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._fact(stream_df)
            .writeStream.format("parquet")
            .partitionBy("year_key")
            .option("path", self._path)
        )

    def fact(self) -> DataFrame:
        """Read the stored fact table."""
        return self.spark.read.schema(self._fact(self.no_rows()).schema).parquet(
            self._path
        )

    def result(self) -> DataFrame:
        """Return control totals for the stored fact table."""
        return (
            self.fact()
            .groupBy("year_key", "population_matched")
            .agg(crash_count(), *sum_aggregates(FSI, WEIGHTED_BURDEN))
        )


class FileManifest(StreamJob):
    """Checksums raw files as they arrive."""

    schema = SOURCE_SCHEMAS["source_files"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._path = f"{self.root}/manifest"

    @staticmethod
    def _checksums(files_df: DataFrame) -> DataFrame:
        size = octet_length("content").cast("long")
        return files_df.select(
            "file_id", "url", size.alias("bytes"), sha2("content", 256).alias("sha256")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._checksums(stream_df)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        """Return the manifest with duplicate files flagged.

        Files may arrive out of order, so the first occurrence is resolved at read time and stored rows never change.
        """
        manifest_df = self.spark.read.schema(
            self._checksums(self.no_rows()).schema
        ).parquet(self._path)
        dedup_keys = ["url", "sha256"]
        first_ids_df = manifest_df.groupBy(*dedup_keys).agg(
            F.min("file_id").alias("first_file_id")
        )
        is_repeat = (col("file_id") != col("first_file_id")).alias("is_repeat")
        return join_lookup(manifest_df, first_ids_df, dedup_keys).select(
            *manifest_df.columns, "first_file_id", is_repeat
        )
