"""Crash version history (SCD Type 2), for reproducing figures as of any point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lead,
    row_number,
    struct,
    when,
)

from kerbline.functions.times import to_utc_date
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_skipping_null_keys
from kerbline.operators.ranking import first_per_group
from kerbline.schemas import CRASH_REF, CRASH_SCHEMA
from kerbline.sources.stored import StoredTable
from kerbline.warehouse.revisions import clean_revisions


class CrashHistory:
    """A persisted table holding the output of ``build_crash_versions``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = StoredTable(spark, root)

    def rebuild(self, raw_release: DataFrame, raw_revisions: DataFrame) -> None:
        self._table.replace(build_crash_versions(raw_release, raw_revisions))

    def read(self) -> DataFrame:
        return self._table.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the crash table as of ``timestamp``, which should be timezone-aware."""
        has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
        not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
        return (
            self.read()
            .filter(has_started & not_expired)
            .select(*CRASH_SCHEMA.names, "revision_id")
        )


def build_crash_versions(raw_release: DataFrame, raw_revisions: DataFrame) -> DataFrame:
    """Build one version per released row and correction, each valid until the next revision of its crash.

    Ties on ``revised_at`` are broken by the highest revision id. The next revision is found within each day
    and then across days, to avoid sorting a heavily revised crash in a single task.
    """
    keyed_revisions = clean_revisions(raw_revisions).dropna(subset=CRASH_REF)
    revisions = materialise(
        first_per_group(
            keyed_revisions, [CRASH_REF, "revised_at"], [desc("revision_id")]
        )
    )
    revision_type = when(col("withdrawn"), "withdrawal").otherwise("correction")
    version_end = struct(
        col("revised_at").alias("valid_to"), revision_type.alias("ended_by")
    )
    revisions = revisions.withColumns(
        {"day": to_utc_date("revised_at"), "ending": version_end}
    )

    cross_day_window = Window.partitionBy(CRASH_REF).orderBy("day")
    revision_days = materialise(
        revisions.groupBy(CRASH_REF, "day")
        .agg(F.min("ending").alias("end"))
        .withColumn("next_day", lead("end").over(cross_day_window))
        .withColumn("is_first", row_number().over(cross_day_window) == 1)
    )
    intraday_window = Window.partitionBy(CRASH_REF, "day").orderBy("revised_at")
    corrected = (
        revisions.join(
            revision_days.select(CRASH_REF, "day", "next_day"), [CRASH_REF, "day"]
        )
        .withColumn("end", coalesce(lead("ending").over(intraday_window), "next_day"))
        .filter(~col("withdrawn"))
    )
    released = join_skipping_null_keys(
        clean_values(raw_release),
        revision_days.filter("is_first").select(CRASH_REF, "end"),
        CRASH_REF,
    )
    versions = released.unionByName(corrected, allowMissingColumns=True)
    return versions.select(
        *CRASH_SCHEMA.names,
        "revision_id",
        col("revised_at").alias("valid_from"),
        "end.*",
    )
