"""Structured Streaming jobs over the crash revision feed.

Revisions can arrive out of order, months late and more than once. These jobs therefore use no watermark, and
their results depend only on the set of revisions received, not on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.config import DEFAULTS, Settings
from kerbline.errors import ChangedSourceError
from kerbline.functions.numbers import sum_aggregates
from kerbline.functions.rules import monitored_rule_violations
from kerbline.functions.text import strip_to_null
from kerbline.functions.times import to_utc_date
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import compute_content_digest
from kerbline.schemas import CRASH_REF, FSI, REVISION_SCHEMA
from kerbline.sources.stored import StoredTable, UpsertTable
from kerbline.streaming.feeds import StreamJob
from kerbline.warehouse.revisions import (
    VERSION_COLUMNS,
    CrashTable,
    select_contributions,
    get_latest_revisions,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class CrashUpsert(StreamJob):
    """Upserts each micro-batch into the ``CrashTable`` at ``root``. Merges are idempotent, so replays are safe."""

    schema = REVISION_SCHEMA

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = CrashTable(spark, self.root)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.table.merge(batch_df)
        )

    def result(self) -> DataFrame:
        """Return the latest revision of each revised crash, including withdrawals."""
        return self.table.revised.read()


class AreaYearBurden(StreamJob):
    """Incrementally maintains crash and FSI totals per area and year, retracting superseded contributions.

    Two narrow tables store each crash's contribution: ``released`` as of the release, and ``revised`` for
    crashes revised since. Each micro-batch looks up only its own crashes and applies deltas to the totals. The
    release is partitioned by hash bucket of the crash reference, so a batch reads only the buckets it needs.
    """

    schema = REVISION_SCHEMA

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.released = StoredTable(spark, f"{self.root}/released")
        self.revised = UpsertTable(
            spark, f"{self.root}/revised", CRASH_REF, VERSION_COLUMNS
        )
        self.totals = StoredTable(spark, f"{self.root}/totals")

    def start_from(
        self, raw_release: DataFrame, num_buckets: int = 32
    ) -> AreaYearBurden:
        """Initialise the totals from the release if they do not exist. Increase ``num_buckets`` for larger releases.

        Raises:
            ChangedSourceError: if the totals were initialised from a different release.
        """
        contributions = select_contributions(clean_values(raw_release)).withColumn(
            "crashes", lit(1)
        )
        source_digest = compute_content_digest(contributions)
        if not self.totals.exists():
            # Pre-aggregate so that a heavily duplicated crash reference is not a hot key in later batches.
            bucketed = (
                _sum_contributions(contributions, CRASH_REF)
                .withColumn("bucket", _hash_bucket(num_buckets))
                .hint("rebalance", "bucket")
            )
            sorted_df = bucketed.sortWithinPartitions("bucket", CRASH_REF)
            self.released.replace(
                sorted_df, ["bucket"], buckets=num_buckets, source=source_digest
            )
            self.totals.replace(_sum_contributions(self.released.read()))
        elif self.released.notes().get("source") != source_digest:
            raise ChangedSourceError(
                f"the totals in {self.root} belong to another release; use a new folder"
            )
        return self

    def released_shares(self, crash_refs: DataFrame) -> DataFrame:
        """Return the contributions of the given crash references as of the release."""
        bucket_ids = crash_refs.agg(
            collect_set(_hash_bucket(self.released.notes()["buckets"]))
        ).first()[0]
        pruned_df = (
            self.released.read().filter(col("bucket").isin(bucket_ids)).drop("bucket")
        )
        return pruned_df.join(crash_refs, CRASH_REF, "left_semi")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. The totals are written first, with the batch id, so replays are idempotent."""
        active_flag = (~col("withdrawn")).cast("int")
        incoming = (
            select_contributions(
                get_latest_revisions(batch_df), *VERSION_COLUMNS, "withdrawn"
            )
            .withColumns({"crashes": active_flag, "fsi": col("fsi") * active_flag})
            .drop("withdrawn")
            .persist()
        )
        try:
            # count() materialises the cache, so the joins below are planned with the batch's actual size.
            if incoming.count() and self.totals.notes().get("batch_id") != batch_id:
                totals_with_deltas = self.totals.read().unionByName(
                    self._changes(incoming)
                )
                self.totals.replace(
                    _sum_contributions(totals_with_deltas), batch_id=batch_id
                )
            self.revised.upsert(incoming)
        finally:
            incoming.unpersist()

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return deltas for crashes with a newer revision: add the new contribution and retract the previous one."""
        crash_refs = incoming.select(CRASH_REF)
        existing = self.released_shares(crash_refs)
        if self.revised.exists():
            existing = existing.unionByName(
                self.revised.read(crash_refs), allowMissingColumns=True
            )
        combined = existing.unionByName(
            incoming.withColumn("is_new", lit(True)), allowMissingColumns=True
        )

        # Released rows have null version fields, so they sort before any revision.
        version = struct(*VERSION_COLUMNS)
        crash_window = Window.partitionBy(CRASH_REF)
        existing_version = F.max(when(isnull("is_new"), version)).over(crash_window)
        is_superseded = ~F.max(version).over(crash_window).eqNullSafe(existing_version)
        sign = when(
            is_superseded, when(col("is_new"), 1).when(version == existing_version, -1)
        )
        deltas = combined.select(
            "year_key",
            "lga",
            *((sign * col(name)).alias(name) for name in ("crashes", "fsi")),
        )
        return deltas.dropna(subset="crashes")

    def result(self) -> DataFrame:
        """Return the current crash count and FSI for each area-year with at least one crash."""
        return self.totals.read().withColumnsRenamed(
            {"crashes": "crash_count", "fsi": FSI}
        )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(CRASH_REF), lit(num_buckets))


def _sum_contributions(contributions: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        contributions.groupBy(*extra_keys, "year_key", "lga")
        .agg(*sum_aggregates("crashes", "fsi"))
        .filter(col("crashes") > 0)
    )


class QualityMonitor(StreamJob):
    """Counts revisions and data quality violations per day. Each micro-batch upserts only the days it changes.

    A revision can be redelivered at any time, so the deduplication state retains every id, off-heap in RocksDB.
    """

    schema = REVISION_SCHEMA

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        # The daily revision count increases monotonically, so it serves as the version column.
        self.days = UpsertTable(
            spark, f"{self.root}/days", "revision_day", ["revisions"]
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with RocksDB. It copies the session config at startup, so the provider is then restored."""
        conf = stream_df.sparkSession.conf
        original_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(stream_df, interval)
        finally:
            conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_withdrawn = col("withdrawn").eqNullSafe(True)
        violations = {
            "no_reference": strip_to_null(CRASH_REF).isNull(),
            **monitored_rule_violations(self.settings.bounds),
        }
        flags = {
            "withdrawals": is_withdrawn,
            **{
                name: ~is_withdrawn & violation
                for name, violation in violations.items()
            },
        }
        daily_counts = (
            stream_df.withColumns({"revision_day": to_utc_date("revised_at"), **flags})
            .select("revision_id", "revision_day", *flags)
            .dropDuplicates(["revision_id"])
            .groupBy("revision_day")
            .agg(
                count("*").alias("revisions"),
                *(count_if(name).alias(name) for name in flags),
            )
        )
        return daily_counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.days.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        """Return one row of counts per UTC day."""
        return self.days.read()
