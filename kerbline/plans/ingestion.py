"""Ingestion jobs that land raw downloads, stage them and compare releases."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kerbline.config import DEFAULTS, Settings
from kerbline.errors import RejectedDataError
from kerbline.ingest import catalogue, delivered, population, releases
from kerbline.ingest.provenance import build_provenance
from kerbline.ingest.snapshots import (
    Snapshot,
    SnapshotStore,
    ingest_snapshots,
    snapshot_name,
)
from kerbline.operators.execution import map_concurrently
from kerbline.operators.reshaping import union_all, union_with_label
from kerbline.plans import inputs
from kerbline.plans.outcomes import no_rows_if_rejected
from kerbline.quality import profile
from kerbline.schemas import POPULATION_SCHEMA
from kerbline.sources.tables import read_source

_POPULATION_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in POPULATION_SCHEMA
)
_LOAD_SETTINGS = replace(
    DEFAULTS, header_map={"involving_visiting_driver": "involving_non_local_driver"}
)


def retrieval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogue retrieval can be ingested, with the failure reason if it cannot."""
    return catalogue.audit_retrievals(
        catalogue.parse_catalogue_resources(*inputs.downloads(spark, data_dir))
    )


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each retrieval's catalogue entry for every expected resource, to help diagnose failed retrievals."""
    return catalogue.parse_catalogue_resources(*inputs.downloads(spark, data_dir)).drop(
        "retrieved_at"
    )


@no_rows_if_rejected(
    "retrieval_id string, logical_name string, file_id long, resource_id string, source_name string, "
    "format string, url string, source_last_modified string, local_file string, bytes long, sha256 string"
)
def snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retrieval_id: str | None = None,
) -> DataFrame:
    """Ingest all successful retrievals, or only ``retrieval_id``, as immutable snapshots and return the manifests."""
    raw_root = inputs.resolve_output_folder(spark, output, "raw")
    snapshots = ingest_snapshots(
        *inputs.downloads(spark, data_dir), raw_root, retrieval_id
    )
    return union_all(snapshot.manifest() for snapshot in snapshots)


@no_rows_if_rejected(
    "retrieval_id string, logical_name string, file_count long, record_count long, year_min long, "
    "year_max long, records_without_year long"
)
def latest_snapshot_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest any new snapshots, then return file counts, record counts and year ranges for the latest one."""
    raw_root = inputs.resolve_output_folder(spark, output, "raw")
    ingest_snapshots(*inputs.downloads(spark, data_dir), raw_root)
    return SnapshotStore(spark, raw_root).latest().summary()


@no_rows_if_rejected(
    "logical_name string, status string, file_count long, total_bytes long"
)
def snapshot_verify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify the latest snapshot against its manifest to detect missing or corrupted files."""
    raw_root = inputs.resolve_output_folder(spark, output, "raw")
    ingest_snapshots(*inputs.downloads(spark, data_dir), raw_root, latest_only=True)
    by_status = (
        SnapshotStore(spark, raw_root)
        .latest()
        .verify()
        .groupBy("logical_name", "status")
    )
    return by_status.agg(
        count("*").alias("file_count"), F.sum("bytes").alias("total_bytes")
    )


@no_rows_if_rejected(f"retrieval_id string, {_POPULATION_COLUMNS}", fixed=False)
def population_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a population file and manifest for each valid API response and return the ingested rows."""
    store = SnapshotStore(spark, inputs.resolve_output_folder(spark, output, "raw"))
    responses_df = read_source(spark, data_dir, "population_responses")
    ingested_ids = population.ingest_population(responses_df, store.root, settings)
    return union_with_label(
        {
            retrieval_id: population.read_population(spark, store.folder(retrieval_id))
            for retrieval_id in ingested_ids
        },
        "retrieval_id",
    )


def _union_snapshot_reports(
    spark: SparkSession,
    data_dir: str,
    raw_root: str,
    report: Callable[[str, Snapshot], DataFrame],
) -> DataFrame:
    """Ingest all successful retrievals and union the results of ``report(folder_name, snapshot)`` for each."""
    snapshots = ingest_snapshots(*inputs.downloads(spark, data_dir), raw_root)
    snapshots_by_id = {
        snapshot.retrieval.retrieval_id: snapshot for snapshot in snapshots
    }
    reports = map_concurrently(
        spark,
        lambda retrieval_id, snapshot: report(snapshot_name(retrieval_id), snapshot),
        snapshots_by_id,
    )
    return union_with_label(reports, "retrieval_id")


@no_rows_if_rejected(
    "retrieval_id string, logical_name string, column_name string, row_count long, null_count long, year_min long, "
    "year_max long, duplicate_references long, category_count long"
)
def delivered_file_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each snapshot's files before casting or cleaning, to expose schema drift and malformed values."""
    root = inputs.resolve_output_folder(spark, output, "deliveries")

    def profile_snapshot(folder_name: str, snapshot: Snapshot) -> DataFrame:
        sources = delivered.read_as_delivered(snapshot)
        retrieval_id = snapshot.retrieval.retrieval_id
        return profile.by_column(
            profile.write_profile(
                spark, sources, retrieval_id, f"{root}/reports/{folder_name}"
            )
        )

    return _union_snapshot_reports(spark, data_dir, f"{root}/raw", profile_snapshot)


@no_rows_if_rejected(
    "retrieval_id string, logical_name string, column_name string, status string, row_count long, "
    "filled_count long, integer_total long"
)
def delivered_columns_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = _LOAD_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Load each snapshot with all of its source columns, rejecting snapshots missing a required crash column."""
    root = inputs.resolve_output_folder(spark, output, "deliveries")

    def load_snapshot(folder_name: str, snapshot: Snapshot) -> DataFrame:
        return delivered.load_delivery(
            snapshot, f"{root}/tables/{folder_name}", settings.header_map
        )

    return _union_snapshot_reports(spark, data_dir, f"{root}/raw", load_snapshot)


@no_rows_if_rejected(
    "retrieval_id string, kind string, logical_name string, publisher string, dataset string, url string, "
    "license string, retrieved_at timestamp, record_count long"
)
def source_provenance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Report the publisher, URL, retrieval time and licence of each snapshot's crash and population sources."""
    raw_root = inputs.resolve_output_folder(spark, output, "raw")
    with suppress(RejectedDataError):
        population.ingest_population(
            read_source(spark, data_dir, "population_responses"), raw_root, settings
        )
    return _union_snapshot_reports(
        spark, data_dir, raw_root, lambda _, snapshot: build_provenance(snapshot)
    )


def population_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the population estimates revised between API responses, since revisions affect per-capita rates."""
    return population.find_revised_estimates(
        read_source(spark, data_dir, "population_responses"), settings
    )


def crash_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crash CSV files of all releases into one cleaned, typed table."""
    return releases.stage_crashes(*inputs.releases(spark, data_dir))


def tally_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals from each retrieval's tally (pre-aggregated) CSV files."""
    return releases.compute_tally_totals(*inputs.releases(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, dropped, renamed or reordered columns in each release's CSV headers."""
    return releases.detect_header_drift(*inputs.releases(spark, data_dir))


def source_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source changes between retrievals by checksum, so unchanged sources need not be reloaded."""
    return releases.build_change_log(*inputs.releases(spark, data_dir))


def snapshot_crash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes that each release added, removed or changed."""
    return releases.diff_crash_releases(*inputs.releases(spark, data_dir))


def snapshot_quality_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the row-level checks on every release to track source data quality over time."""
    return releases.compute_quality_history(
        *inputs.releases(spark, data_dir), settings.bounds
    )
