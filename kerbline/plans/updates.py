"""Jobs that apply updates: batch or streaming revisions, and new full releases.

The ``stream_`` jobs backfill a streaming job from a stored table. To consume a live feed, use the job classes in
``kerbline.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.config import DEFAULTS, Settings
from kerbline.operators.execution import map_concurrently
from kerbline.operators.reshaping import union_with_label
from kerbline.plans import inputs
from kerbline.quality import acceptance
from kerbline.schemas import CASUALTY_TOTAL, CRASH_REF, FSI
from kerbline.sources.tables import read_source, resolve_source_path
from kerbline.streaming.feeds import StreamJob, backfill
from kerbline.streaming.loads import FactLoad, FileManifest
from kerbline.streaming.revisions import AreaYearBurden, CrashUpsert, QualityMonitor
from kerbline.warehouse import revisions
from kerbline.warehouse.dimensions import dim_location, dim_year
from kerbline.warehouse.facts import with_measures
from kerbline.warehouse.history import CrashHistory

_RELEASE = "crash_locations"
_NEXT_RELEASE = "next_release"


def _read_release(
    spark: SparkSession, data_dir: str, name: str = _RELEASE
) -> DataFrame:
    return read_source(spark, data_dir, name)


def _read_release_notices(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, "release_notices").filter(
        col("release_name") == name
    )


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "crash_revisions")


def _backfill(data_dir: str, source: str, job: StreamJob) -> DataFrame:
    return backfill(
        resolve_source_path(job.spark, data_dir, source),
        read_source(job.spark, data_dir, source),
        job,
    )


def _select_summary_columns(cleaned_df: DataFrame, *revision_columns: str) -> DataFrame:
    output_columns = (
        CRASH_REF,
        *revision_columns,
        "crash_year",
        "lga",
        "crash_severity",
        CASUALTY_TOTAL,
        FSI,
    )
    return with_measures(cleaned_df, DEFAULTS.weights).select(*output_columns)


def revision_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge revisions into the crash table, writing the release first if it is new."""
    table = revisions.CrashTable(
        spark, inputs.resolve_output_folder(spark, output, "crashes")
    )
    table.store_release(_read_release(spark, data_dir), _RELEASE)
    table.merge(_read_revisions(spark, data_dir))
    return _select_summary_columns(table.read(), "revision_id")


def release_rollover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the stored release with the next one, keeping only the revisions made after its cutoff."""
    table = revisions.CrashTable(
        spark, inputs.resolve_output_folder(spark, output, "crashes")
    )
    if not table.release.exists():
        table.store_release(_read_release(spark, data_dir), _RELEASE)
    table.merge(_read_revisions(spark, data_dir))
    cutoff = acceptance.cut_off(_read_release_notices(spark, data_dir, _NEXT_RELEASE))
    table.store_release(
        _read_release(spark, data_dir, _NEXT_RELEASE), _NEXT_RELEASE, cutoff
    )
    return _select_summary_columns(table.read(), "revision_id")


def release_acceptance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish each release's crash fact table only if its row count and year range match the release notice."""
    output_dir = inputs.resolve_output_folder(spark, output, "releases")

    def validate_and_publish(name: str, raw_df: DataFrame) -> DataFrame:
        return acceptance.accept_release(
            raw_df,
            _read_release_notices(spark, data_dir, name),
            f"{output_dir}/{name}",
            settings,
        )

    releases = {
        name: _read_release(spark, data_dir, name) for name in (_RELEASE, _NEXT_RELEASE)
    }
    return union_with_label(
        map_concurrently(spark, validate_and_publish, releases), "release_name"
    )


def release_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a rollover, list the crashes that differ between the next release and the revised current release."""
    current_df = _read_release(spark, data_dir)
    next_df = _read_release(spark, data_dir, _NEXT_RELEASE)
    cutoff = acceptance.cut_off(_read_release_notices(spark, data_dir, _NEXT_RELEASE))
    return acceptance.find_unexplained_changes(
        current_df, _read_revisions(spark, data_dir), next_df, cutoff
    )


def crash_history_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every crash version with its validity interval (SCD Type 2) so past figures can be reproduced."""
    history = CrashHistory(
        spark, inputs.resolve_output_folder(spark, output, "history")
    )
    history.rebuild(_read_release(spark, data_dir), _read_revisions(spark, data_dir))
    return _select_summary_columns(
        history.read(), "revision_id", "valid_from", "valid_to", "ended_by"
    ).drop(CASUALTY_TOTAL)


def revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's published yearly burden before and after applying revisions."""
    return revisions.compute_restatement(
        _read_release(spark, data_dir), _read_revisions(spark, data_dir)
    )


def revision_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find revisions with no matching row in the current year or location dimension."""
    crashes_df = inputs.load_full_crashes(spark, data_dir)
    dim_year_df = dim_year(crashes_df, settings.last_complete_year)
    return revisions.orphans(
        _read_revisions(spark, data_dir), dim_year_df, dim_location(crashes_df)
    )


def dim_location_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the release's location dimension, then add new locations from revisions, preserving existing keys."""
    dimension = revisions.LocationDimension(
        spark, inputs.resolve_output_folder(spark, output, "locations")
    )
    dimension.add(inputs.load_full_crashes(spark, data_dir))
    return dimension.add_revisions(_read_revisions(spark, data_dir))


def stream_crash_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed revisions into a table holding the latest state of each revised crash."""
    job = CrashUpsert(spark, inputs.resolve_output_folder(spark, output, "crashes"))
    latest_df = _backfill(data_dir, "crash_revisions", job)
    return _select_summary_columns(latest_df, "revision_id", "revised_at", "withdrawn")


def stream_area_year_burden(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise each area's yearly burden from the release and update it incrementally from streamed revisions."""
    job = AreaYearBurden(spark, inputs.resolve_output_folder(spark, output, "burden"))
    return _backfill(
        data_dir, "crash_revisions", job.start_from(_read_release(spark, data_dir))
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Count row-level check failures per day in the revision stream."""
    job = QualityMonitor(
        spark, inputs.resolve_output_folder(spark, output, "monitor"), settings
    )
    return _backfill(data_dir, "crash_revisions", job)


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stream crashes into the year-partitioned fact table and return its control totals."""
    population_df = read_source(spark, data_dir, "lga_population", settings)
    job = FactLoad(
        spark,
        inputs.resolve_output_folder(spark, output, "fact"),
        population_df,
        settings,
    )
    return _backfill(data_dir, "crash_locations", job)


def stream_file_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute checksums for streamed raw files and flag duplicate deliveries."""
    job = FileManifest(spark, inputs.resolve_output_folder(spark, output, "manifest"))
    return _backfill(data_dir, "source_files", job)
