"""Shared helpers for loading job inputs and resolving output folders."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline import storage
from kerbline.analytics import burden
from kerbline.config import DEFAULTS, Settings
from kerbline.ingest.catalogue import Retrieval, SourceConfig, get_successful_retrievals
from kerbline.operators.cleaning import clean_values
from kerbline.schemas import AREA, CONTEXT_COLUMNS, CRASH_REF, CRASH_SCHEMA
from kerbline.sources.tables import (
    read_available_sources,
    read_source,
    resolve_source_path,
)
from kerbline.warehouse.build import ALL_SOURCES, Warehouse, derive_warehouse
from kerbline.warehouse.facts import prepare_crash_records, build_population_fact

_ANALYSIS_COLUMNS = (
    *(
        field.name
        for field in CRASH_SCHEMA
        if field.dataType.simpleString() != "string"
    ),
    CRASH_REF,
    "crash_month",
    "crash_street",
    "crash_street_intersecting",
    "loc_suburb",
    AREA,
    "loc_post_code",
    "loc_police_region",
    "loc_transport_region",
    "loc_abs_remoteness",
    *CONTEXT_COLUMNS,
)


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a new temporary path under the shared checkpoint folder."""
    return output or storage.new_temp_path(spark, label)


def load_full_crashes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load crash records with all columns."""
    return prepare_crash_records(
        read_source(spark, data_dir, "crash_locations"), settings.weights
    )


def crashes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load crash records with only the columns used by analytics, to reduce query planning time."""
    return prepare_crash_records(
        read_source(spark, data_dir, "crash_locations").selectExpr(*_ANALYSIS_COLUMNS),
        settings.weights,
    )


def population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the population fact table."""
    return build_population_fact(
        read_source(spark, data_dir, "lga_population", settings)
    )


def load_tally(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and clean a tally (pre-aggregated) table."""
    return clean_values(read_source(spark, data_dir, name))


def load_area_totals(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return crash totals per area and year, without population data."""
    return burden.aggregate_by_area_year(crashes(spark, data_dir, settings), settings)


def area_years(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return crash metrics per area and year, joined with population data."""
    return burden.compute_area_year_metrics(
        crashes(spark, data_dir, settings),
        population(spark, data_dir, settings),
        settings,
    )


def load_warehouse_sources(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    """Load the raw warehouse sources available in ``data_dir``."""
    return read_available_sources(spark, data_dir, ALL_SOURCES, settings)


def warehouse(spark: SparkSession, data_dir: str, settings: Settings) -> Warehouse:
    """Build the warehouse from the sources in ``data_dir`` without writing it to storage."""
    return derive_warehouse(load_warehouse_sources(spark, data_dir, settings), settings)


def load_source_config(spark: SparkSession, data_dir: str) -> SourceConfig:
    """Load the configuration listing the resources required in each retrieval."""
    return SourceConfig.from_table(read_source(spark, data_dir, "expected_resources"))


def downloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SourceConfig, DataFrame]:
    """Return the catalogue responses, the source configuration and the downloaded files."""
    responses_df, files_df = (
        read_source(spark, data_dir, name)
        for name in ("catalog_responses", "source_files")
    )
    return responses_df, load_source_config(spark, data_dir), files_df


def releases(spark: SparkSession, data_dir: str) -> tuple[list[Retrieval], DataFrame]:
    """Return the successful retrievals and the downloaded files."""
    responses_df, config, files_df = downloads(spark, data_dir)
    return get_successful_retrievals(responses_df, config, files_df), files_df


def retrieval_from_folder(spark: SparkSession, data_dir: str) -> Retrieval:
    """Build lineage metadata for sources supplied as tables rather than retrieved from the catalogue.

    Uses ``data_dir`` as the retrieval ID and the crash table's modification time for both timestamps.
    """
    modified_epoch = storage.get_modification_time(
        spark, resolve_source_path(spark, data_dir, "crash_locations")
    )
    modified_utc = datetime.fromtimestamp(modified_epoch, UTC).isoformat(
        timespec="seconds"
    )
    return Retrieval(data_dir, modified_utc, modified_utc)
