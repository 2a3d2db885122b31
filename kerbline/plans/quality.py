"""Data quality jobs: profiling, validation and reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import burden
from kerbline.config import DEFAULTS, Settings
from kerbline.operators import profiling
from kerbline.operators.checks import Check
from kerbline.operators.execution import map_concurrently, materialise, run_concurrently
from kerbline.operators.reshaping import union_with_label
from kerbline.plans import inputs
from kerbline.quality import faults, profile, reconciliation
from kerbline.quality.validation import validation_measures, validate_warehouse
from kerbline.schemas import RELEASE_SCHEMAS
from kerbline.sources.tables import read_source
from kerbline.warehouse.build import aggregate_by_year_and_location, derive_warehouse
from kerbline.warehouse.dimensions import dim_location
from kerbline.warehouse.facts import fact_crash, star_join

# The restraint aggregate covers only a subset of casualties, so it cannot be reconciled with the crash records.
_COMPARABLE_TALLIES = (
    "crash_factors",
    "vehicle_types",
    "driver_demographics",
    "road_casualties",
)


def _read_raw_release(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return map_concurrently(
        spark,
        lambda name, _: read_source(spark, data_dir, name, declared=False),
        RELEASE_SCHEMAS,
    )


def source_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the profile report for the six raw sources and return one summary row per source."""
    output_dir = inputs.resolve_output_folder(spark, output, "reports")
    return profile.by_source(
        profile.write_profile(
            spark, _read_raw_release(spark, data_dir), data_dir, output_dir
        )
    )


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column, and the blank strings that cleaning will convert to null."""
    sources = _read_raw_release(spark, data_dir)
    return union_with_label(
        {name: profiling.null_counts(raw_df) for name, raw_df in sources.items()},
        "logical_name",
    )


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the main categorical columns to catch new or misspelled ones before loading."""
    values_by_source = {
        name: profiling.distinct_values(read_source(spark, data_dir, name), columns)
        for name, columns in profile.CATEGORY_COLUMNS.items()
    }
    return union_with_label(values_by_source, "logical_name")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, for releases too large for exact distinct counts."""
    sources = _read_raw_release(spark, data_dir)
    return union_with_label(
        {
            name: profiling.approx_cardinality(raw_df)
            for name, raw_df in sources.items()
        },
        "logical_name",
    )


def warehouse_validate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    extra_checks: Iterable[Check] = (),
    expected_rows: int | None = None,
) -> DataFrame:
    """Build and validate the warehouse and write the report. ``overall_passed`` holds the overall result."""
    raw_df = read_source(spark, data_dir, "crash_locations")
    year_location_df, sources, source_row_count = run_concurrently(
        spark,
        lambda: aggregate_by_year_and_location(raw_df, *validation_measures(settings)),
        lambda: inputs.load_warehouse_sources(spark, data_dir, settings),
        lambda: raw_df.count() if expected_rows is None else expected_rows,
    )
    warehouse = derive_warehouse(sources, settings, year_location_df)
    output_dir = inputs.resolve_output_folder(spark, output, "reports")
    return validate_warehouse(
        warehouse,
        source_row_count,
        output_dir,
        settings,
        extra_checks,
        year_location_df,
    ).outcomes()


def grain_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the repeated keys that would stop a build, telling copies from conflicts."""
    population_df = inputs.population(spark, data_dir, settings)
    return faults.find_grain_violations(
        read_source(spark, data_dir, "crash_locations"), population_df
    )


def crash_rule_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the crashes that fail a row-level check, so they can be reported to the publisher."""
    return faults.find_rule_violations(inputs.crashes(spark, data_dir), settings)


def population_match_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List join mismatches between crash areas and population rows, with the number of crashes affected."""
    population_df = inputs.population(spark, data_dir, settings)
    return faults.find_population_match_gaps(
        inputs.crashes(spark, data_dir), population_df, settings
    )


def area_boundary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suburbs recorded under multiple areas, which suggests a boundary or name change."""
    return faults.find_boundary_conflicts(inputs.crashes(spark, data_dir))


def reconcile_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile counts across the source, the fact table and the area view built from its star join."""
    crashes_df = inputs.load_full_crashes(spark, data_dir, settings)
    fact_df = fact_crash(crashes_df)
    area_view_df = burden.aggregate_by_area_year(
        star_join(fact_df, materialise(dim_location(crashes_df))), settings
    )
    return reconciliation.reconcile_layers(
        read_source(spark, data_dir, "crash_locations"), fact_df, area_view_df, settings
    )


def reconcile_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the crash records with the publisher's totals by year and police region."""
    aggregates = {
        name: inputs.load_tally(spark, data_dir, name) for name in _COMPARABLE_TALLIES
    }
    return reconciliation.reconcile_tallies(inputs.crashes(spark, data_dir), aggregates)


def year_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the coverage metrics that support classifying each year as complete or preliminary."""
    return reconciliation.compute_year_coverage(
        inputs.crashes(spark, data_dir), settings
    )
