"""Build a publishable warehouse from a release by quarantining its invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from kerbline.analytics.scope import crash_count
from kerbline.config import DEFAULTS, Settings
from kerbline.functions import rules
from kerbline.functions.numbers import sum_aggregates, total
from kerbline.functions.text import strip_to_null
from kerbline.ingest.catalogue import Retrieval
from kerbline.operators.execution import materialise_all, run_concurrently
from kerbline.operators.joins import join_skipping_null_keys, repeated_keys
from kerbline.quality.validation import (
    QualityReport,
    aggregate_validation_measures,
    validate_warehouse,
)
from kerbline.schemas import AREA, CASUALTY_TOTAL, CRASH_REF, MATCH_NAME
from kerbline.sources.stored import VersionedFolder, materialise_by, write_parquet
from kerbline.warehouse.build import (
    CORE_SOURCES,
    Warehouse,
    require_sources,
    write_warehouse,
)
from kerbline.warehouse.dimensions import bridge_lga_name
from kerbline.warehouse.facts import with_match_name


@dataclass(frozen=True)
class ScreenedBuild:
    """Outputs of a screened build. The warehouse was published only if the quality report passed.

    ``loaded_cells`` holds crash and casualty counts per year and location, read back from the written fact table.
    """

    warehouse: Warehouse
    quarantined_crashes: DataFrame
    quarantined_population: DataFrame
    report: QualityReport
    loaded_cells: DataFrame

    def outcomes(self) -> DataFrame:
        """Return crash and casualty counts per year and outcome ('loaded' or the quarantine reason)."""
        loaded_df = self.loaded_cells.select(
            lit("loaded"), "year_key", CASUALTY_TOTAL, "crash_count"
        )
        quarantined_df = self.quarantined_crashes.select(
            col("reason").alias("outcome"), "crash_year", CASUALTY_TOTAL
        )
        return (
            quarantined_df.withColumn("crash_count", lit(1))
            .union(loaded_df)
            .groupBy("outcome", "crash_year")
            .agg(
                total("crash_count").alias("crash_count"),
                F.sum(CASUALTY_TOTAL).alias("all_casualties"),
            )
        )


def screen_population(wide_population: DataFrame) -> DataFrame:
    """Add a ``reason`` column that flags population rows with a duplicate match name."""
    is_duplicate = count(MATCH_NAME).over(Window.partitionBy(MATCH_NAME)) > 1
    return (
        with_match_name(wide_population)
        .withColumn("reason", when(is_duplicate, "shared_match_name"))
        .drop(MATCH_NAME)
    )


def screen_crashes(
    raw_crashes: DataFrame,
    valid_population: DataFrame,
    settings: Settings = DEFAULTS,
    areas: DataFrame | None = None,
) -> DataFrame:
    """Return the raw rows with a ``reason`` column naming the first validation rule each fails, or null if valid.

    If the rows have already been grouped by area label, pass the result as ``areas`` to avoid an extra scan.
    """
    areas = raw_crashes if areas is None else areas
    keyed_crashes = raw_crashes.withColumns(
        {"_ref": strip_to_null(CRASH_REF), "_area": strip_to_null(AREA)}
    )
    area_match_flags = (
        bridge_lga_name(areas.select(strip_to_null(AREA).alias(AREA)))
        .join(with_match_name(valid_population), MATCH_NAME, "left")
        .select(
            col("tmr_lga_name").alias("_area"),
            isnull("lga_code_2025").alias("_unmatched"),
        )
    )
    duplicate_keys, area_match_flags = materialise_all(
        repeated_keys(keyed_crashes, ["_ref"]), area_match_flags
    )
    flagged_df = join_skipping_null_keys(keyed_crashes, duplicate_keys, "_ref").join(
        area_match_flags, "_area", "left"
    )
    reason = (
        when(isnull("_ref"), "no_reference")
        .when(isnotnull("row_count"), "repeated_reference")
        .when(
            isnull("crash_year") | ~settings.release_years.covers("crash_year"),
            "bad_year",
        )
        .when(rules.stray_coordinates(settings.bounds), "bad_coordinates")
        .when(rules.negative_counts(), "negative_count")
        .when(rules.has_total_mismatch(), "total_mismatch")
        .when(col("_unmatched"), "unmatched_area")
    )
    return flagged_df.select(*raw_crashes.columns, reason.alias("reason"))


def _filter_valid_rows(screened_df: DataFrame) -> DataFrame:
    return screened_df.filter(isnull("reason")).drop("reason")


def build_screened(
    sources: Mapping[str, DataFrame],
    retrieval: Retrieval,
    root: str,
    settings: Settings = DEFAULTS,
) -> ScreenedBuild:
    """Quarantine invalid rows, build the warehouse from the rest, and publish it if all checks pass."""
    require_sources(sources, CORE_SOURCES)
    raw_crashes = sources["crash_locations"]
    versions = VersionedFolder(raw_crashes.sparkSession, root)
    folder = versions.new_folder()
    area_counts = raw_crashes.groupBy(AREA).agg(crash_count())
    population, areas = materialise_all(
        screen_population(sources["lga_population"]), area_counts
    )
    screened_df = screen_crashes(
        raw_crashes, _filter_valid_rows(population), settings, areas
    )
    crashes = materialise_by(
        screened_df.withColumn("is_sound", isnull("reason")), "is_sound"
    )
    valid_df = crashes.filter("is_sound").drop("is_sound", "reason")
    invalid_df = crashes.filter("NOT is_sound").drop("is_sound")
    valid_sources = {
        **sources,
        "crash_locations": valid_df,
        "lga_population": _filter_valid_rows(population),
    }

    warehouse, quarantined_crashes, quarantined_population, source_row_count = (
        run_concurrently(
            raw_crashes.sparkSession,
            lambda: write_warehouse(valid_sources, retrieval, folder, settings),
            lambda: write_parquet(invalid_df, f"{folder}/quarantine/crash_locations"),
            lambda: write_parquet(
                population.dropna(subset="reason"),
                f"{folder}/quarantine/lga_population",
            ),
            lambda: areas.agg(total("crash_count")).first()[0],
        )
    )
    measures_df = aggregate_validation_measures(
        warehouse["fact_crash"], settings, *sum_aggregates(CASUALTY_TOTAL)
    )
    report = validate_warehouse(
        warehouse,
        source_row_count - quarantined_crashes.count(),
        folder,
        settings,
        cells=measures_df,
    )
    if report.passed:
        versions.publish(folder)
    return ScreenedBuild(
        warehouse, quarantined_crashes, quarantined_population, report, measures_df
    )
