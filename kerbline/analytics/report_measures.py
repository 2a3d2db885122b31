"""Measures for the interactive report, aggregated by its slicers.

BI tools sum each count column first and then combine the sums. A crash with one null count therefore still
contributes its other counts here, whereas the rankings exclude that crash from a combined measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from kerbline.analytics.scope import crash_count, filter_to_period
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import incomplete_year_warning, weighted_casualty_terms
from kerbline.functions.numbers import (
    PER_100K,
    row_sum_ignore_nulls,
    safe_ratio,
    sum_aggregates,
    total,
)
from kerbline.operators.execution import materialise
from kerbline.operators.reshaping import grouped_by
from kerbline.schemas import (
    CASUALTY_COMPONENTS,
    CASUALTY_TOTAL,
    ESTIMATE,
    FATALITY,
    FSI,
    HOSPITALISED,
    UNIT_COLUMNS,
    VULNERABLE_UNIT_COLUMNS,
    WEIGHTED_BURDEN,
)
from kerbline.warehouse.dimensions import bridge_lga_name
from kerbline.warehouse.facts import population_by_area

SLICERS = ("year_key", "remoteness", "lga", "transport_region")
_SLICER_RENAMES = {
    "loc_abs_remoteness": "remoteness",
    "loc_transport_region": "transport_region",
}
_COUNT_COLUMNS = (*CASUALTY_COMPONENTS, CASUALTY_TOTAL, *UNIT_COLUMNS)


def _measure_columns(settings: Settings) -> list[Column]:
    """Build the nine report measures from aggregated counts."""
    vulnerable_units = row_sum_ignore_nulls(VULNERABLE_UNIT_COLUMNS)
    all_units = row_sum_ignore_nulls(UNIT_COLUMNS)
    return [
        col("crash_count"),
        col(FATALITY).alias("fatalities"),
        col(HOSPITALISED).alias("hospitalisations"),
        row_sum_ignore_nulls([FATALITY, HOSPITALISED]).alias(FSI),
        col(CASUALTY_TOTAL).alias("all_casualties"),
        row_sum_ignore_nulls(weighted_casualty_terms(settings.weights)).alias(
            WEIGHTED_BURDEN
        ),
        vulnerable_units.alias("vulnerable_road_user_units"),
        all_units.alias("all_involved_units"),
        safe_ratio(vulnerable_units, all_units).alias(
            "vulnerable_road_user_unit_share"
        ),
    ]


def aggregate_measures(
    crashes: DataFrame, group_columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the report measures by ``group_columns``. Filter ``crashes`` first to slice or drill through.

    ``warning`` is set for groups whose dated crashes all fall in incomplete years.
    """
    totals = crashes.groupBy(*group_columns).agg(
        crash_count(),
        *sum_aggregates(*_COUNT_COLUMNS),
        F.min("year_key").alias("first_year"),
    )
    warning = incomplete_year_warning(settings.last_complete_year, "first_year")
    return totals.select(
        *group_columns, *_measure_columns(settings), warning.alias("warning")
    )


def build_measure_cube(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the measures for every slicer combination. Pre-aggregation limits the rows the cube expands."""
    pre_aggregated = (
        crashes.withColumnsRenamed(_SLICER_RENAMES)
        .groupBy(*SLICERS)
        .agg(crash_count(), *sum_aggregates(*_COUNT_COLUMNS))
    )
    cube = pre_aggregated.cube(*SLICERS).agg(
        grouped_by(SLICERS).alias("grouped_by"),
        *sum_aggregates("crash_count", *_COUNT_COLUMNS),
    )
    warning = incomplete_year_warning(settings.last_complete_year)
    return cube.select(
        "grouped_by", *SLICERS, *_measure_columns(settings), warning.alias("warning")
    )


def build_population_rate_cube(
    crashes: DataFrame,
    population: DataFrame,
    settings: Settings = DEFAULTS,
    location_slicer: str = "remoteness",
    crash_filter: Column | str = "true",
) -> DataFrame:
    """Compute FSI per 100,000 residents for every combination of year, area and one location slicer.

    Population is only available at year and area grain, so the location slicer and ``crash_filter`` apply to
    casualties but not to residents. The denominator includes every year of the period, even years without
    crashes. Crashes in areas without population data are grouped under a null area.
    """
    residents = population_by_area(
        bridge_lga_name(crashes), population, key="tmr_lga_name"
    )
    residents = materialise(
        filter_to_period(residents, settings).withColumnRenamed("tmr_lga_name", "lga")
    )
    casualties = (
        filter_to_period(
            crashes.filter(crash_filter).withColumnsRenamed(_SLICER_RENAMES), settings
        )
        .groupBy("year_key", col("lga").alias("label"), location_slicer)
        .agg((total(FATALITY) + total(HOSPITALISED)).alias(FSI))
        .join(residents.select("lga").distinct(), col("label") == col("lga"), "left")
    )

    slicers = ("year_key", "lga", location_slicer)
    is_location_rollup = grouping(location_slicer) == 1
    cube = (
        casualties.unionByName(residents, allowMissingColumns=True)
        .cube(*slicers)
        .agg(
            grouped_by(slicers).alias("grouped_by"),
            grouping("lga").alias("all_areas"),
            total(FSI).alias(FSI),
            when(is_location_rollup, F.sum(ESTIMATE)).alias("residents"),
            (is_location_rollup | (count(FSI) > 0)).alias("shown"),
        )
    )
    return (
        cube.filter("shown")
        .withColumn(
            ESTIMATE,
            F.max("residents").over(Window.partitionBy("year_key", "lga", "all_areas")),
        )
        .select(
            "grouped_by",
            *slicers,
            FSI,
            ESTIMATE,
            safe_ratio(FSI, ESTIMATE, PER_100K).alias("fsi_per_100k_residents"),
        )
    )
