"""Jobs that compute burden trends and aggregate report measures by slicer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import burden, report_measures
from kerbline.config import DEFAULTS, Settings
from kerbline.plans import inputs


def state_yearly_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statewide burden by year. Preliminary years are included and flagged."""
    return burden.aggregate_state_by_year(
        inputs.crashes(spark, data_dir, settings), settings
    )


def complete_year_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statewide trend with year-over-year changes, using only complete years for comparability."""
    return burden.compute_year_over_year_trend(
        state_yearly_burden(spark, data_dir, settings), settings
    )


def recent_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statewide burden for the years shown in the dashboard's trend chart."""
    return burden.get_recent_trend(
        state_yearly_burden(spark, data_dir, settings), settings
    )


def lga_yearly_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the burden, population and rates for each area and complete year."""
    return inputs.area_years(spark, data_dir, settings)


def area_burden_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear trend per area to distinguish rising burden from high but stable burden."""
    return burden.fit_area_trends(inputs.crashes(spark, data_dir, settings), settings)


def headline_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the headline figures: the latest year's totals, their change over the period, and the top area."""
    return burden.headline(inputs.crashes(spark, data_dir, settings), settings)


def period_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reporting period totals for the executive report's KPI cards."""
    return burden.period_kpis(inputs.crashes(spark, data_dir, settings), settings)


def measure_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the nine report measures for every combination of the four slicer dimensions."""
    return report_measures.build_measure_cube(
        inputs.crashes(spark, data_dir, settings), settings
    )


def population_rate_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-capita burden for every combination of year, area and remoteness."""
    crashes_df = inputs.crashes(spark, data_dir, settings)
    population_df = inputs.population(spark, data_dir, settings)
    return report_measures.build_population_rate_cube(
        crashes_df, population_df, settings
    )


def suburb_drillthrough(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the reporting period's measures by area and suburb for drill-through."""
    period_crashes_df = inputs.crashes(spark, data_dir, settings).filter(
        settings.period.covers()
    )
    return report_measures.aggregate_measures(
        period_crashes_df, ["lga", "loc_suburb"], settings
    )
