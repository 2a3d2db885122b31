"""Jobs that rank and shortlist areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import priority
from kerbline.config import DEFAULTS, Settings
from kerbline.plans import inputs
from kerbline.schemas import FSI


def lga_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all areas by absolute, severity-weighted and per-capita burden, and count their years in the top quintile."""
    return priority.rank_areas(inputs.area_years(spark, data_dir, settings), settings)


def lga_period_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return additive period totals per area, so ratios can be recomputed for any grouping of areas."""
    return priority.aggregate_period_by_area(
        inputs.area_years(spark, data_dir, settings), settings
    )


def yearly_burden_quintile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign areas to quintiles by fatal and serious casualties for each recent year."""
    quintiles_df = priority.assign_burden_tiles(
        inputs.load_area_totals(spark, data_dir, settings), settings
    )
    return quintiles_df.select("year_key", "lga", FSI, "burden_quintile")


def top_burden_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shortlist the areas with the highest absolute burden."""
    return priority.shortlist_by_burden(
        lga_priority(spark, data_dir, settings), settings
    )


def top_rate_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shortlist the areas with the highest per-capita burden, excluding those with low casualty counts."""
    return priority.shortlist_by_rate(lga_priority(spark, data_dir, settings), settings)


def two_track_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the burden and rate shortlists, with ``track`` indicating which of them include each area."""
    return priority.combine_shortlists(
        lga_priority(spark, data_dir, settings), settings
    )


def persistent_high_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the areas that were in the top burden quintile in every year of the period."""
    return priority.find_persistent_areas(
        inputs.load_area_totals(spark, data_dir, settings), settings
    )


def lga_year_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each area's burden and top-quintile flag by year."""
    return priority.pivot_by_year(
        inputs.load_area_totals(spark, data_dir, settings), settings
    )


def rolling_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank areas over each historical rolling window to show when they entered or left the shortlist."""
    return priority.compute_rolling_ranks(
        inputs.load_area_totals(spark, data_dir, settings), settings
    )


def burden_rate_quadrant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each area to a quadrant by absolute and per-capita burden."""
    return priority.assign_quadrants(
        priority.compute_area_rates(
            inputs.area_years(spark, data_dir, settings), settings
        ),
        settings,
    )


def severity_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare area rankings under alternative severity weights."""
    return priority.rank_by_severity_scenario(
        inputs.crashes(spark, data_dir, settings), settings
    )


def transport_region_priorities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank areas within each transport region and compute their cumulative share of the region's burden."""
    return priority.rank_within_transport_regions(
        inputs.crashes(spark, data_dir, settings), settings
    )
