"""Jobs that summarise crash circumstances, contributing factors and the people involved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import circumstances, tallies
from kerbline.config import DEFAULTS, Settings
from kerbline.operators.reshaping import union_with_label
from kerbline.plans import inputs


def crash_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each area's recent burden by lighting, speed limit, surface and movement."""
    return circumstances.aggregate_by_circumstance(
        inputs.crashes(spark, data_dir, settings), settings
    )


def top_contexts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    k: int = 20,
    lga: str | None = None,
) -> DataFrame:
    """Return the top k circumstance combinations by fatal and serious casualties, for each area or only ``lga``."""
    return circumstances.top_contexts(crash_context(spark, data_dir, settings), k, lga)


def area_vs_state_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the circumstances most over-represented in each area relative to the whole state."""
    return circumstances.find_overrepresented_circumstances(
        inputs.crashes(spark, data_dir, settings), settings
    )


def vulnerable_user_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise motorcycle, bicycle and pedestrian involvement separately for each area."""
    return circumstances.summarise_vulnerable_road_users(
        inputs.crashes(spark, data_dir, settings), settings
    )


def region_factor_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes with recorded drink driving, speed, fatigue or a vehicle defect, per year and police region."""
    return tallies.aggregate_factors_by_year(
        inputs.load_tally(spark, data_dir, "crash_factors")
    )


def region_factor_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each police region's share of recent crashes involving drink driving, speed and fatigue."""
    return tallies.compute_period_factor_shares(
        region_factor_yearly(spark, data_dir), settings
    )


def casualty_demographics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each police region's recent casualties by age group, gender and road-user type."""
    return tallies.summarise_casualty_demographics(
        inputs.load_tally(spark, data_dir, "road_casualties"), settings
    )


def restraint_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise recorded restraint and helmet use among recent casualties."""
    return tallies.summarise_restraint_use(
        inputs.load_tally(spark, data_dir, "restraint_helmet_use"), settings
    )


def vehicle_driver_involvement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of crashes involving each vehicle type and driver group."""
    tables = ("vehicle_types", "driver_demographics")
    shares = {
        name: tallies.compute_involvement_shares(
            inputs.load_tally(spark, data_dir, name), settings
        )
        for name in tables
    }
    return union_with_label(shares, "logical_name")
