"""Regional profiles built from the cleaned, pre-aggregated tally tables.

Each tally row represents many crashes or casualties, so totals sum the count column rather than count rows.
Flags are not mutually exclusive and record involvement, not cause; their shares do not sum to 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbline.analytics.scope import filter_to_period
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.numbers import (
    PERCENT,
    safe_ratio,
    rounded_ratio,
    sum_aggregates,
    total,
)
from kerbline.schemas import YES

# Crash factor -> flag column. Vehicle defects are counted but have no published share.
FACTOR_FLAGS = {
    "drink_driving": "involving_drink_driving",
    "speed": "involving_driver_speed",
    "fatigue": "involving_fatigued_driver",
    "defective_vehicle": "involving_defective_vehicle",
}
FACTORS_WITH_SHARE = ("drink_driving", "speed", "fatigue")
CASUALTY_DIMENSIONS = (
    "casualty_age_group",
    "casualty_gender",
    "casualty_road_user_type",
)


def _conform_column_names(tally: DataFrame) -> DataFrame:
    return tally.withColumnsRenamed(
        {"crash_year": "year_key", "crash_police_region": "police_region"}
    )


def _crash_count_if(flag: str) -> Column:
    return when(col(flag) == YES, col("count_crashes")).otherwise(0)


def _factor_share_columns() -> list[Column]:
    return [
        rounded_ratio(f"{factor}_crashes", "crash_count", PERCENT).alias(
            f"{factor}_share_pct"
        )
        for factor in FACTORS_WITH_SHARE
    ]


def _compute_casualty_shares(
    df: DataFrame, group_columns: Sequence[str], category_column: str, total_column: str
) -> DataFrame:
    return (
        df.groupBy(*group_columns, category_column)
        .agg(F.sum("casualty_count").alias("casualties"))
        .withColumn(
            total_column, F.sum("casualties").over(Window.partitionBy(*group_columns))
        )
        .withColumn("share_pct", safe_ratio("casualties", total_column, PERCENT))
    )


def aggregate_factors_by_year(factor_tally: DataFrame) -> DataFrame:
    """Sum the crashes involving each recorded factor by year and police region."""
    factor_sums = [
        F.sum(_crash_count_if(flag)).alias(f"{factor}_crashes")
        for factor, flag in FACTOR_FLAGS.items()
    ]
    return (
        _conform_column_names(factor_tally)
        .groupBy("year_key", "police_region")
        .agg(F.sum("count_crashes").alias("crash_count"), *factor_sums)
        .select("*", *_factor_share_columns())
    )


def compute_period_factor_shares(
    yearly_factors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each region's factor shares over the period as ratios of sums."""
    return (
        filter_to_period(yearly_factors, settings)
        .groupBy("police_region")
        .agg(
            *sum_aggregates(
                "crash_count", *(f"{factor}_crashes" for factor in FACTORS_WITH_SHARE)
            )
        )
        .select("police_region", "crash_count", *_factor_share_columns())
    )


def summarise_casualty_demographics(
    casualty_tally: DataFrame,
    settings: Settings = DEFAULTS,
    dimensions: Sequence[str] = CASUALTY_DIMENSIONS,
) -> DataFrame:
    """Break down the period's casualties by each dimension, per region and severity."""
    group_columns = ["police_region", "casualty_severity"]
    unpivoted = filter_to_period(
        _conform_column_names(casualty_tally), settings
    ).unpivot(
        [*group_columns, "casualty_count"], list(dimensions), "dimension", "category"
    )
    return _compute_casualty_shares(
        unpivoted, [*group_columns, "dimension"], "category", "group_casualties"
    )


def summarise_restraint_use(
    restraint_tally: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the period's casualties by restraint or helmet use, per region and road-user type."""
    period_tally = filter_to_period(_conform_column_names(restraint_tally), settings)
    group_columns = ["police_region", "casualty_road_user_type"]
    return _compute_casualty_shares(
        period_tally,
        group_columns,
        "casualty_restraint_helmet_use",
        "user_type_casualties",
    )


def compute_involvement_shares(
    crash_tally: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of the period's crashes with each ``involving_`` flag set, per region and severity."""
    group_columns = ["police_region", "crash_severity"]
    flags = [name for name in crash_tally.columns if name.startswith("involving_")]
    return (
        filter_to_period(_conform_column_names(crash_tally), settings)
        .groupBy(*group_columns)
        .agg(
            total("count_crashes").alias("crash_count"),
            *(total(_crash_count_if(flag)).alias(flag) for flag in flags),
        )
        .unpivot([*group_columns, "crash_count"], flags, "flag", "involved_crashes")
        .select(*group_columns, "flag", "crash_count", "involved_crashes")
        .withColumn("share_pct", safe_ratio("involved_crashes", "crash_count", PERCENT))
    )
