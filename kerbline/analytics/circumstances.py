"""Per-area crash breakdowns by circumstance and road-user type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from kerbline.analytics.scope import (
    crash_count,
    filter_to_period,
    filter_with_area,
    filter_recent_with_area,
)
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import any_positive
from kerbline.functions.numbers import PERCENT, safe_ratio, sum_aggregates
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_null_safe
from kerbline.operators.ranking import rank_by, top_k_per_group
from kerbline.schemas import (
    CONTEXT_COLUMNS,
    FSI,
    NO,
    VULNERABLE_UNIT_COLUMNS,
    WEIGHTED_BURDEN,
    YES,
)


def aggregate_by_circumstance(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the period's burden by area, lighting, speed limit, surface and movement. Null keys are kept."""
    return (
        filter_to_period(crashes, settings)
        .groupBy("lga", *CONTEXT_COLUMNS)
        .agg(crash_count(), *sum_aggregates(FSI, WEIGHTED_BURDEN))
    )


def top_contexts(
    circumstance_totals: DataFrame, k: int = 20, lga: str | None = None
) -> DataFrame:
    """Return the top k ``aggregate_by_circumstance`` rows by FSI for each area, or only for ``lga`` if given."""
    filtered = (
        filter_with_area(circumstance_totals)
        if lga is None
        else circumstance_totals.filter(col("lga") == lga)
    )
    ranked = top_k_per_group(
        filtered, ["lga"], [desc_nulls_last(FSI), *CONTEXT_COLUMNS], k
    )
    return ranked.select("lga", "position", *CONTEXT_COLUMNS, "crash_count", FSI)


def find_overrepresented_circumstances(
    crashes: DataFrame, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the k circumstances per area whose share of crashes most exceeds the statewide share."""
    vulnerable_flag = when(any_positive(*VULNERABLE_UNIT_COLUMNS), YES).otherwise(NO)
    counts = materialise(
        filter_to_period(crashes, settings)
        .withColumn("vulnerable_user", vulnerable_flag)
        .unpivot("lga", [*CONTEXT_COLUMNS, "vulnerable_user"], "dimension", "category")
        .groupBy("lga", "dimension", "category")
        .agg(crash_count())
    )
    # Each crash has exactly one category per dimension, so summing over a dimension gives the total crash count.
    state_counts = (
        counts.groupBy("dimension", "category")
        .agg(F.sum("crash_count").alias("state_count"))
        .withColumn(
            "state_total", F.sum("state_count").over(Window.partitionBy("dimension"))
        )
    )
    area_counts = filter_with_area(counts).withColumn(
        "area_total", F.sum("crash_count").over(Window.partitionBy("lga", "dimension"))
    )
    # Differences within an area have a common denominator, so sort by the integer numerator to avoid rounding error.
    difference_numerator = expr(
        "CAST(crash_count AS DECIMAL(18)) * state_total - CAST(state_count AS DECIMAL(18)) * area_total"
    )
    joined = join_null_safe(area_counts, state_counts, ["dimension", "category"])
    area_share = safe_ratio("crash_count", "area_total", PERCENT)
    state_share = safe_ratio("state_count", "state_total", PERCENT)
    return top_k_per_group(
        joined, ["lga"], [difference_numerator.desc(), "dimension", "category"], k
    ).select(
        "lga",
        "position",
        "dimension",
        "category",
        "crash_count",
        area_share.alias("area_share_pct"),
        state_share.alias("state_share_pct"),
        (area_share - state_share).alias("difference_points"),
    )


def summarise_vulnerable_road_users(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the crashes involving each vulnerable road-user type, and the FSI in those crashes, per area."""
    units_by_type = {
        column.removeprefix("count_unit_"): col(column)
        for column in VULNERABLE_UNIT_COLUMNS
    }
    type_aggregates = [
        struct(
            lit(user_type).alias("user_type"),
            count_if(units > 0).alias("crash_count"),
            F.sum(when(units > 0, units)).alias("units"),
            F.sum(when(units > 0, col(FSI))).alias(FSI),
        )
        for user_type, units in units_by_type.items()
    ]
    return (
        filter_recent_with_area(crashes, settings)
        .groupBy("lga")
        .agg(count("*").alias("area_crashes"), array(*type_aggregates).alias("kinds"))
        .select("lga", inline_outer("kinds"), "area_crashes")
        .filter(col("crash_count") > 0)
        .withColumn(
            "crash_share_pct", safe_ratio("crash_count", "area_crashes", PERCENT)
        )
        .withColumn("burden_rank", rank_by(FSI, "user_type"))
        .drop("area_crashes")
    )
