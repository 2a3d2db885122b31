"""Rank and shortlist areas for investigation.

Absolute burden and burden per resident answer different questions, so they are ranked separately and never
combined into one score. ``area_years`` is the output of ``burden.compute_area_year_metrics`` or, where
population is not needed, of ``burden.aggregate_by_area_year``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    median,
    ntile,
    sequence,
    when,
)

from kerbline.analytics.burden import (
    BURDEN_MEASURES,
    UNIT_MEASURES,
    fsi_per_100_crashes,
    vulnerable_share_pct,
)
from kerbline.analytics.scope import (
    crash_count,
    filter_to_period,
    filter_recent_with_area,
)
from kerbline.config import DEFAULTS, Period, Settings, SeverityWeights
from kerbline.functions.measures import weighted_burden
from kerbline.functions.numbers import (
    PER_100K,
    PERCENT,
    row_sum,
    safe_ratio,
    rounded_ratio,
    sum_aggregates,
    total,
)
from kerbline.operators.ranking import row_number_by, rank_by, top_k
from kerbline.operators.reshaping import explode_variants
from kerbline.schemas import (
    CASUALTY_COMPONENTS,
    ESTIMATE,
    FSI,
    PERSON_YEARS,
    WEIGHTED_BURDEN,
)

ANNUAL_RATE_COLUMN = "annualised_fatal_and_serious_casualties_per_100k_residents"
BURDEN_RANK_COLUMN = "fatal_and_serious_burden_rank"
TOP_TILE_YEARS_COLUMN = "years_in_highest_burden_quintile"

# Severity weights to compare with the configured weights in the sensitivity analysis.
ALTERNATIVE_WEIGHTS = {
    "fatal_heavy": SeverityWeights(100, 10, 2, 1),
    "serious_only": SeverityWeights(1, 1, 0, 0),
    "equal": SeverityWeights(1, 1, 1, 1),
}


def _descending_order(measure: str) -> list[Column]:
    return [desc_nulls_last(measure), asc("lga")]


def _with_burden_tile(area_years: DataFrame, num_tiles: int) -> DataFrame:
    year_window = Window.partitionBy("year_key").orderBy(*_descending_order(FSI))
    return area_years.withColumn(
        "burden_quintile", ntile(num_tiles).over(year_window).cast("long")
    )


def _count_top_tile_years() -> Column:
    return count_if(col("burden_quintile") == 1).alias(TOP_TILE_YEARS_COLUMN)


def assign_burden_tiles(
    area_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to the period and assign each area a ``burden_quintile`` per year; 1 is the highest burden."""
    return _with_burden_tile(filter_to_period(area_years, settings), settings.tiles)


def compute_persistence(
    area_years: DataFrame, settings: Settings = DEFAULTS, *measures: Column
) -> DataFrame:
    """Count each area's top-tile years and years with crashes in the period, alongside any extra ``measures``."""
    years_observed = count("*").alias("years_observed")
    return (
        assign_burden_tiles(area_years, settings)
        .groupBy("lga")
        .agg(*measures, _count_top_tile_years(), years_observed)
    )


def aggregate_period_by_area(
    area_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute period totals and persistence per area. Period-level ratios must be derived from these totals."""
    person_years = (
        [F.sum(ESTIMATE).alias(PERSON_YEARS)] if ESTIMATE in area_years.columns else []
    )
    return compute_persistence(
        area_years,
        settings,
        *sum_aggregates(*BURDEN_MEASURES, *UNIT_MEASURES),
        *person_years,
    )


def rank_areas(area_years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank areas by FSI, weighted burden and per-capita rate, with their period totals, ratios and persistence."""
    return aggregate_period_by_area(area_years, settings).select(
        "lga",
        "crash_count",
        "fatalities",
        "hospitalisations",
        FSI,
        "all_casualties",
        PERSON_YEARS,
        WEIGHTED_BURDEN,
        TOP_TILE_YEARS_COLUMN,
        "years_observed",
        fsi_per_100_crashes(),
        vulnerable_share_pct(),
        rounded_ratio(FSI, PERSON_YEARS, PER_100K).alias(ANNUAL_RATE_COLUMN),
        rank_by(FSI).alias(BURDEN_RANK_COLUMN),
        rank_by(WEIGHTED_BURDEN).alias("severity_weighted_burden_rank"),
        rank_by(safe_ratio(FSI, PERSON_YEARS, PER_100K)).alias(
            "population_normalised_rank"
        ),
    )


def shortlist_by_burden(
    ranked_areas: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top areas by total FSI."""
    candidates = ranked_areas.select(
        "lga",
        "fatalities",
        "hospitalisations",
        FSI,
        ANNUAL_RATE_COLUMN,
        TOP_TILE_YEARS_COLUMN,
    )
    return top_k(candidates, _descending_order(FSI), settings.shortlist_size)


def shortlist_by_rate(
    ranked_areas: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top areas by per-capita FSI rate, among those with enough FSI for a stable rate."""
    candidates = ranked_areas.select(
        "lga", FSI, ANNUAL_RATE_COLUMN, BURDEN_RANK_COLUMN
    ).filter(col(FSI) >= settings.min_fsi)
    return top_k(
        candidates, _descending_order(ANNUAL_RATE_COLUMN), settings.shortlist_size
    )


def combine_shortlists(
    ranked_areas: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the areas on either shortlist, with their position on each."""

    def position_if_shortlisted(position: Column) -> Column:
        return when(position <= settings.shortlist_size, position)

    meets_min_fsi = col(FSI) >= settings.min_fsi
    rate_position = row_number_by(
        [desc_nulls_last(meets_min_fsi), *_descending_order(ANNUAL_RATE_COLUMN)]
    )
    positions = {
        "burden_position": position_if_shortlisted(
            row_number_by(_descending_order(FSI))
        ),
        "rate_position": when(meets_min_fsi, position_if_shortlisted(rate_position)),
    }
    track = when(isnull("rate_position"), "burden").when(
        isnull("burden_position"), "diagnostic"
    )
    return (
        ranked_areas.withColumns(positions)
        .dropna(how="all", subset=list(positions))
        .withColumns(
            {"track": track.otherwise("both"), "rate_per_100k": col(ANNUAL_RATE_COLUMN)}
        )
        .select("lga", "track", *positions, FSI, PERSON_YEARS, "rate_per_100k")
    )


def find_persistent_areas(
    area_years: DataFrame, settings: Settings = DEFAULTS, min_years: int | None = None
) -> DataFrame:
    """Return areas in the top burden tile for at least ``min_years`` years of the period (default: every year)."""
    return (
        aggregate_period_by_area(area_years, settings)
        .withColumn(BURDEN_RANK_COLUMN, rank_by(FSI))
        .filter(
            col(TOP_TILE_YEARS_COLUMN)
            >= (len(settings.period.years) if min_years is None else min_years)
        )
        .select(
            "lga",
            "crash_count",
            "fatalities",
            "hospitalisations",
            FSI,
            BURDEN_RANK_COLUMN,
        )
    )


def pivot_by_year(area_years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot to one row per area, with ``fsi_<year>`` and ``top_<year>`` columns for each year of the period."""
    pivot_values = {"fsi": col(FSI), "top": col("burden_quintile") == 1}
    columns = [
        F.max(when(col("year_key") == year, value)).alias(f"{prefix}_{year}")
        for prefix, value in pivot_values.items()
        for year in settings.period.years
    ]
    return assign_burden_tiles(area_years, settings).groupBy("lga").agg(*columns)


def compute_rolling_ranks(
    area_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank areas by FSI over rolling windows of the period's length, including the previous year's rank."""
    history = Period(settings.release_years.first, settings.last_complete_year)
    lookback_years = len(settings.period.years) - 1
    previous_year_window = (
        Window.partitionBy("lga").orderBy("end_year").rangeBetween(-1, -1)
    )
    return (
        _with_burden_tile(area_years.filter(history.covers()), settings.tiles)
        .withColumn(
            "end_year", explode(sequence("year_key", col("year_key") + lookback_years))
        )
        .filter(col("end_year").between(history.first + lookback_years, history.last))
        .groupBy("end_year", "lga")
        .agg(*sum_aggregates(FSI), _count_top_tile_years())
        .withColumn("burden_rank", rank_by(FSI, "end_year"))
        .withColumn("previous_rank", first("burden_rank").over(previous_year_window))
    )


def compute_area_rates(
    area_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute FSI, person-years and unrounded ``rate_per_100k`` per area, dropping areas with an undefined rate."""
    return (
        filter_to_period(area_years, settings)
        .groupBy("lga")
        .agg(*sum_aggregates(FSI), F.sum(ESTIMATE).alias(PERSON_YEARS))
        .filter(isnotnull(FSI) & (col(PERSON_YEARS) > 0))
        .withColumn("rate_per_100k", safe_ratio(FSI, PERSON_YEARS, PER_100K))
    )


def assign_quadrants(rates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign each area from ``compute_area_rates`` to a quadrant, split at the median FSI and median rate."""
    global_window = Window.partitionBy()
    high_burden = col(FSI) > col("median_fsi")
    high_rate = col("rate_per_100k") > col("median_rate")
    quadrant = (
        when(high_burden & high_rate, "both")
        .when(high_burden, "burden_only")
        .when(high_rate, "rate_only")
        .otherwise("neither")
    )
    return rates.select(
        "lga",
        FSI,
        "rate_per_100k",
        median(FSI).over(global_window).alias("median_fsi"),
        median("rate_per_100k").over(global_window).alias("median_rate"),
    ).withColumns({"quadrant": quadrant, "low_count": col(FSI) < settings.min_fsi})


def rank_by_severity_scenario(
    crashes: DataFrame,
    settings: Settings = DEFAULTS,
    alternatives: Mapping[str, SeverityWeights] = ALTERNATIVE_WEIGHTS,
) -> DataFrame:
    """Rank areas by weighted burden under the 'baseline' and each alternative scenario, including the weights used.

    Weighting is linear, so the counts are summed per area once and every scenario is applied to those sums.
    """
    has_all_counts = row_sum(CASUALTY_COMPONENTS).isNotNull()
    casualty_sums = [
        F.sum(when(has_all_counts, col(name))).alias(name)
        for name in CASUALTY_COMPONENTS
    ]
    scenarios = {
        name: {
            **{
                f"{outcome}_weight": lit(weight).cast("long")
                for outcome, weight in asdict(weights).items()
            },
            "weighted_burden": weighted_burden(weights),
        }
        for name, weights in {"baseline": settings.weights, **alternatives}.items()
    }
    scenario_rank = rank_by("weighted_burden", "scenario")
    return (
        filter_recent_with_area(crashes, settings)
        .groupBy("lga")
        .agg(*casualty_sums)
        .withColumn("baseline_rank", rank_by(weighted_burden(settings.weights)))
        .select("lga", "baseline_rank", explode_variants("scenario", scenarios))
        .withColumns(
            {
                "burden_rank": scenario_rank,
                "rank_gain": col("baseline_rank") - scenario_rank,
            }
        )
        .select("scenario", "lga", *scenarios["baseline"], "burden_rank", "rank_gain")
    )


def rank_within_transport_regions(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank areas by FSI within each transport region, with the cumulative share of the region's FSI."""
    region_window = Window.partitionBy("transport_region")
    cumulative_window = region_window.orderBy(*_descending_order(FSI)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        filter_to_period(crashes, settings)
        .groupBy(col("loc_transport_region").alias("transport_region"), "lga")
        .agg(crash_count(), total(FSI).alias(FSI))
        .select(
            "transport_region",
            "lga",
            row_number_by(_descending_order(FSI), "transport_region").alias("position"),
            "crash_count",
            FSI,
            F.sum(FSI).over(region_window).alias("region_fsi"),
            safe_ratio(
                F.sum(FSI).over(cumulative_window),
                F.sum(FSI).over(region_window),
                PERCENT,
            ).alias("cumulative_share_pct"),
        )
    )
