"""Yearly crash burden metrics at state and area level."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from kerbline.analytics.scope import (
    crash_count,
    filter_complete_years,
    filter_to_period,
    filter_with_area,
)
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import is_complete_year
from kerbline.functions.names import is_known
from kerbline.functions.numbers import (
    PER_100K,
    PERCENT,
    row_sum,
    safe_ratio,
    rounded_ratio,
    sum_aggregates,
    total,
)
from kerbline.schemas import (
    CASUALTY_TOTAL,
    ESTIMATE,
    FATALITY,
    FSI,
    HOSPITALISED,
    UNIT_COLUMNS,
    VULNERABLE_UNIT_COLUMNS,
    WEIGHTED_BURDEN,
)
from kerbline.warehouse.facts import join_population

# Additive measures: output column name -> per-crash SQL expression to sum.
BURDEN_MEASURES = {
    "crash_count": "1",
    "fatalities": FATALITY,
    "hospitalisations": HOSPITALISED,
    FSI: FSI,
    "all_casualties": CASUALTY_TOTAL,
    WEIGHTED_BURDEN: WEIGHTED_BURDEN,
}
UNIT_MEASURES = {
    "vulnerable_road_user_units": " + ".join(VULNERABLE_UNIT_COLUMNS),
    "all_involved_units": " + ".join(UNIT_COLUMNS),
}
FSI_PER_100_CRASHES_COLUMN = "fatal_and_serious_casualties_per_100_reported_crashes"


def fsi_per_100_crashes() -> Column:
    """Return FSI per 100 reported crashes, computed from aggregated measures."""
    return rounded_ratio(FSI, "crash_count", PERCENT).alias(FSI_PER_100_CRASHES_COLUMN)


def vulnerable_share_pct() -> Column:
    """Return vulnerable road users as a percentage of all involved units, computed from aggregated measures."""
    return rounded_ratio(*UNIT_MEASURES, PERCENT).alias(
        "vulnerable_road_user_unit_share_pct"
    )


def aggregate_state_by_year(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate statewide burden measures by year. Incomplete years are kept and flagged."""
    yearly = (
        crashes.filter(isnotnull("year_key"))
        .groupBy("year_key")
        .agg(*sum_aggregates(**BURDEN_MEASURES))
    )
    is_complete = is_complete_year(settings.last_complete_year).alias(
        "is_complete_year"
    )
    return yearly.select(
        "year_key", is_complete, *BURDEN_MEASURES, fsi_per_100_crashes()
    )


def get_recent_trend(
    state_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the output of ``aggregate_state_by_year`` to the trend period and sort by year."""
    return state_years.filter(settings.trend_period.covers()).orderBy("year_key")


def compute_year_over_year_trend(
    state_years: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each complete year from ``aggregate_state_by_year`` with the previous calendar year."""
    previous_fsi = first(FSI).over(Window.orderBy("year_key").rangeBetween(-1, -1))
    fsi_change = col(FSI) - previous_fsi
    return filter_complete_years(state_years, settings).select(
        "year_key",
        "crash_count",
        FSI,
        FSI_PER_100_CRASHES_COLUMN,
        fsi_change.alias("fsi_change"),
        safe_ratio(fsi_change, previous_fsi, PERCENT).alias("fsi_change_pct"),
        settings.trend_period.covers().alias("in_recent_trend"),
    )


def aggregate_by_area_year(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the additive measures by complete year and area. Area-years without crashes have no row."""
    by_area_year = filter_with_area(filter_complete_years(crashes, settings)).groupBy(
        "year_key", "lga"
    )
    return by_area_year.agg(*sum_aggregates(**BURDEN_MEASURES, **UNIT_MEASURES))


def compute_area_year_metrics(
    crashes: DataFrame, population: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add population and ratios to ``aggregate_by_area_year``. Population is joined after aggregation."""
    return join_population(
        aggregate_by_area_year(crashes, settings), population
    ).select(
        "year_key",
        "lga",
        ESTIMATE,
        *BURDEN_MEASURES,
        *UNIT_MEASURES,
        fsi_per_100_crashes(),
        vulnerable_share_pct(),
        rounded_ratio(FSI, ESTIMATE, PER_100K).alias(
            "fatal_and_serious_casualties_per_100k_residents"
        ),
    )


def fit_area_trends(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a least-squares FSI trend per area over the trend period. Years without crashes count as 0."""
    period = settings.trend_period
    fsi_columns = {year: f"fsi_{year}" for year in period.years}
    pivoted = (
        filter_with_area(crashes.filter(period.covers()))
        .groupBy("lga")
        .agg(
            *sum_aggregates(
                **{
                    name: f"if(year_key = {year}, coalesce({FSI}, 0), 0)"
                    for year, name in fsi_columns.items()
                }
            )
        )
    )
    # Double each year's offset from the period midpoint so that it is an integer and the sum stays exact.
    offsets = {year: 2 * year - period.first - period.last for year in period.years}
    denominator = sum(offset * offset for offset in offsets.values()) / 2
    slope = safe_ratio(
        row_sum(f"{offsets[year]} * {fsi_columns[year]}" for year in period.years),
        lit(denominator),
    )
    total_fsi = row_sum(fsi_columns.values())
    increase_flags = [
        f"bigint({current} > {previous})"
        for previous, current in pairwise(fsi_columns.values())
    ]
    yearly_fsi = array(*fsi_columns.values())
    return pivoted.select(
        "lga",
        total_fsi.alias(FSI),
        slope.alias("slope_per_year"),
        safe_ratio(slope, total_fsi / len(period.years), PERCENT).alias("slope_pct"),
        row_sum(["0L", *increase_flags]).alias("rising_years"),
        (array_position(yearly_fsi, array_max(yearly_fsi)) + period.first - 1).alias(
            "peak_year"
        ),
    )


def period_kpis(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row of period totals.

    FSI is total fatalities plus total hospitalisations, matching the report's KPI cards.
    """
    area_totals = (
        filter_to_period(crashes, settings)
        .groupBy("lga")
        .agg(*sum_aggregates(**BURDEN_MEASURES))
    )
    return area_totals.agg(
        *(
            total(name).alias(name)
            for name in ("crash_count", "fatalities", "hospitalisations")
        ),
        (total("fatalities") + total("hospitalisations")).alias(FSI),
        count_if(is_known("lga")).alias("affected_lgas"),
    )


def headline(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row comparing the latest year with the period's first year, plus the period's top area by FSI."""
    in_period = settings.period.covers()
    in_trend_period = settings.trend_period.covers()
    # Use grouping sets to compute per-year and per-area totals in a single scan.
    totals = (
        crashes.filter(in_period | in_trend_period)
        .groupBy("year_key", "lga")
        .agg(crash_count(), *sum_aggregates(FSI))
        .withColumn("lga", when(in_period, col("lga")))
        .groupingSets([["year_key"], ["lga"]], "year_key", "lga")
        .agg(*sum_aggregates("crash_count", FSI))
    )
    trend_year = when(in_trend_period, col("year_key"))

    def build_change_columns(measure: str, *aliases: str) -> list[Column]:
        latest = max_by(measure, trend_year)
        base = F.max(when(col("year_key") == settings.period.first, col(measure)))
        columns = (latest, base, rounded_ratio(latest - base, base, PERCENT, digits=1))
        return [column.alias(alias) for column, alias in zip(columns, aliases)]

    burden_sort_key = when(isnotnull("lga"), struct(isnull(FSI), -col(FSI), "lga"))
    return totals.agg(
        F.max(trend_year).alias("latest_year"),
        *build_change_columns(FSI, "latest_fsi", "base_fsi", "fsi_change_pct"),
        *build_change_columns(
            "crash_count", "latest_crashes", "base_crashes", "crash_change_pct"
        ),
        F.min(burden_sort_key)["lga"].alias("top_lga"),
    )
