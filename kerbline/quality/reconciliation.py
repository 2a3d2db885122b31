"""Reconcile totals across layers and against the publisher's aggregates, and measure each year's coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    expr,
    first,
    isnull,
    lit,
    nullif,
    when,
)

from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import incomplete_year_warning, is_complete_year
from kerbline.functions.numbers import PERCENT, safe_ratio, total
from kerbline.functions.text import strip_to_null
from kerbline.operators.reshaping import explode_variants, union_with_label
from kerbline.schemas import (
    AREA,
    CASUALTY_TOTAL,
    FATALITY,
    HOSPITALISED,
    AGGREGATE_COUNT_COLUMNS,
)

# Month names as they appear in the crash data.
MONTHS = "January February March April May June July August September October November December".split()

# Maps each reconciled measure to its column in the yearly area view.
_MEASURES = {
    "crashes": "crash_count",
    "fatalities": "fatalities",
    "hospitalisations": "hospitalisations",
    "all_casualties": "all_casualties",
}


def _aggregate_crash_totals(
    df: DataFrame, year_column: str, exclusion_reason: Column
) -> DataFrame:
    return df.groupBy(
        col(year_column).alias("year_key"), exclusion_reason.alias("exclusion")
    ).agg(
        count("*").alias("crash_count"),
        F.sum(FATALITY).alias("fatalities"),
        F.sum(HOSPITALISED).alias("hospitalisations"),
        F.sum(CASUALTY_TOTAL).alias("all_casualties"),
    )


def reconcile_layers(
    source: DataFrame,
    fact: DataFrame,
    area_view: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each layer's total and the area view's expected exclusions, per year and measure.

    A non-zero ``unexplained`` value means data was dropped or duplicated between layers.
    """
    exclusion_reason = when(
        isnull("crash_year") | (col("crash_year") > settings.last_complete_year), "year"
    ).when(strip_to_null(AREA).isNull(), "area")
    no_exclusion = lit(None).cast("string")
    layers = {
        "source": _aggregate_crash_totals(source, "crash_year", exclusion_reason),
        "fact": _aggregate_crash_totals(fact, "year_key", no_exclusion),
        "area_view": area_view.select(
            "year_key", no_exclusion.alias("exclusion"), *_MEASURES.values()
        ),
    }

    def sum_amount_where(column: str, value: str) -> Column:
        return total(when(col(column) == value, col("amount")))

    amounts = explode_variants(
        "measure",
        {measure: {"amount": column} for measure, column in _MEASURES.items()},
    )
    return (
        union_with_label(layers, "layer")
        .select("layer", "year_key", "exclusion", amounts)
        .groupBy("year_key", "measure")
        .agg(
            *(
                sum_amount_where("layer", layer).alias(f"{layer}_total")
                for layer in layers
            ),
            *(
                sum_amount_where("exclusion", reason).alias(f"excluded_for_{reason}")
                for reason in ("year", "area")
            ),
        )
        .withColumn(
            "unexplained",
            expr(
                "source_total - area_view_total - excluded_for_year - excluded_for_area"
            ),
        )
    )


def reconcile_tallies(
    crashes: DataFrame, aggregate_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each cleaned aggregate table with the crash records at their common grain: year and police region."""
    grain = ("year_key", "police_region")
    zero = lit(0).cast("long")
    crash_totals = crashes.groupBy(
        "year_key", col("loc_police_region").alias("police_region")
    ).agg(
        count("*").alias("count_crashes"), F.sum(CASUALTY_TOTAL).alias("casualty_count")
    )
    comparison_columns = {
        name: {"published": zero, "counted": AGGREGATE_COUNT_COLUMNS[name]}
        for name in aggregate_tables
    }
    published_counts = {
        name: df.select(
            "crash_year", "crash_police_region", AGGREGATE_COUNT_COLUMNS[name], zero
        ).toDF(*grain, "published", "counted")
        for name, df in aggregate_tables.items()
    }
    return (
        union_with_label(published_counts, "logical_name")
        .unionByName(
            crash_totals.select(
                *grain, explode_variants("logical_name", comparison_columns)
            )
        )
        .groupBy("logical_name", *grain)
        .agg(
            total("published").alias("published_total"),
            total("counted").alias("crash_level_total"),
        )
        .withColumn("difference", col("published_total") - col("crash_level_total"))
        .withColumn(
            "difference_pct", safe_ratio("difference", "crash_level_total", PERCENT)
        )
    )


def compute_year_coverage(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each year's month coverage and the prior year's crash count up to the same month."""
    month = nullif(array_position(lit(MONTHS), col("crash_month")), lit(0))
    monthly = (
        crashes.dropna(subset="year_key")
        .groupBy("year_key", "crash_month")
        .count()
        .withColumn("month", month)
    )
    cumulative_counts = array(
        *(
            total(when(col("month") <= end_month, col("count")))
            for end_month in range(1, 13)
        )
    )
    yearly = monthly.groupBy("year_key").agg(
        F.sum("count").alias("crash_count"),
        count("month").alias("months_reported"),
        F.max("month").alias("last_month"),
        cumulative_counts.alias("through_month"),
    )
    prior_year_counts = first("through_month").over(
        Window.orderBy("year_key").rangeBetween(-1, -1)
    )
    return yearly.select(
        "year_key",
        is_complete_year(settings.last_complete_year).alias("is_complete_year"),
        "crash_count",
        element_at("through_month", 12).alias("dated_crashes"),
        "months_reported",
        "last_month",
        element_at(prior_year_counts, col("last_month").cast("int")).alias(
            "prior_year_same_months"
        ),
        incomplete_year_warning(settings.last_complete_year).alias("warning"),
    )
