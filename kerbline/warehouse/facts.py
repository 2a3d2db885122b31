"""The crash, population and aggregate fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbline.config import SeverityWeights
from kerbline.functions.measures import fatal_and_serious, weighted_burden
from kerbline.functions.names import area_match_name, population_match_name
from kerbline.operators.cleaning import clean_values
from kerbline.operators.joins import join_lookup
from kerbline.operators.reshaping import union_with_label, unpivot_years
from kerbline.schemas import (
    AREA,
    CASUALTY_TOTAL,
    CRASH_REF,
    CRASH_SCHEMA,
    ESTIMATE,
    ESTIMATE_PREFIX,
    FSI,
    LOCATION_COLUMNS,
    MATCH_NAME,
    WEIGHTED_BURDEN,
)
from kerbline.warehouse.dimensions import location_key

# Maps each pre-aggregated source to its fact table.
AGGREGATE_FACTS = {
    "road_casualties": "fact_road_casualty_profile",
    "driver_demographics": "fact_driver_profile",
    "restraint_helmet_use": "fact_restraint_helmet",
    "vehicle_types": "fact_vehicle_profile",
    "crash_factors": "fact_crash_factor_profile",
}

_ATTRIBUTE_COLUMNS = [
    name
    for name in CRASH_SCHEMA.names
    if name not in (CRASH_REF, "crash_year", *LOCATION_COLUMNS)
]


def with_measures(cleaned_df: DataFrame, weights: SeverityWeights) -> DataFrame:
    """Add ``year_key``, ``lga``, FSI and the weighted burden to cleaned crash rows."""
    return cleaned_df.withColumns(
        {
            "year_key": col("crash_year"),
            "lga": col(AREA),
            FSI: fatal_and_serious(),
            WEIGHTED_BURDEN: weighted_burden(weights),
        }
    )


def prepare_crash_records(
    raw_df: DataFrame, weights: SeverityWeights = SeverityWeights()
) -> DataFrame:
    """Clean raw crash rows and add measures, producing the input to all analytics. Supports streaming DataFrames."""
    return with_measures(clean_values(raw_df), weights)


def fact_crash(crashes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the crash fact: one row per record, with a surrogate key replacing the 14 location columns."""
    key = location_key().alias("location_key")
    return crashes.select(
        CRASH_REF,
        "year_key",
        key,
        *_ATTRIBUTE_COLUMNS,
        FSI,
        WEIGHTED_BURDEN,
        *extra_columns,
    )


def star_join(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Join the crash fact to the location dimension to produce denormalised crash records."""
    return fact.join(dim_location, "location_key").withColumn("lga", col(AREA))


def with_area_key(crashes: DataFrame, area_keys: DataFrame) -> DataFrame:
    """Add ``lga_key`` from the output of ``build_area_keys``; it is null for a null or 'Unknown' area."""
    return join_lookup(crashes, area_keys.select("lga", "lga_key"), ["lga"])


def with_match_name(wide_population: DataFrame) -> DataFrame:
    """Add the match name to the wide population table."""
    return wide_population.withColumn(
        MATCH_NAME, population_match_name("lga_name_2025")
    )


def build_population_fact(wide_population: DataFrame) -> DataFrame:
    """Build the population fact: one row per area and year, including null estimates."""
    return unpivot_years(
        with_match_name(wide_population), ESTIMATE_PREFIX, "population_year", ESTIMATE
    )


def _deduplicate_estimates(population: DataFrame) -> DataFrame:
    """Keep the largest estimate per match name and year, so that duplicate names cannot cause join fan-out."""
    grouped = population.groupBy(MATCH_NAME, col("population_year").alias("year_key"))
    return grouped.agg(F.max(ESTIMATE).alias(ESTIMATE))


def join_population(area_years: DataFrame, population: DataFrame) -> DataFrame:
    """Left join population estimates to rows with ``lga`` and ``year_key``. Unmatched areas get a null estimate."""
    keyed_df = area_years.withColumn(MATCH_NAME, area_match_name("lga"))
    return keyed_df.join(
        _deduplicate_estimates(population), [MATCH_NAME, "year_key"], "left"
    ).drop(MATCH_NAME)


def population_by_area(
    areas: DataFrame, population: DataFrame, key: str = "lga_key"
) -> DataFrame:
    """Return yearly estimates for the areas whose match name has population data, identified by ``key``."""
    return areas.join(_deduplicate_estimates(population), MATCH_NAME).select(
        key, "year_key", ESTIMATE
    )


def compute_control_totals(aggregate_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, crash and casualty totals for each aggregate table by year, police region and severity."""

    def conform_schema(df: DataFrame) -> DataFrame:
        if "count_crashes" in df.columns:
            value_columns = ("crash_severity", "count_crashes", CASUALTY_TOTAL)
        else:
            value_columns = (
                "casualty_severity",
                lit(None).cast("long"),
                "casualty_count",
            )
        return df.select(*grain, *value_columns).toDF(
            *grain, "severity", "crashes", "casualties"
        )

    grain = ("crash_year", "crash_police_region")
    return (
        union_with_label(
            {name: conform_schema(df) for name, df in aggregate_tables.items()},
            "logical_name",
        )
        .groupBy("logical_name", *grain, "severity")
        .agg(
            count("*").alias("row_count"),
            F.sum("crashes").alias("crashes"),
            F.sum("casualties").alias("casualties"),
        )
    )
