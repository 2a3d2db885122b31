"""The year, location and area dimensions, and the bridge table from crash areas to population data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, raise_error, when

from kerbline.functions.measures import is_complete_year
from kerbline.functions.names import area_match_name, is_known
from kerbline.functions.text import split_codegen_sql
from kerbline.operators.ranking import row_number_by
from kerbline.schemas import AREA, LOCATION_COLUMNS, MATCH_NAME

# Values of completeness_note in the year dimension.
COMPLETE_NOTE = "Complete reporting year in current release"
INCOMPLETE_NOTE = (
    "Incomplete/preliminary reporting year - exclude from like-for-like annual ranking"
)


def dim_year(crashes: DataFrame, last_complete_year: int) -> DataFrame:
    """Build the year dimension: one row per year with a crash, labelled complete or preliminary."""
    complete_flag = is_complete_year(last_complete_year)
    note = when(complete_flag == 1, COMPLETE_NOTE).otherwise(INCOMPLETE_NOTE)
    years = crashes.select("year_key").dropna().distinct()
    return years.withColumns(
        {"is_complete_year": complete_flag, "completeness_note": note}
    )


def location_key() -> Column:
    """Return the surrogate key of a cleaned location: a 64-bit hash of its 14 columns.

    The key is deterministic, so the fact table needs no lookup join and keys are stable across builds.
    Cleaned strings are never empty, so nulls are hashed as empty strings to preserve their column position.
    """
    hash_args = ", ".join(f"coalesce({name}, '')" for name in LOCATION_COLUMNS)
    return expr(split_codegen_sql(f"xxhash64({hash_args})"))


def require_distinct_keys(locations: DataFrame) -> DataFrame:
    """Add a hash collision check that raises at evaluation time if two distinct locations share a key."""
    rows_per_key = count("*").over(Window.partitionBy("location_key"))
    collision_error = raise_error(
        format_string("two locations share the key %d", "location_key")
    )
    return locations.withColumn(
        "location_key",
        when(rows_per_key == 1, col("location_key")).otherwise(collision_error),
    )


def dim_location(crashes: DataFrame) -> DataFrame:
    """Build the location dimension: one keyed row per distinct location, treating nulls as equal."""
    locations = crashes.select(*LOCATION_COLUMNS).distinct()
    return require_distinct_keys(
        locations.select(location_key().alias("location_key"), "*")
    )


def bridge_lga_name(locations: DataFrame) -> DataFrame:
    """Map each known area label in the crash or location rows to its match name, the population join key."""
    # Emit the label as an aggregate expression rather than a grouping key, so that a later join on the match name
    # cannot push the name normalisation below the aggregate, where it would run for every crash.
    labels = (
        locations.groupBy(AREA)
        .agg(when(count("*") > 0, col(AREA)).alias("tmr_lga_name"))
        .drop(AREA)
    )
    return labels.filter(is_known("tmr_lga_name")).withColumn(
        MATCH_NAME, area_match_name("tmr_lga_name")
    )


def build_area_keys(bridge: DataFrame) -> DataFrame:
    """Assign a surrogate key to every bridge label, matched or not. All tables take ``lga_key`` from here."""
    return bridge.select(
        row_number_by(["tmr_lga_name"]).alias("lga_key"),
        col("tmr_lga_name").alias("lga"),
        MATCH_NAME,
    )


def dim_lga(area_keys: DataFrame, population: DataFrame) -> DataFrame:
    """Build the area dimension: keyed areas that have population data, with their official code and name."""
    official_areas = population.groupBy(MATCH_NAME).agg(
        F.min("lga_code_2025").alias("abs_lga_code_2025"),
        F.min("lga_name_2025").alias("abs_lga_name_2025"),
    )
    return area_keys.join(official_areas, MATCH_NAME).drop(MATCH_NAME)
