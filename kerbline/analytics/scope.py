"""Row filters and aggregate expressions shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from kerbline.config import Settings
from kerbline.functions.rules import is_in_bounds


def filter_to_period(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to rows in the ranking period."""
    return df.filter(settings.period.covers())


def filter_complete_years(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to rows in complete reporting years."""
    return df.filter(col("year_key") <= settings.last_complete_year)


def filter_with_area(crashes: DataFrame) -> DataFrame:
    """Filter to crashes with a non-null ``lga``. 'Unknown' is a published label and is kept."""
    return crashes.filter(isnotnull("lga"))


def filter_recent_with_area(crashes: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the crashes used for area rankings: those in the ranking period with a non-null ``lga``."""
    return filter_with_area(filter_to_period(crashes, settings))


def filter_recent_in_bounds(crashes: DataFrame, settings: Settings) -> DataFrame:
    """Filter to crashes in the ranking period with coordinates inside the state's bounds."""
    return filter_to_period(crashes, settings).filter(is_in_bounds(settings.bounds))


def crash_count() -> Column:
    """Return a row count aggregate aliased as ``crash_count``."""
    return expr("count(*) AS crash_count")
