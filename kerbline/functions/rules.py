"""Row-level validation rules for crash records, shared by checks, screening and monitoring.

A rule is true when a record violates it. A missing value is not a violation, so a rule may also be null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, least, lit, nanvl

from kerbline.config import Bounds
from kerbline.functions.numbers import row_sum
from kerbline.schemas import (
    CASUALTY_COMPONENTS,
    CASUALTY_TOTAL,
    FATALITY,
    HOSPITALISED,
    LATITUDE,
    LONGITUDE,
)


def is_in_bounds(bounds: Bounds) -> Column:
    """Return whether the crash is inside the bounding box. NaN coordinates are treated as null."""
    longitude, latitude = (nanvl(column, lit(None)) for column in (LONGITUDE, LATITUDE))
    return longitude.between(bounds.west, bounds.east) & latitude.between(
        bounds.south, bounds.north
    )


def stray_coordinates(bounds: Bounds) -> Column:
    """Flag records with either coordinate outside the bounding box."""
    return ~is_in_bounds(bounds)


def negative_counts() -> Column:
    """Flag records with a negative total, fatality or hospitalised count."""
    return least(CASUALTY_TOTAL, FATALITY, HOSPITALISED) < 0


def component_sum() -> Column:
    """Return the expected casualty total: the sum of its components."""
    return row_sum(CASUALTY_COMPONENTS)


def has_total_mismatch() -> Column:
    """Flag records whose published total differs from the sum of its components."""
    return col(CASUALTY_TOTAL) != component_sum()


def monitored_rule_violations(bounds: Bounds) -> dict[str, Column]:
    """Return the violation conditions, keyed by the metric names used in data quality monitoring."""
    return {
        "null_years": isnull("crash_year"),
        "stray_coordinates": stray_coordinates(bounds),
        "negative_counts": negative_counts(),
        "wrong_totals": has_total_mismatch(),
    }
