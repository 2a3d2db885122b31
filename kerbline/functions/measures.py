"""Per-crash measures. Null counts propagate so that a measure is never understated."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

from kerbline.config import SeverityWeights
from kerbline.functions.numbers import row_sum
from kerbline.schemas import CASUALTY_COMPONENTS, FATALITY, HOSPITALISED

# Warning shown in reports next to an incomplete year.
INCOMPLETE_YEAR_WARNING = "Preliminary/incomplete year - do not compare with full years"


def fatal_and_serious() -> Column:
    """Return the fatal and serious injury (FSI) count: people killed or hospitalised."""
    return row_sum([FATALITY, HOSPITALISED])


def weighted_casualty_terms(weights: SeverityWeights) -> list[str]:
    """Return SQL expressions that multiply each of the four casualty counts by its weight."""
    return [
        f"{weight} * {column}"
        for column, weight in zip(CASUALTY_COMPONENTS, astuple(weights))
    ]


def weighted_burden(weights: SeverityWeights) -> Column:
    """Return the severity-weighted sum of the casualty counts."""
    return row_sum(weighted_casualty_terms(weights))


def any_positive(*columns: str) -> Column:
    """Return whether any of the columns is positive. The result is never null."""
    return greatest(*columns, lit(0)) > 0


def is_complete_year(last_complete_year: int) -> Column:
    """Return 1 if ``year_key`` is a complete reporting year, otherwise 0."""
    return (col("year_key") <= last_complete_year).cast("long")


def incomplete_year_warning(
    last_complete_year: int, year_column: str = "year_key"
) -> Column:
    """Return the warning text for incomplete years, otherwise null."""
    return when(col(year_column) > last_complete_year, INCOMPLETE_YEAR_WARNING)
