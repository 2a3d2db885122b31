"""Analysis parameters. The defaults describe the 2001-2025 release."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, is_dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)

    def covers(self, column: str = "year_key") -> Column:
        """Return a range filter on the year column that supports predicate pushdown."""
        return expr(f"{column} BETWEEN {self.first:d} AND {self.last:d}")


@dataclass(frozen=True)
class SeverityWeights:
    """Weights for the four casualty outcomes. They define a prioritisation scenario, not a valuation."""

    fatality: int = 20
    hospitalised: int = 5
    medical: int = 2
    minor: int = 1

    def __post_init__(self) -> None:
        if not all(isinstance(weight, int) for weight in astuple(self)):
            raise ValueError("severity weights must be whole numbers")


@dataclass(frozen=True)
class Bounds:
    """The state's bounding box in degrees, with inclusive edges."""

    west: float = 137.0
    east: float = 154.0
    south: float = -30.0
    north: float = -9.0


@dataclass(frozen=True)
class PopulationSource:
    """Publisher and licence metadata for the population estimates. The defaults are placeholders."""

    publisher: str = "Example Statistics Office"
    dataset: str = "regional-population"
    url: str = "https://stats.opendata.example/population"
    license: str = "Example Attribution Terms"


@dataclass(frozen=True)
class Settings:
    """Configuration that varies by release, state or policy.

    Attributes:
        release_years: the years a release must span, and for which population is read.
        last_complete_year: later years are stored but excluded from comparisons.
        period: the recent years over which areas are ranked.
        trend_period: the years shown in trends.
        weights: weights for the severity-weighted burden.
        bounds: coordinates outside this bounding box are invalid.
        state_code: the state's code in the population service.
        tiles: the number of burden quantile buckets that each year's areas are split into.
        shortlist_size: the length of each area shortlist.
        min_fsi: the minimum FSI count for a rate to be stable enough to shortlist.
        header_map: maps source column names to expected ones where the publisher has renamed a header.
        population_source: the attribution written to population manifests.
    """

    release_years: Period = Period(2001, 2025)
    last_complete_year: int = 2024
    period: Period = Period(2020, 2024)
    trend_period: Period = Period(2015, 2024)
    weights: SeverityWeights = SeverityWeights()
    bounds: Bounds = Bounds()
    state_code: int = 3
    tiles: int = 5
    shortlist_size: int = 20
    min_fsi: int = 100
    header_map: Mapping[str, str] = field(default_factory=dict)
    population_source: PopulationSource = PopulationSource()

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, such as ``{"weights": {"fatality": 100}}``."""
        values = {}
        for name, value in overrides.items():
            current = getattr(self, name, None)
            values[name] = replace(current, **value) if is_dataclass(current) else value
        return replace(self, **values)


DEFAULTS = Settings()
