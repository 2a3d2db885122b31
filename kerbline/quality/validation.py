"""Integrity checks that must pass before publication, and the resulting data quality report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, inline, when

from kerbline import storage
from kerbline.analytics import priority
from kerbline.analytics.scope import (
    crash_count,
    filter_complete_years,
    filter_with_area,
)
from kerbline.analytics.views import register_views
from kerbline.config import DEFAULTS, Settings
from kerbline.errors import RejectedDataError
from kerbline.functions import rules
from kerbline.functions.measures import fatal_and_serious
from kerbline.functions.numbers import sum_aggregates, total
from kerbline.operators import checks
from kerbline.operators.checks import Check, Expectation
from kerbline.operators.execution import materialise, run_concurrently
from kerbline.schemas import CRASH_REF, FSI, MATCH_NAME
from kerbline.warehouse.build import Warehouse
from kerbline.warehouse.facts import star_join

REPORT_FILE = "data_quality.json"
_REPORT_SCHEMA = "passed boolean, checks array<struct<check_id string, description string, passed boolean, observed string>>"


@dataclass(frozen=True)
class QualityReport:
    """A data quality report stored in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{REPORT_FILE}"

    @property
    def failures(self) -> list[str]:
        """The IDs of the checks that failed."""
        results = storage.read_json(self.spark, self.path)["checks"]
        return [result["check_id"] for result in results if not result["passed"]]

    @property
    def passed(self) -> bool:
        return not self.failures

    def require_pass(self) -> None:
        """Raise ``RejectedDataError`` if any check failed."""
        if failures := self.failures:
            raise RejectedDataError(
                f"failed checks: {', '.join(failures)}; see {self.path}"
            )

    def outcomes(self) -> DataFrame:
        """Return one row per check, with the overall result in ``overall_passed``."""
        report = self.spark.read.json(self.path, _REPORT_SCHEMA, multiLine=True)
        return report.withColumnRenamed("passed", "overall_passed").select(
            inline("checks"), "overall_passed"
        )


def validation_measures(settings: Settings) -> list[Column]:
    """Return the per-year, per-location aggregates that, with the crash count, support every crash fact check except key uniqueness."""
    return [
        F.sum(fatal_and_serious()).alias(FSI),
        count_if(rules.stray_coordinates(settings.bounds)).alias("stray_coordinates"),
        count_if(rules.negative_counts()).alias("negative_counts"),
        count_if(rules.has_total_mismatch()).alias("wrong_totals"),
    ]


def aggregate_validation_measures(
    fact: DataFrame, settings: Settings, *extra_measures: Column
) -> DataFrame:
    """Compute the crash count, ``validation_measures`` and any extra measures per year and location in one scan."""
    grouped = fact.groupBy("year_key", "location_key")
    return materialise(
        grouped.agg(crash_count(), *validation_measures(settings), *extra_measures)
    )


def expect_persistence_within_period(
    area_years: DataFrame, settings: Settings = DEFAULTS
) -> Expectation:
    """Expect no area to be counted in more years than the analysis period contains."""
    counted_years = greatest("years_observed", priority.TOP_TILE_YEARS_COLUMN)
    return checks.expect_no_rows_where(
        priority.compute_persistence(area_years, settings),
        counted_years > len(settings.period.years),
    )


def build_standard_checks(
    warehouse: Warehouse,
    cells: DataFrame,
    source_row_count: int,
    settings: Settings = DEFAULTS,
) -> list[Check]:
    """Build the eleven standard checks. Only one scans the crash fact; the rest rely on the ``validation_measures`` in ``cells``."""
    fact = warehouse["fact_crash"]
    years = warehouse["dim_year"]
    locations = warehouse["dim_location"]
    ranking_input = filter_with_area(
        filter_complete_years(
            star_join(cells.select("year_key", "location_key", FSI), locations),
            settings,
        )
    )
    release_years = settings.release_years
    last_year_flag = F.max(
        when(col("year_key") == release_years.last, col("is_complete_year"))
    )
    latest_population = warehouse["fact_lga_population"].filter(
        col("population_year") == settings.period.last
    )
    return [
        Check(
            "crash_row_count",
            "The fact has as many rows as its source, or as were announced",
            Expectation(cells, total("crash_count"), source_row_count),
        ),
        Check(
            "crash_key_unique",
            "Every crash has a crash reference of its own",
            checks.expect_unique_key(fact, CRASH_REF),
        ),
        Check(
            "year_range",
            f"The crashes span exactly {release_years}",
            checks.expect_range(
                cells, "year_key", release_years.first, release_years.last
            ),
        ),
        Check(
            "year_fk",
            "No crash lacks a row in dim_year",
            checks.expect_referential_integrity(
                cells, years, "year_key", "crash_count"
            ),
        ),
        Check(
            "location_fk",
            "No crash lacks a row in dim_location",
            checks.expect_referential_integrity(
                cells, locations, "location_key", "crash_count"
            ),
        ),
        Check(
            "coordinate_range",
            "No crash lies outside the state",
            Expectation(cells, total("stray_coordinates")),
        ),
        Check(
            "nonnegative_counts",
            "No total, fatality or hospitalised count is below zero",
            Expectation(cells, total("negative_counts")),
        ),
        Check(
            "casualty_component_reconciliation",
            "Each casualty total is the sum of its four parts",
            Expectation(cells, total("wrong_totals")),
        ),
        Check(
            "partial_year_label",
            f"The year {release_years.last} is present and carries the right completeness flag",
            Expectation(
                years,
                last_year_flag,
                int(release_years.last <= settings.last_complete_year),
            ),
        ),
        Check(
            "persistence_max_five",
            f"No area is counted in more years than {settings.period} has",
            expect_persistence_within_period(
                ranking_input.groupBy("year_key", "lga").agg(*sum_aggregates(FSI)),
                settings,
            ),
        ),
        Check(
            "population_lga_match",
            "Every known area has a population row",
            checks.expect_referential_integrity(
                warehouse["bridge_lga_name"], latest_population, MATCH_NAME
            ),
        ),
    ]


def validate_warehouse(
    warehouse: Warehouse,
    source_row_count: int,
    report_folder: str,
    settings: Settings = DEFAULTS,
    extra_checks: Iterable[Check] = (),
    cells: DataFrame | None = None,
) -> QualityReport:
    """Register the views, run all checks without stopping on failure, and write the report.

    Call ``require_pass`` on the result to abort the run before an invalid warehouse is published. If the
    ``validation_measures`` are already aggregated per year and location, pass them as ``cells`` to avoid a scan.
    """
    if cells is None:
        cells = aggregate_validation_measures(warehouse["fact_crash"], settings)
    _, results = run_concurrently(
        warehouse.spark,
        lambda: register_views(warehouse, settings),
        lambda: checks.run_checks(
            [
                *build_standard_checks(warehouse, cells, source_row_count, settings),
                *extra_checks,
            ]
        ),
    )
    report = QualityReport(warehouse.spark, report_folder)
    document = {
        "generated_at_utc": datetime.now(UTC).isoformat(timespec="seconds"),
        "warehouse": warehouse.folder,
        "passed": all(result.passed for result in results),
        "checks": [asdict(result) for result in results],
    }
    storage.write_json(warehouse.spark, report.path, document)
    return report
