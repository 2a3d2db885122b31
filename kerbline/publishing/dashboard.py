"""Write and read the JSON document that the dashboard loads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, inline, posexplode

from kerbline import storage
from kerbline.analytics import burden, priority, tallies
from kerbline.config import DEFAULTS, Settings
from kerbline.operators.execution import collect_summary, materialise, run_concurrently
from kerbline.operators.reshaping import explode_variants
from kerbline.schemas import FSI
from kerbline.warehouse.build import Warehouse

DASHBOARD_FILE = "summary.json"


class _ChartSpec(NamedTuple):
    """Names of the label and value fields for a dashboard section's chart."""

    label: str
    value: str


_CHART_SPECS = {
    "statewide_trend": _ChartSpec("year_key", FSI),
    "top_burden_lgas": _ChartSpec("lga", FSI),
    "top_rate_lgas_min_100_fsi": _ChartSpec("lga", priority.ANNUAL_RATE_COLUMN),
    "police_region_factor_profile": _ChartSpec("police_region", "crash_count"),
}


def _build_metadata(settings: Settings) -> dict[str, str]:
    return {
        "analysis_period": f"{settings.period} complete years",
        "population_denominator": "Estimated residents, added up by year; rates are per 100,000 person-years",
        "rate_caveat": "Residents do not measure traffic, so a rate shows burden and not the risk of a trip.",
        "low_count_rule": f"Areas with under {settings.min_fsi} fatal and serious casualties are not ranked by rate.",
    }


def write_dashboard(
    warehouse: Warehouse, folder: str, settings: Settings = DEFAULTS
) -> None:
    """Write the dashboard JSON to ``folder``, overwriting any existing file."""

    def collect_trend() -> list[dict]:
        return collect_summary(
            burden.get_recent_trend(
                burden.aggregate_state_by_year(warehouse["fact_crash"], settings),
                settings,
            )
        )

    def collect_shortlists() -> list[list[dict]]:
        area_years = burden.compute_area_year_metrics(
            warehouse.crashes, warehouse["fact_lga_population"], settings
        )
        ranked_areas = materialise(priority.rank_areas(area_years, settings))
        shortlist_dfs = (
            priority.shortlist_by_burden(ranked_areas, settings),
            priority.shortlist_by_rate(ranked_areas, settings),
        )
        return [collect_summary(df.orderBy("position")) for df in shortlist_dfs]

    def collect_region_factors() -> list[dict]:
        shares = tallies.compute_period_factor_shares(
            tallies.aggregate_factors_by_year(warehouse["fact_crash_factor_profile"]),
            settings,
        )
        return collect_summary(
            shares.orderBy(desc_nulls_last("crash_count"), "police_region")
        )

    trend, shortlists, region_factors = run_concurrently(
        warehouse.spark, collect_trend, collect_shortlists, collect_region_factors
    )
    document = {
        "metadata": _build_metadata(settings),
        **dict(zip(_CHART_SPECS, [trend, *shortlists, region_factors])),
    }
    storage.write_json(warehouse.spark, f"{folder}/{DASHBOARD_FILE}", document)


def _read_dashboard(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.json(f"{folder}/{DASHBOARD_FILE}", schema, multiLine=True)


def read_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chart points from the dashboard JSON: one ``label`` and ``value`` per section and position."""
    schema = ", ".join(
        f"{section} array<struct<{chart.label} string, {chart.value} double>>"
        for section, chart in _CHART_SPECS.items()
    )
    sections = {
        name: {"points": col(name).cast("array<struct<label string, value double>>")}
        for name in _CHART_SPECS
    }
    return (
        _read_dashboard(spark, folder, schema)
        .select(explode_variants("section", sections))
        .select("section", posexplode("points").alias("index", "point"))
        .select("section", (col("index").cast("long") + 1).alias("position"), "point.*")
    )


def read_published_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Read the burden shortlist from the dashboard JSON in ``folder``."""
    area_schema = (
        f"position long, lga string, fatalities long, hospitalisations long, {FSI} long"
    )
    return _read_dashboard(
        spark, folder, f"top_burden_lgas array<struct<{area_schema}>>"
    ).select(inline("top_burden_lgas"))
