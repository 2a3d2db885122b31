"""Jobs that build the full warehouse or individual warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import views
from kerbline.config import DEFAULTS, Settings
from kerbline.ingest.catalogue import require_retrievals
from kerbline.plans import inputs
from kerbline.plans.outcomes import no_rows_if_rejected
from kerbline.quality import screening
from kerbline.schemas import CRASH_REF, FSI, AGGREGATE_SCHEMAS
from kerbline.sources.tables import read_source
from kerbline.warehouse import build, dimensions, facts

# Example ad hoc query across views: compare each area's latest year with its period average and the state total.
LATEST_YEAR_REVIEW = """
SELECT p.lga,
       p.fatal_and_serious_burden_rank,
       p.population_normalised_rank,
       y.fatal_and_serious_casualties AS latest_fsi,
       round(p.fatal_and_serious_casualties / p.years_observed, 2) AS mean_yearly_fsi,
       round(try_divide(100 * y.fatal_and_serious_casualties, s.fatal_and_serious_casualties), 2)
           AS share_of_state_pct
FROM vw_lga_recent_priority p
JOIN vw_lga_yearly_burden y USING (lga)
JOIN vw_state_yearly_burden s USING (year_key)
WHERE year_key = :year
"""


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild all eleven tables, publish them if there are no duplicate keys, and return a per-table summary."""
    sources = inputs.load_warehouse_sources(spark, data_dir, settings)
    retrieval = inputs.retrieval_from_folder(spark, data_dir)
    root = inputs.resolve_output_folder(spark, output, "warehouse")
    return build.build_warehouse(sources, retrieval, root, settings).summary()


def screened_release_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build the warehouse with invalid rows quarantined, and return crash counts by outcome and year."""
    sources = {
        name: read_source(spark, data_dir, name, settings)
        for name in build.CORE_SOURCES
    }
    root = inputs.resolve_output_folder(spark, output, "warehouse")
    return screening.build_screened(
        sources, inputs.retrieval_from_folder(spark, data_dir), root, settings
    ).outcomes()


@no_rows_if_rejected("key string, value string")
def build_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lineage metadata recording the latest valid retrieval and the severity weights."""
    retrievals, _ = inputs.releases(spark, data_dir)
    return build.lineage(spark, require_retrievals(retrievals)[-1], settings.weights)


def dim_year_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the year dimension, which flags each year as complete or preliminary."""
    return dimensions.dim_year(
        inputs.crashes(spark, data_dir), settings.last_complete_year
    )


def dim_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row and surrogate key per distinct location."""
    return dimensions.dim_location(inputs.load_full_crashes(spark, data_dir))


def fact_crash_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the crash fact table: cleaned attributes, dimension keys and the two severity measures."""
    return facts.fact_crash(inputs.load_full_crashes(spark, data_dir, settings))


def population_unpivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the population fact table, with one row per area and year."""
    return inputs.population(spark, data_dir, settings)


def area_name_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table that maps crash area labels to the population join key."""
    return dimensions.bridge_lga_name(inputs.crashes(spark, data_dir))


def _build_area_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.build_area_keys(area_name_bridge(spark, data_dir))


def dim_lga_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the conformed area dimension shared by the crash and population fact tables."""
    return dimensions.dim_lga(
        _build_area_keys(spark, data_dir), inputs.population(spark, data_dir, settings)
    )


def fact_crash_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash with the area key that reporting tools use to join it to population."""
    keyed_crashes = facts.with_area_key(
        inputs.crashes(spark, data_dir), _build_area_keys(spark, data_dir)
    )
    return keyed_crashes.select(CRASH_REF, "year_key", "lga_key", FSI)


def population_keyed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the population by area key and year, for areas that have crashes."""
    return facts.population_by_area(
        _build_area_keys(spark, data_dir), inputs.population(spark, data_dir, settings)
    )


def profile_facts_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five aggregate sources as separate fact tables, and return control totals of the written data."""
    sources = {name: read_source(spark, data_dir, name) for name in AGGREGATE_SCHEMAS}
    fact_tables = build.load_aggregate_facts(
        spark, sources, inputs.resolve_output_folder(spark, output, "tallies")
    )
    return facts.compute_control_totals(fact_tables)


def adhoc_view_sql(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    statement: str = LATEST_YEAR_REVIEW,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad hoc SQL over the tables and the five views. ``:year`` defaults to the last year of the period."""
    params = {"year": settings.period.last, **(args or {})}
    return views.run_sql(
        inputs.warehouse(spark, data_dir, settings), statement, params, settings
    )
