"""Expose the warehouse tables and analytical views to Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from kerbline.analytics import burden, circumstances, priority, tallies
from kerbline.config import DEFAULTS, Settings
from kerbline.warehouse.build import Warehouse


def build_analytical_views(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the five analytical views. A core-only warehouse has no factor table, so its factor view is skipped."""
    crashes = warehouse.crashes
    area_year_metrics = burden.compute_area_year_metrics(
        crashes, warehouse["fact_lga_population"], settings
    )
    views = {
        "vw_state_yearly_burden": burden.aggregate_state_by_year(
            warehouse["fact_crash"], settings
        ),
        "vw_lga_yearly_burden": area_year_metrics,
        "vw_lga_recent_priority": priority.rank_areas(area_year_metrics, settings),
        "vw_recent_crash_context": circumstances.aggregate_by_circumstance(
            crashes, settings
        ),
    }
    if "fact_crash_factor_profile" in warehouse.tables:
        views["vw_police_region_factor_profile"] = tallies.aggregate_factors_by_year(
            warehouse["fact_crash_factor_profile"]
        )
    return views


def register_views(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Register all tables and views as temporary views in this session and return them by name."""
    dfs_by_name = {**warehouse.tables, **build_analytical_views(warehouse, settings)}
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    return dfs_by_name


def run_sql(
    warehouse: Warehouse,
    statement: str,
    args: Mapping[str, Any] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a SQL statement against the warehouse, binding ``args`` to its ``:name`` parameters."""
    register_views(warehouse, settings)
    return warehouse.spark.sql(statement, args=dict(args or {}))
