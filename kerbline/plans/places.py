"""Jobs for street, intersection and map analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import maps, roads
from kerbline.config import DEFAULTS, Settings
from kerbline.plans import inputs


def corridor_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten streets in each area by fatal and serious casualties."""
    return roads.rank_corridors(inputs.crashes(spark, data_dir, settings), settings)


def intersection_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank intersections with fatal or serious casualties, statewide and within each area."""
    return roads.rank_intersections(inputs.crashes(spark, data_dir, settings), settings)


def high_injury_networks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each area's streets into connected components linked by intersections with fatal or serious casualties."""
    return roads.find_high_injury_networks(
        inputs.crashes(spark, data_dir, settings), settings
    )


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent street names statewide, with an error bound of 0.1% of all crashes."""
    return roads.find_frequent_streets(inputs.crashes(spark, data_dir))


def coordinate_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate recent crash points into square grid cells at three zoom levels."""
    return maps.aggregate_by_grid_cell(
        inputs.crashes(spark, data_dir, settings), settings
    )


def hotspot_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster adjacent high-casualty grid cells into hotspots, regardless of area boundaries."""
    return maps.find_hotspots(inputs.crashes(spark, data_dir, settings), settings)


def approx_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's map centre and extent, robust to outlier coordinates."""
    return maps.compute_map_extent(inputs.crashes(spark, data_dir))


def map_point_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample map points, keeping all fatal crashes and a weighted sample of the rest."""
    return maps.sample_crash_points(inputs.crashes(spark, data_dir, settings), settings)
