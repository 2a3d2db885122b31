"""Spatial summaries of crash points for mapping: grids, hotspots, extents and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
)

from kerbline.analytics.scope import (
    crash_count,
    filter_with_area,
    filter_recent_in_bounds,
)
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import any_positive
from kerbline.functions.numbers import safe_ratio, sum_aggregates
from kerbline.operators.components import connected_components
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_null_safe
from kerbline.operators.sampling import sample_per_group
from kerbline.schemas import CRASH_REF, FATALITY, FSI, LATITUDE, LONGITUDE

# A cell ID is x * _CELL_X_STRIDE + y. Adjacency is symmetric, so the offsets need only cover four of the
# eight neighbours.
_CELL_X_STRIDE = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1)
# The percentile rank error is at most 1 / accuracy of an area's point count.
_PERCENTILE_ACCURACY = 1000


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of the square grid cell containing each crash."""
    return [
        floor(col(LONGITUDE) * cells_per_degree).alias("cell_x"),
        floor(col(LATITUDE) * cells_per_degree).alias("cell_y"),
    ]


def aggregate_by_grid_cell(
    crashes: DataFrame,
    settings: Settings = DEFAULTS,
    levels: Sequence[int] = (1, 8, 64),
) -> DataFrame:
    """Aggregate recent crashes by grid cell at each zoom level. Points are binned once, then rolled up."""
    base_resolution = math.lcm(*levels)
    cells = (
        filter_recent_in_bounds(crashes, settings)
        .groupBy(*grid_cell(base_resolution))
        .agg(crash_count(), *sum_aggregates(FSI, LONGITUDE, LATITUDE))
        .withColumn("cells_per_degree", explode(lit(list(levels)).cast("array<long>")))
    )
    rollup_keys = [
        floor(col(axis) * col("cells_per_degree") / base_resolution).alias(axis)
        for axis in ("cell_x", "cell_y")
    ]
    return cells.groupBy("cells_per_degree", *rollup_keys).agg(
        *sum_aggregates("crash_count", FSI),
        (F.sum(LONGITUDE) / F.sum("crash_count")).alias("mean_longitude"),
        (F.sum(LATITUDE) / F.sum("crash_count")).alias("mean_latitude"),
    )


def find_hotspots(
    crashes: DataFrame,
    settings: Settings = DEFAULTS,
    cells_per_degree: int = 128,
    min_fsi: int = 2,
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_fsi`` each. A cluster's anchor is its cell with the lowest ID."""
    hotspot_cells = materialise(
        filter_recent_in_bounds(crashes, settings)
        .groupBy(*grid_cell(cells_per_degree))
        .agg(crash_count(), *sum_aggregates(FSI))
        .filter(col(FSI) >= min_fsi)
        .withColumn("node", col("cell_x") * _CELL_X_STRIDE + col("cell_y"))
    )
    neighbour_id = explode(
        array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges = hotspot_cells.select(
        col("node").alias("src"), neighbour_id.alias("dst")
    )
    edges = candidate_edges.join(
        hotspot_cells.select(col("node").alias("dst")), "dst", "left_semi"
    )
    return (
        hotspot_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            F.min("cell_x").alias("anchor_x"),
            min_by("cell_y", "node").alias("anchor_y"),
            count("*").alias("cell_count"),
            *sum_aggregates("crash_count", FSI),
            F.max("cell_x").alias("max_x"),
            F.min("cell_y").alias("min_y"),
            F.max("cell_y").alias("max_y"),
        )
        .drop("hotspot")
    )


def compute_map_extent(
    crashes: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate coordinate percentiles per area using mergeable quantile sketches."""
    axes = {"longitude": LONGITUDE, "latitude": LATITUDE}
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(name, fractions, _PERCENTILE_ACCURACY).alias(axis)
        for axis, name in axes.items()
    ]
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<long>"), "coordinates"
    )
    return (
        filter_with_area(crashes)
        .filter((F.abs(LONGITUDE) < math.inf) & (F.abs(LATITUDE) < math.inf))
        .groupBy("lga")
        .agg(count("*").alias("point_count"), *sketches)
        .unpivot(["lga", "point_count"], list(axes), "axis", "coordinates")
        .select("*", explode(percentile_map).alias("percentile", "coordinate"))
        .select("lga", "axis", "percentile", "point_count", "coordinate")
    )


def sample_crash_points(
    crashes: DataFrame, settings: Settings = DEFAULTS, per_area: int = 50, seed: int = 0
) -> DataFrame:
    """Return all recent fatal crashes and a uniform sample of non-fatal crashes per area, with sampling weights."""
    points = filter_recent_in_bounds(crashes, settings).select(
        "lga", CRASH_REF, LONGITUDE, LATITUDE, any_positive(FATALITY).alias("is_fatal")
    )
    non_fatal = points.filter(~col("is_fatal"))
    weight = safe_ratio("count", least("count", lit(per_area)))
    weights = non_fatal.groupBy("lga").count().select("lga", weight.alias("weight"))
    sampled = join_null_safe(
        sample_per_group(non_fatal, ["lga"], per_area, seed), weights, ["lga"]
    )
    return points.filter("is_fatal").withColumn("weight", lit(1.0)).unionByName(sampled)
