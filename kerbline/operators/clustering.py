"""k-means clustering with parallel restarts. Each iteration updates all restarts in a single aggregation."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Coordinates are stored in fixed point so that their sums are deterministic regardless of task order.
_FIXED_POINT_SCALE = 1 << 30
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_col: str,
    restarts: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Add a 1-based cluster ID from the best of ``restarts`` k-means runs on the standardised features.

    No cluster is empty, so there are fewer than k only if there are fewer than k distinct points. ``df`` is scanned
    once per iteration and should be cheap to read. The result does not depend on row order or partitioning.
    """
    point = _standardise_features(df, features)
    points = df.select(point.alias("point"))
    centroids = _init_centroids(points, k, restarts, seed)
    best_centroids = (
        sorted(_run_lloyd_iterations(points, centroids).tolist())
        if centroids.size
        else []
    )
    return df.withColumn(
        output_col, _nearest_cluster(point, _array_literal(best_centroids, depth=2))
    )


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    stat_exprs = (
        when(F.min(name) < F.max(name), struct(avg(name), stddev_pop(name)))
        for name in features
    )

    def standardise(name: str, stats: Sequence[float] | None) -> Column:
        if stats is None:
            return lit(0)
        mean, stddev = (float(f"{value:.9g}") for value in stats)
        return (col(name) - mean) / stddev * _FIXED_POINT_SCALE

    return array(*map(standardise, features, df.agg(*stat_exprs).first())).cast(
        "array<long>"
    )


def _array_literal(values: list, depth: int) -> Column:
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centroids, squared_distance)


def _nearest_cluster(point: Column, centroids: Column) -> Column:
    distances = _squared_distances(point, centroids)
    return array_position(distances, array_min(distances))


def _assign_clusters_per_restart(points: DataFrame, centroids: list) -> DataFrame:
    """Return one row per point and ``restart``, with the nearest ``cluster`` and its squared distance as ``cost``."""
    return (
        points.select(
            "point",
            posexplode(_array_literal(centroids, depth=3)).alias("restart", "centres"),
        )
        .withColumn("distances", _squared_distances(col("point"), col("centres")))
        .withColumn("cost", array_min("distances"))
        .withColumn("cluster", expr("array_position(distances, cost) - 1"))
    )


def _init_centroids(points: DataFrame, k: int, restarts: int, seed: int) -> np.ndarray:
    """Initialise centroids with k-means++, sampling in proportion to cost by taking the smallest exponential key."""
    centroids: list[list] = [[] for _ in range(restarts)]
    for step in range(k):
        uniform = (
            shiftrightunsigned(xxhash64("point", "restart", lit(f"{seed}:{step}")), 12)
            + 0.5
        ) / 2.0**52
        sampling_key = -log(uniform) / coalesce("cost", lit(1.0))
        candidates = _assign_clusters_per_restart(points, centroids).filter(
            "cost IS DISTINCT FROM 0"
        )
        for restart, point in (
            candidates.groupBy("restart").agg(min_by("point", sampling_key)).collect()
        ):
            centroids[restart].append(point)
    return np.array(centroids, float)


def _run_lloyd_iterations(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until all restarts converge. Return the lowest-cost centroids with no empty cluster."""
    restarts, k, dimensions = centroids.shape
    sums = array(*(F.sum(col("point")[axis]) for axis in range(dimensions)))
    best_centroids = centroids[0].copy()
    best_cost = np.inf
    previous_costs = np.full(restarts, np.inf)
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters_per_restart(points, centroids.tolist()).groupBy(
            "restart", "cluster"
        )
        new_centroids = centroids.copy()
        costs = np.full((restarts, k), np.inf)
        for restart, cluster, size, point_sum, cost in clusters.agg(
            count("*"), sums, F.sum("cost")
        ).collect():
            new_centroids[restart, cluster], costs[restart, cluster] = (
                np.divide(point_sum, size),
                cost,
            )
        costs = costs.sum(axis=1).astype(np.float32)
        if costs.min() < best_cost:
            best_centroids = centroids[costs.argmin()]
            best_cost = costs.min()
        if not np.any(costs < previous_costs * (1 - _CONVERGENCE_TOLERANCE)):
            break
        centroids, previous_costs = new_centroids, costs
    return best_centroids
