"""Confidence intervals and shrinkage for per-capita rates. ``rates`` is ``priority.compute_area_rates`` output."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, log1p, sqrt, when

from kerbline.functions.numbers import PER_100K, log_gamma, safe_ratio
from kerbline.operators.execution import materialise
from kerbline.schemas import FSI, PERSON_YEARS

SHAPE_RANGE = (0.01, 10_000.0)
_GRID_SIZE = 65
_GRID_REFINEMENTS = 4
_MAX_ITERATIONS = 100


def compute_confidence_intervals(rates: DataFrame, z: float = 1.96) -> DataFrame:
    """Add each rate's Poisson score interval and flag whether it lies 'above' or 'below' the pooled rate."""

    def score_bound(sign: int) -> Column:
        return safe_ratio(
            F.pow(sqrt(col(FSI) + z * z / 4) + sign * z / 2, 2), PERSON_YEARS, PER_100K
        )

    global_window = Window.partitionBy()
    interval_columns = {
        "lower_per_100k": when(col(FSI) == 0, 0.0).otherwise(score_bound(-1)),
        "upper_per_100k": score_bound(1),
        "pooled_rate": safe_ratio(
            F.sum(FSI).over(global_window),
            F.sum(PERSON_YEARS).over(global_window),
            PER_100K,
        ),
    }
    verdict = (
        when(col("lower_per_100k") > col("pooled_rate"), "above")
        .when(col("upper_per_100k") < col("pooled_rate"), "below")
        .otherwise("unclear")
    )
    return (
        rates.filter(col(FSI) >= 0)
        .withColumns(interval_columns)
        .withColumn("verdict", verdict)
    )


def compute_empirical_bayes_rates(rates: DataFrame) -> DataFrame:
    """Compute empirical Bayes rates, shrinking areas with smaller populations more strongly towards the prior mean."""
    area_counts = materialise(
        rates.filter(col(FSI) >= 0).select("lga", FSI, PERSON_YEARS)
    )
    prior_mean, shape = (
        lit(float(f"{value:.10g}")) for value in _fit_prior(area_counts)
    )
    posterior_mean = (
        prior_mean
        * (col(FSI) + shape)
        / (prior_mean * col(PERSON_YEARS) / PER_100K + shape)
    )
    return area_counts.withColumns(
        {
            "prior_rate": prior_mean,
            "prior_shape": shape,
            "shrunken_rate": posterior_mean,
        }
    )


def _fit_prior(areas: DataFrame) -> tuple[float, float]:
    """Return the mean and shape of the gamma prior that maximises the negative binomial likelihood.

    A single aggregation computes the log-likelihood over all areas for a grid of shapes, along with a Newton step for
    each shape's log mean. Once the means converge, the grid is refined around the best shape.
    """
    pooled_rate = areas.agg(
        safe_ratio(F.sum(FSI), F.sum(PERSON_YEARS), PER_100K)
    ).first()[0]
    if not pooled_rate:
        return 0.0, SHAPE_RANGE[1]

    count, shape = col(FSI), col("shape")
    expected = col("mean") * col(PERSON_YEARS) / PER_100K
    gamma_terms = log_gamma(count + shape) - log_gamma(shape)
    log_likelihood = F.sum(
        gamma_terms - shape * log1p(expected / shape) - count * log1p(shape / expected)
    )
    gradient = F.sum((count - expected) / (shape + expected))
    curvature = F.sum(expected * (shape + count) / (shape + expected) ** 2)

    shapes = np.geomspace(*SHAPE_RANGE, _GRID_SIZE)
    means = np.full(_GRID_SIZE, pooled_rate)
    for _ in range(_GRID_REFINEMENTS):
        for iteration in range(_MAX_ITERATIONS):
            grid = from_json(
                lit(_grid_to_json(shapes, means)),
                "array<struct<shape: double, mean: double>>",
            )
            grid_stats = (
                areas.select("*", inline(grid))
                .groupBy("shape")
                .agg(log_likelihood, gradient / curvature)
            )
            _, log_likelihoods, steps = np.array(sorted(grid_stats.collect())).T
            # Clip the Newton steps to a decaying bound so that they cannot oscillate indefinitely.
            means = means * np.exp(np.clip(steps, -(0.95**iteration), 0.95**iteration))
            if np.abs(steps).max() < 1e-7:
                break
        best_index = log_likelihoods.argmax()
        best_params = means[best_index], shapes[best_index]
        refined_shapes = np.geomspace(
            shapes[max(best_index - 1, 0)],
            shapes[min(best_index + 1, _GRID_SIZE - 1)],
            _GRID_SIZE,
        )
        shapes, means = refined_shapes, np.interp(refined_shapes, shapes, means)
    return best_params


def _grid_to_json(shapes: np.ndarray, means: np.ndarray) -> str:
    return json.dumps(
        [{"shape": shape, "mean": mean} for shape, mean in zip(shapes, means)]
    )
