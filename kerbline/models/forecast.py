"""Forecast each area's FSI for the last complete year from its earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from kerbline.config import DEFAULTS, Period, Settings
from kerbline.functions.numbers import clamp, round_estimate, total
from kerbline.schemas import FSI

# Exponential decay factor: the weight of each year relative to the following year.
_DECAY = 0.9
# Prior standard deviation of the difference between an area's annual growth rate and the state's.
_GROWTH_PRIOR_STDDEV = 0.025
# Cap on the annual growth rate, so that a few outlier years do not distort the extrapolation.
_MAX_GROWTH = 0.3
_MOMENTS = ("time", "time_squared", "level", "time_level")


def forecast_burden(area_years: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each area's observed FSI in the last complete year and a forecast based only on earlier years.

    The state total is extrapolated with a log-linear fit. Each area is allocated its share of the decay-weighted
    history, adjusted by its own regularised trend. ``area_years`` is the output of ``burden.aggregate_by_area_year``.
    """
    state_window = Window.partitionBy()
    state_weight = F.sum("weight").over(state_window)
    state_means = {
        f"mean_{name}": try_divide(F.sum(name).over(state_window), state_weight)
        for name in _MOMENTS
    }
    expected = coalesce(col("share") * exp(_log_projected_total()), lit(0.0))
    return (
        _weighted_regression_sums(
            area_years,
            Period(settings.release_years.first, settings.last_complete_year),
        )
        .withColumns({"share": try_divide("weight", state_weight), **state_means})
        .select(
            "lga",
            "observed_fsi",
            "previous_fsi",
            round_estimate(expected).alias("expected_fsi"),
        )
        .withColumn("excess_fsi", col("observed_fsi") - col("expected_fsi"))
    )


def _weighted_regression_sums(area_years: DataFrame, period: Period) -> DataFrame:
    """Compute the sufficient statistics of a weighted regression for each area with historical data.

    ``time`` is the offset from the last year, ``level`` is the log of a year's statewide FSI, and ``weight`` is the
    area's decay-weighted FSI before the last year.
    """
    time = col("year_key") - period.last
    level = col("level")
    clipped_fsi = greatest(FSI, lit(0))
    weight = when(time < 0, clipped_fsi * F.pow(lit(_DECAY), -time))
    moments = zip(_MOMENTS, (time, time * time, level, time * level))
    return (
        area_years.filter(period.covers())
        .withColumn(
            "level", log(F.sum(clipped_fsi).over(Window.partitionBy("year_key")))
        )
        .groupBy("lga")
        .agg(
            total(when(time == 0, col(FSI))).alias("observed_fsi"),
            total(when(time == -1, col(FSI))).alias("previous_fsi"),
            F.sum(weight).alias("weight"),
            *(F.sum(weight * value).alias(name) for name, value in moments),
        )
        .dropna(subset="weight")
    )


def _log_projected_total() -> Column:
    """Return the log of the state total at time 0, projected using this area's growth rate."""
    mean_time = col("mean_time")
    mean_level = col("mean_level")
    weight = col("weight")
    variance = col("mean_time_squared") - mean_time * mean_time
    covariance = col("mean_time_level") - mean_time * mean_level
    state_growth = clamp(
        when(variance > 1e-6, covariance / variance).otherwise(0.0),
        -_MAX_GROWTH,
        _MAX_GROWTH,
    )
    # Estimate the area's growth relative to the state's with one Newton step of a ridge-penalised Poisson regression.
    relative_growth = (col("time") - weight * mean_time) / (
        weight * variance + _GROWTH_PRIOR_STDDEV**-2
    )
    relative_growth = clamp(relative_growth, -_MAX_GROWTH, _MAX_GROWTH)
    return (
        mean_level
        - (state_growth + relative_growth) * mean_time
        - relative_growth * relative_growth * variance / 2
    )
