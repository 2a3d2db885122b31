"""Statistical estimation jobs: uncertainty, smoothed rates, peer groups and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import priority
from kerbline.config import DEFAULTS, Settings
from kerbline.models import forecast, peers, placement, rates, severity, stability
from kerbline.plans import inputs


def _load_area_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the areas that have a per-capita rate."""
    return priority.compute_area_rates(
        inputs.area_years(spark, data_dir, settings), settings
    )


def rate_confidence_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a confidence interval for each area's rate and flag significant differences from the pooled rate."""
    return rates.compute_confidence_intervals(
        _load_area_rates(spark, data_dir, settings)
    )


def shrunken_area_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stabilise the rates of low-count areas by empirical Bayes shrinkage toward a prior fitted on all areas."""
    return rates.compute_empirical_bayes_rates(
        _load_area_rates(spark, data_dir, settings)
    )


def priority_frontier_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign areas to Pareto layers on burden and rate, without weighting either metric."""
    return peers.compute_pareto_layers(_load_area_rates(spark, data_dir, settings))


def area_peer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster areas with similar crash profiles for peer comparison."""
    return peers.assign_peer_groups(
        peers.build_crash_profiles(inputs.crashes(spark, data_dir, settings), settings)
    )


def rank_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each area's probability of being on the burden shortlist under random variation."""
    return stability.rank_stability(inputs.crashes(spark, data_dir, settings), settings)


def unknown_area_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing crash areas and evaluate the imputation on a held-out year."""
    return placement.impute_areas(inputs.crashes(spark, data_dir, settings), settings)


def severity_mix_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the share of serious crashes in each context, alongside the observed share in the latest years."""
    return severity.predict_severity_mix(
        inputs.crashes(spark, data_dir, settings), settings
    )


def expected_area_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each area's latest year with its history to distinguish a spike from a sustained level."""
    return forecast.forecast_burden(
        inputs.load_area_totals(spark, data_dir, settings), settings
    )
