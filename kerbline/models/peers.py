"""Compare areas using Pareto layers on burden and rate, and peer groups clustered by crash profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from kerbline.analytics.scope import crash_count, filter_complete_years
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import any_positive
from kerbline.functions.names import is_known
from kerbline.operators.clustering import with_cluster
from kerbline.operators.execution import materialise
from kerbline.operators.frontier import with_pareto_layers
from kerbline.schemas import FATALITY, FSI, HOSPITALISED, VULNERABLE_UNIT_COLUMNS

PROFILE_SHARE_COLUMNS = (
    "serious_share",
    "vulnerable_share",
    "truck_share",
    "junction_share",
)


def compute_pareto_layers(rates: DataFrame) -> DataFrame:
    """Assign Pareto layers to ``priority.compute_area_rates`` output. Layer 1 is non-dominated on FSI and rate."""
    return with_pareto_layers(
        materialise(rates.select("lga", FSI, "rate_per_100k")), FSI, "rate_per_100k"
    )


def build_crash_profiles(
    crashes: DataFrame, settings: Settings = DEFAULTS, min_crashes: int = 20
) -> DataFrame:
    """Compute the serious, vulnerable-user, truck and junction shares for known areas with at least ``min_crashes``."""
    conditions = (
        any_positive(FATALITY, HOSPITALISED),
        any_positive(*VULNERABLE_UNIT_COLUMNS),
        any_positive("count_unit_truck"),
        isnotnull("crash_street_intersecting"),
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(PROFILE_SHARE_COLUMNS, conditions)
    ]
    known_area_crashes = filter_complete_years(crashes, settings).filter(
        is_known("lga")
    )
    return (
        known_area_crashes.groupBy("lga")
        .agg(crash_count(), *shares)
        .filter(col("crash_count") >= min_crashes)
    )


def assign_peer_groups(
    profiles: DataFrame, groups: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``peer_group`` to ``build_crash_profiles`` output, using k-means with restarts on standardised shares."""
    return with_cluster(
        materialise(profiles), PROFILE_SHARE_COLUMNS, groups, "peer_group", seed=seed
    )
