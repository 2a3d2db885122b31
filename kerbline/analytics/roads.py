"""Crash analytics for streets, intersections and street networks.

Street names repeat across areas and have inconsistent casing, so streets are keyed by area and lowercase name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    struct,
    to_json,
)

from kerbline.analytics.scope import crash_count, filter_recent_with_area
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.numbers import (
    PERCENT,
    row_sum,
    safe_ratio,
    sum_aggregates,
    total,
)
from kerbline.functions.text import ascii_lower
from kerbline.operators.components import connected_components
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_lookup
from kerbline.operators.profiling import frequent_values
from kerbline.operators.ranking import top_k_per_group, with_ranks
from kerbline.schemas import FSI


def _filter_intersection_crashes(crashes: DataFrame, settings: Settings) -> DataFrame:
    """Return recent crashes at two distinct streets, with the names sorted into ``street_a`` and ``street_b``."""
    street_columns = ascii_lower("crash_street").alias("one"), ascii_lower(
        "crash_street_intersecting"
    ).alias("other")
    return (
        filter_recent_with_area(crashes, settings)
        .filter(isnotnull("crash_street_intersecting"))
        # The generator blocks predicate pushdown, so the names are not lowercased a second time in the filter.
        .select("*", inline(array(struct(*street_columns))))
        .filter(col("one") != col("other"))
        .withColumns(
            {"street_a": least("one", "other"), "street_b": greatest("one", "other")}
        )
    )


def rank_corridors(
    crashes: DataFrame, settings: Settings = DEFAULTS, k: int = 10
) -> DataFrame:
    """Return the top k streets by FSI in each area, with their share of the area's FSI."""
    recent_crashes = filter_recent_with_area(crashes, settings)
    years_with_fsi = row_sum(
        f"max(if(year_key = {year} AND {FSI} > 0, 1L, 0L))"
        for year in settings.period.years
    )
    corridors = (
        recent_crashes.filter(isnotnull("crash_street"))
        .groupBy("lga", ascii_lower("crash_street").alias("street"))
        .agg(
            crash_count(), total(FSI).alias(FSI), years_with_fsi.alias("years_with_fsi")
        )
    )
    return (
        top_k_per_group(
            corridors, ["lga"], [desc(FSI), desc("crash_count"), "street"], k
        )
        .join(recent_crashes.groupBy("lga").agg(total(FSI).alias("area_fsi")), "lga")
        .withColumn("area_share_pct", safe_ratio(FSI, "area_fsi", PERCENT))
        .select(
            "lga",
            "position",
            "street",
            "crash_count",
            FSI,
            "years_with_fsi",
            "area_share_pct",
        )
    )


def rank_intersections(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank intersections with at least one FSI, both statewide and within their area."""
    intersection_keys = ("lga", "loc_suburb", "street_a", "street_b")
    fsi_intersections = (
        _filter_intersection_crashes(crashes, settings)
        .groupBy(*intersection_keys)
        .agg(crash_count(), *sum_aggregates(FSI))
        .filter(col(FSI) > 0)
    )
    return with_ranks(fsi_intersections, FSI, {"state_rank": [], "area_rank": ["lga"]})


def find_high_injury_networks(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each street linked to another by an FSI crash, with its network (connected component) and totals."""
    street_pairs = materialise(
        _filter_intersection_crashes(crashes.filter(col(FSI) > 0), settings)
        .groupBy("lga", "street_a", "street_b")
        .agg(crash_count(), *sum_aggregates(FSI))
    )
    edges = street_pairs.select(
        _street_node_id("street_a").alias("src"),
        _street_node_id("street_b").alias("dst"),
    )
    # Attribute each edge's crashes to street_a only, to avoid double counting in the network totals.
    endpoints = street_pairs.select(
        "lga", col("street_a").alias("street"), "crash_count", FSI
    ).unionByName(
        street_pairs.select("lga", col("street_b").alias("street")),
        allowMissingColumns=True,
    )
    nodes = (
        endpoints.groupBy("lga", "street")
        .agg(*sum_aggregates("crash_count", FSI))
        .withColumn("node", _street_node_id("street"))
    )
    streets = materialise(nodes.join(connected_components(edges), "node").drop("node"))
    networks = streets.groupBy("component").agg(
        F.min("street").alias("network"),
        count("*").alias("network_streets"),
        F.sum("crash_count").alias("network_crashes"),
        F.sum(FSI).alias("network_fsi"),
    )
    return join_lookup(
        streets.select("component", "lga", "street"), networks, ["component"]
    ).drop("component")


def _street_node_id(street_column: str) -> Column:
    """Build a graph node ID from area and street, so that same-named streets in different areas stay distinct."""
    return to_json(array("lga", street_column))


def find_frequent_streets(crashes: DataFrame, error: float = 0.001) -> DataFrame:
    """Return street names whose share of the crashes with a non-null street is at least ``2 * error``."""
    streets = crashes.select(ascii_lower("crash_street").alias("street"))
    return frequent_values(streets, "street", error).toDF(
        "street", "approx_crashes", "total_crashes"
    )
