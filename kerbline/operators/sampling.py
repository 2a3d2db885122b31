"""Deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from kerbline.operators.ranking import top_k_per_group


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement. Smaller groups are returned in full.

    The sample depends only on row values, not on order or partitioning. Each row draws an exponential arrival
    time from its hash, and the rows with the lowest times are selected. Duplicate rows share a hash but need
    independent draws, so the m copies are counted first and their times generated in order: the i-th gap is
    exponential with rate m - i + 1. Further times are drawn only for rows whose first is among the lowest ``size``.
    """
    columns = df.columns
    uniform = (shiftrightunsigned(xxhash64("_hash", "_draw"), 12) + 0.5) / 2**52
    gap = -log(uniform) / (col("_copies") - col("_draw") + 1)

    distinct = df.groupBy(*columns).agg(count("*").alias("_copies"))
    distinct = distinct.withColumns(
        {"_hash": xxhash64(*columns, lit(seed)), "_draw": lit(1).cast("long")}
    )
    candidates = top_k_per_group(
        distinct.withColumn("_time", gap), group_cols, ["_time", *columns], size
    )

    draws = candidates.withColumn(
        "_draw", explode(sequence("_draw", least("_copies", lit(size))))
    )
    arrivals = draws.withColumn(
        "_time",
        F.sum(gap).over(Window.partitionBy(*group_cols, "position").orderBy("_draw")),
    )
    return top_k_per_group(
        arrivals.drop("position"), group_cols, ["_time", *columns], size
    ).select(*columns)
