"""Ordered operations that use range partitioning to avoid a single-partition global window."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from kerbline.operators.execution import materialise, get_shuffle_partitions


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[Any]:
    """Return ascending lower bounds that split a numeric key into at most ``num_ranges`` ranges of similar size."""
    fractions = [i / num_ranges for i in range(num_ranges)]
    quantiles = (
        df.agg(percentile_approx(key, fractions, 20 * num_ranges)).first()[0] or []
    )
    # Percentiles are computed as doubles, so large ones can lose precision and not match an actual key value.
    range_minima = df.groupBy(range_partition_id(col(key), quantiles)).agg(F.min(key))
    return sorted(min_key for _, min_key in range_minima.collect())


def range_partition_id(key: Column, boundaries: Sequence[Any]) -> Column:
    """Binary search the sorted ``boundaries`` for the index of the last one <= ``key``, or 0 if there is none."""
    bounds = lit(list(boundaries))
    strides = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(bounds, idx + stride) <= key, idx + stride
        ).otherwise(idx),
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], *group_cols: str
) -> DataFrame:
    """Add a 1-based ``position``, globally or within non-null ``group_cols``. Large groups are sorted in parallel."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
    numbered = materialise(sorted_df.withColumns(id_cols))
    range_stats = numbered.groupBy(*group_cols, "_range").agg(
        count("*").alias("size"), F.max("_at").alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("last")
    joined = numbered.join(
        range_stats.select(*group_cols, "_range", offset.alias("position")),
        [*group_cols, "_range"],
    )
    return joined.withColumn("position", col("position") + col("_at")).drop(
        "_range", "_at"
    )


def with_next_row(df: DataFrame, key: str, output_col: str = "next") -> DataFrame:
    """Add the next row in key order as a struct column, wrapping around from the last row to the first.

    The key must be unique, non-null and numeric. The data is shuffled once. Each range's first row is also copied
    to the previous range, so that ``lead`` works across range boundaries.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bounds = compute_range_boundaries(df, key, num_partitions)
    bucketed = df.select(
        struct("*").alias("row"), range_partition_id(col(key), bounds).alias("range")
    )
    is_range_start = col("row")[key] == get(lit(bounds), col("range"))
    exploded = bucketed.withColumn(
        "visitor", explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
    )
    reassigned = exploded.withColumn(
        "range", pmod(col("range") - col("visitor"), lit(len(bounds) or 1))
    )
    window = Window.partitionBy("range").orderBy("visitor", col("row")[key])
    with_next = reassigned.repartitionById(num_partitions, "range").withColumn(
        "next", lead("row").over(window)
    )
    return with_next.filter(col("visitor") == 0).select(
        "row.*", col("next").alias(output_col)
    )
