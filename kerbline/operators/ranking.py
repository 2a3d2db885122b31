"""Ranking, row numbering and top-k selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, rank, row_number

from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_null_safe

SortOrder = Sequence[Column | str]


def rank_by(score: Column | str, *group_cols: str) -> Column:
    """Rank by descending score. Ties share a rank and leave gaps; nulls tie for last.

    Each group is sorted in a single task, so use this only for summaries. Use ``with_ranks`` for large tables.
    """
    return (
        rank()
        .over(Window.partitionBy(*group_cols).orderBy(desc_nulls_last(score)))
        .cast("long")
    )


def row_number_by(order_by: SortOrder, *group_cols: str) -> Column:
    """Return 1-based row numbers in the given order. Intended for summary tables."""
    return (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first k rows with their ``position``. Each task keeps only k rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number_by(order_by).alias("position"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first k rows of each group with their ``position``.

    This form lets Spark also apply the limit before the shuffle, so even a skewed group shuffles only k rows
    from each task.
    """
    numbered = df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(col("position") <= k).withColumn(
        "position", col("position").cast("long")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("position")


def with_ranks(
    df: DataFrame, score: str, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add exact descending ranks on a count column without sorting the full table.

    ``rank_specs`` maps each output column to its grouping columns. Ranks are computed from a histogram of the
    scores, which stays small: positive counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    df = materialise(df)
    keys = [
        *dict.fromkeys(
            name for group_cols in rank_specs.values() for name in group_cols
        ),
        score,
    ]

    def rank_within(group_cols: Sequence[str]) -> Column:
        cumulative_count = F.sum("_rows").over(
            Window.partitionBy(*group_cols).orderBy(desc_nulls_last(score))
        )
        tie_count = F.sum("_rows").over(Window.partitionBy(*group_cols, score))
        return cumulative_count - tie_count + 1

    histogram = df.groupBy(*keys).agg(count("*").alias("_rows"))
    ranked = histogram.select(
        *keys,
        *(
            rank_within(group_cols).alias(name)
            for name, group_cols in rank_specs.items()
        ),
    )
    return join_null_safe(df, materialise(ranked), keys, "left")
