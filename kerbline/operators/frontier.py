"""Pareto layers (non-dominated sorting) on two metrics, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from kerbline.operators.execution import materialise, materialise_and_count
from kerbline.operators.ranges import with_row_numbers
from kerbline.operators.reshaping import union_all


def with_pareto_layers(
    df: DataFrame, x_col: str, y_col: str, points_per_range: int = 4096
) -> DataFrame:
    """Add each row's Pareto ``layer`` (1 if non-dominated) and ``beaten_by``, the number of rows that dominate it.

    A row dominates another if it is at least as high on both metrics and strictly higher on one. Both metrics must
    be non-null. Distinct points are sorted in descending order, so a point is dominated by exactly those earlier
    points with an equal or greater ``y_col``.
    """
    distinct = df.groupBy(x_col, y_col).agg(count("*").alias("copies"))
    points, num_points = materialise_and_count(
        with_row_numbers(distinct, [desc(x_col), desc(y_col)])
    )
    ordered = points.select(
        "position", "copies", col(y_col).cast("double").alias("height")
    )
    stats = _assign_layers(ordered, num_points, points_per_range).join(
        _count_dominating_points(ordered, num_points), "position"
    )
    point_stats = points.join(stats, "position").select(
        x_col, y_col, "layer", "beaten_by"
    )
    return df.join(point_stats, [x_col, y_col]).select(
        *df.columns, "layer", "beaten_by"
    )


def _assign_layers(points: DataFrame, num_points: int, range_size: int) -> DataFrame:
    """Assign layers one position range at a time, carrying forward only each layer's maximum ``height``."""

    def update_state(state: Column, height: Column) -> Column:
        depth = size(F.filter(state.tops, lambda layer_max: layer_max >= height))
        maxima = concat(
            F.slice(state.tops, 1, depth),
            array(height),
            F.slice(state.tops, depth + 2, num_points),
        )
        return struct(
            maxima.alias("tops"), concat(state.layers, array(depth + 1)).alias("layers")
        )

    layer_dfs = []
    prev_maxima = points.sparkSession.range(1).select(
        array().cast("array<double>").alias("tops")
    )
    for start in range(1, max(num_points, 1) + 1, range_size):
        range_points = points.filter(
            col("position").between(start, start + range_size - 1)
        )
        collected = (
            range_points.select(struct("position", "height").alias("point"))
            .unionByName(prev_maxima, True)
            .agg(
                sort_array(collect_list("point"))["height"].alias("heights"),
                first("tops", True).alias("tops"),
            )
        )
        state = aggregate(
            "heights",
            expr("struct(tops, CAST(array() AS ARRAY<INT>) AS layers)"),
            update_state,
        )
        result = materialise(collected.select(state.alias("state")))
        prev_maxima = result.select("state.tops")
        layers = result.select(posexplode("state.layers"))
        layer_dfs.append(
            layers.select(
                (layers.pos + start).alias("position"),
                layers.col.cast("long").alias("layer"),
            )
        )
    return union_all(layer_dfs)


def _count_dominating_points(points: DataFrame, num_points: int) -> DataFrame:
    """Count the rows that dominate each point, as in merge-sort inversion counting.

    Any two positions fall in opposite halves of exactly one aligned block, so each pair is counted once.
    """
    exploded = points.withColumn(
        "level", explode(sequence(lit(0), lit(num_points.bit_length())))
    )
    half_id = expr("shiftright(position, level)")
    block_window = Window.partitionBy("level", shiftright(half_id, 1)).orderBy(
        desc("height")
    )
    left_half_count = F.sum(when(half_id % 2 == 0, col("copies")).otherwise(0)).over(
        block_window
    )
    level_counts = exploded.select(
        "position", (half_id % 2 * left_half_count).alias("beaten_by")
    )
    return level_counts.groupBy("position").agg(F.sum("beaten_by").alias("beaten_by"))
