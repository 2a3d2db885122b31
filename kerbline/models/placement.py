"""Impute the area of crashes that were recorded without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    hypot,
    isnull,
    lit,
    sequence,
    when,
)

from kerbline.analytics.maps import grid_cell
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.names import is_known
from kerbline.functions.rules import is_in_bounds
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_lookup
from kerbline.operators.ranking import first_per_group
from kerbline.schemas import CRASH_REF, LATITUDE, LONGITUDE

_CELLS_PER_DEGREE = 64
# Block side lengths in cells. The largest spans the globe, so every point matches at least one training crash.
_BLOCK_SIZES = (1, 4, 16, 128, 32_768)
_CELL_COLUMNS = ("cell_x", "cell_y")
_BLOCK_COLUMNS = ("side", "block_x", "block_y")


def impute_areas(crashes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Predict the area from coordinates for crashes with no known area ('impute') and a holdout year ('test').

    The model is a grid-based nearest-neighbour classifier, trained on crashes with a known area before the last
    complete year. The grid size is bounded by the state's extent, regardless of the number of crashes.
    """
    year = col("year_key")
    holdout_year = settings.last_complete_year
    split = (
        when(~is_known("lga").eqNullSafe(True), "impute")
        .when(year == holdout_year, "test")
        .when(year < holdout_year, "train")
    )
    points = crashes.filter(is_in_bounds(settings.bounds)).select(
        CRASH_REF,
        LONGITUDE,
        LATITUDE,
        split.alias("purpose"),
        "lga",
        *grid_cell(_CELLS_PER_DEGREE),
    )
    is_training = col("purpose") == "train"
    # A single scan yields both the training label counts and the cells to predict, which have a null label.
    label = when(is_training, col("lga")).alias("label")
    cells = materialise(
        points.dropna(subset="purpose").groupBy(*_CELL_COLUMNS, label).count()
    )
    predictions = _find_nearest_labels(
        cells.filter(isnull("label")).select(*_CELL_COLUMNS),
        cells.dropna(subset="label"),
    )
    imputed = join_lookup(points.filter(~is_training), predictions, _CELL_COLUMNS)
    return imputed.drop(*_CELL_COLUMNS).withColumnsRenamed(
        {"lga": "recorded_lga", "label": "predicted_lga"}
    )


def _assign_blocks(cells: DataFrame) -> DataFrame:
    exploded = cells.withColumn("side", explode(lit(list(_BLOCK_SIZES))))
    return exploded.withColumns(
        {f"block_{axis}": floor(col(f"cell_{axis}") / col("side")) for axis in "xy"}
    )


def _find_nearest_labels(query_cells: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Give each query cell the majority label of the nearest block, using the smallest block size with a neighbour."""
    centroids = [
        expr(f"sum(cell_{axis} * count) / sum(count)").alias(f"centre_{axis}")
        for axis in "xy"
    ]
    block_votes = (
        _assign_blocks(label_counts)
        .groupBy(*_BLOCK_COLUMNS, "label")
        .agg(F.sum("count").alias("votes"), *centroids)
    )
    blocks = first_per_group(block_votes, _BLOCK_COLUMNS, [desc("votes"), "label"])

    neighbours = _assign_blocks(query_cells)
    for name in ("block_x", "block_y"):
        neighbours = neighbours.withColumn(
            name, explode(sequence(col(name) - 1, col(name) + 1))
        )
    distance = hypot(col("cell_x") - col("centre_x"), col("cell_y") - col("centre_y"))
    # Spark's size estimates ignore explode, so without the hint it would broadcast the much larger side.
    candidates = neighbours.join(blocks.hint("shuffle_hash"), list(_BLOCK_COLUMNS))
    return first_per_group(
        candidates, _CELL_COLUMNS, ["side", distance, desc("votes"), "label"]
    ).select(*_CELL_COLUMNS, "label")
