"""Measure the rank stability of the burden shortlist with bootstrap resampling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from kerbline.analytics.scope import filter_recent_with_area
from kerbline.config import DEFAULTS, Settings
from kerbline.operators.execution import pickle_by_value
from kerbline.operators.ranking import rank_by
from kerbline.schemas import FSI


def rank_stability(
    crashes: DataFrame,
    settings: Settings = DEFAULTS,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each area's probability of being shortlisted, using a Poisson bootstrap of the crashes.

    If each crash has a Poisson(1) weight, n crashes with the same FSI have a combined Poisson(n) weight.
    Resamples can therefore be drawn exactly from each area's small FSI histogram, at a cost that does not grow
    with the number of crashes.
    """
    histograms = (
        filter_recent_with_area(crashes, settings)
        .groupBy("lga", coalesce(FSI, lit(0)).alias("harm"))
        .count()
        .groupBy("lga")
        .agg(
            F.sum(col("harm") * col("count")).alias(FSI),
            sort_array(collect_list(array("harm", "count"))).alias("histogram"),
        )
        .withColumn("seed", shiftrightunsigned(xxhash64("lga", lit(seed)), 1))
    )
    bootstrap_fn = partial(pickle_by_value(_bootstrap_totals), resamples)
    return (
        histograms.mapInPandas(
            bootstrap_fn, f"lga string, {FSI} long, totals array<long>"
        )
        .select("lga", FSI, posexplode("totals").alias("resample", "total"))
        .withColumn("listed", rank_by("total", "resample") <= settings.shortlist_size)
        .groupBy("lga", FSI)
        .agg((count_if("listed") / resamples).alias("shortlist_probability"))
        .select("lga", FSI, rank_by(FSI).alias("burden_rank"), "shortlist_probability")
    )


def _bootstrap_totals(
    resamples: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def sample_totals(histogram: np.ndarray, seed: int) -> np.ndarray:
        fsi_values, counts = np.stack(histogram).T
        return (
            np.random.default_rng(seed).poisson(counts, (resamples, len(counts)))
            @ fsi_values
        )

    for batch in batches:
        yield batch[["lga", FSI]].assign(
            totals=list(map(sample_totals, batch["histogram"], batch["seed"]))
        )
