"""Predict the probability that a crash is fatal or serious, given its context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, isnotnull, log

from kerbline.analytics.scope import filter_complete_years
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import any_positive
from kerbline.functions.numbers import clamp, round_estimate, sum_aggregates
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_null_safe
from kerbline.operators.reshaping import explode_variants
from kerbline.schemas import CONTEXT_COLUMNS, FSI, VULNERABLE_UNIT_COLUMNS

FACTORS = (*CONTEXT_COLUMNS, "vulnerable_user")
# Prior weights, as pseudo-counts of crashes, for smoothing the per-label and per-context estimates.
_LABEL_PRIOR_WEIGHT = 20
_CONTEXT_PRIOR_WEIGHT = 50
# Lower bound on the predicted probability of either outcome.
_MIN_SHARE = 1e-6


def _log_odds(share: Column) -> Column:
    return log(share / (1 - share))


def _smoothed_share(prior: Column, weight: int) -> Column:
    return (col("seen_serious") + weight * prior) / (col("seen") + weight)


def predict_severity_mix(
    crashes: DataFrame, settings: Settings = DEFAULTS, test_years: int = 2
) -> DataFrame:
    """Predict the share of serious crashes for each context in the last ``test_years``, training on earlier years.

    Each factor adds a smoothed effect to the overall log-odds, so unseen combinations also get a prediction.
    That estimate is the prior for the context's observed share, which gains weight as its training count grows.
    """
    is_test = col("year_key") > settings.last_complete_year - test_years
    is_serious = col(FSI) > 0
    contexts = materialise(
        filter_complete_years(crashes, settings)
        .filter(isnotnull(FSI))
        .withColumn("vulnerable_user", any_positive(*VULNERABLE_UNIT_COLUMNS))
        .groupBy(*FACTORS)
        .agg(
            count_if(is_test).alias("crash_count"),
            count_if(is_test & is_serious).alias("serious_crashes"),
            count_if(~is_test).alias("seen"),
            count_if(~is_test & is_serious).alias("seen_serious"),
        )
    )
    labels = {name: {"label": col(name).cast("string")} for name in FACTORS}
    unpivoted = contexts.select("*", explode_variants("factor", labels))

    factor_window = Window.partitionBy("factor")
    base_rate = (F.sum("seen_serious").over(factor_window) + 0.5) / (
        F.sum("seen").over(factor_window) + 1
    )
    effect = _log_odds(_smoothed_share(base_rate, _LABEL_PRIOR_WEIGHT)) - _log_odds(
        base_rate
    )
    effects = (
        unpivoted.groupBy("factor", "label")
        .agg(*sum_aggregates("seen", "seen_serious"))
        .select(
            "factor",
            "label",
            _log_odds(base_rate).alias("base"),
            effect.alias("effect"),
        )
    )

    prior_share = 1 / (1 + exp(-F.max("base") - F.sum("effect")))
    predicted_share = clamp(
        _smoothed_share(prior_share, _CONTEXT_PRIOR_WEIGHT), _MIN_SHARE, 1 - _MIN_SHARE
    )
    return (
        join_null_safe(
            unpivoted.filter(col("crash_count") > 0), effects, ["factor", "label"]
        )
        .groupBy(*contexts.columns)
        .agg(round_estimate(predicted_share).alias("predicted_share"))
        .drop("seen", "seen_serious")
    )
