"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, its documents are
ordered by an exponential random key divided by their quality weight, and selected while their cumulative size
stays within budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
)

from kerbline.functions.numbers import total
from kerbline.llm.columns import WORD_PATTERN, count_characters, text_or_empty, uniform
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_null_safe, join_salted
from kerbline.operators.ranges import with_row_numbers

# Histogram cells per unit of log key, coarse to fine. The largest fine cell holds about 6e-6 of its source.
_CELLS_PER_UNIT = (1 << 6, 1 << 16)
_MIN_QUALITY = 0.05
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The total output size, ``budget`` times the corpus size, is split across sources by weight. Each source is
    capped at ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``size`` and ``quality`` are optional column names,
    such as a token count and a classifier score. They default to the word count and the fraction of the text that
    is plain prose.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    size: str | None = None
    quality: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and the number of ``copies`` for each row.

    Documents are never split, so a source can miss its target by up to half a document. A capped source's shortfall
    is redistributed to the others by weight. A null source is its own group, a null text has size 0, and rows with
    the same id and quality are sampled together. The result depends on the seed but not on the partitioning.
    """
    doc_stats = _compute_sizes_and_keys(docs, config)
    with_plans = _join_source_plans(doc_stats, _plan_sources(doc_stats, config))
    return with_plans.select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row repeated by the number of copies that ``plan_mix`` assigns to it."""
    keyed_rows = docs.select(
        struct("*").alias("row"), "source", _sampling_key(config).alias("turn")
    )
    with_plans = _join_source_plans(
        keyed_rows, _plan_sources(_compute_sizes_and_keys(docs, config), config)
    )
    return with_plans.select("row", explode(array_repeat(lit(0), _copies()))).select(
        "row.*"
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Each target is the source's weight times a shared rate, limited to its cap. The rate is raised iteratively, with
    one aggregation per iteration, until the uncapped sources cover the shortfall of the capped ones.
    """
    weighted = materialise(_with_weight(sources, config.weights))
    cap = col("source_size") * float(config.max_epochs)
    rate = 0.0
    while True:
        is_capped = cap <= col("weight") * rate
        remaining_budget = F.sum("source_size") * float(config.budget) - total(
            when(is_capped, cap)
        )
        required_rate = weighted.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if required_rate is None or required_rate <= rate * (1 + _ROUNDING_TOLERANCE):
            return weighted.withColumn("target", least(cap, col("weight") * rate)).drop(
                "weight"
            )
        rate = required_rate


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = with_row_numbers(sources, [asc_nulls_last("source")])
    weight = get(
        lit(list(map(float, weights))),
        ((col("position") - 1) % len(weights)).cast("int"),
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _sampling_key(config: MixConfig) -> Column:
    """Build a document's sort key within its source: the log of its random key, with ``doc_id`` as tiebreaker."""
    text = text_or_empty()
    prose_ratio = 1 - try_divide(
        count_characters(text, r"[^\p{Ll}\p{Lo}\p{M}\s]"), length(text)
    )
    quality = greatest(
        col(config.quality) if config.quality else prose_ratio, lit(_MIN_QUALITY)
    )
    key = -log(uniform("doc_id", lit(config.seed))) / quality
    return struct(log(key).alias("log_key"), "doc_id")


def _join_source_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each row to its source's plan. Large sources are salted in case the plans are too big to broadcast."""
    return join_salted(df, plans, "source", salt="turn", sizes=plans)


def _copies() -> Column:
    cutoff = col("last_turn")
    is_sampled = (col("turn") < cutoff) | ((col("turn") == cutoff) & col("takes_last"))
    return (col("epochs") + when(is_sampled, 1).otherwise(0)).cast("int")


def _compute_sizes_and_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        coalesce(config.size, lit(0))
        if config.size
        else regexp_count(text_or_empty(), lit(WORD_PATTERN))
    )
    return materialise(
        docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            _sampling_key(config).alias("turn"),
        )
    )


def _plan_sources(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its target, number of full ``epochs`` and sampling cutoff for the remainder."""
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("row_count")
    )
    sources = materialise(
        compute_source_targets(source_sizes, config)
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("budget", col("target") - col("epochs") * col("source_size"))
    )
    return materialise(
        join_null_safe(
            sources.drop("budget"),
            _find_cutoffs(doc_stats, sources),
            ["source"],
            "left",
        )
    )


def _find_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative size reaches its budget.

    ``takes_last`` is true if including the document at the cutoff lands at least as close to the budget as omitting
    it. To avoid sorting a whole source in one task, sizes are aggregated into histogram cells by key, and only the
    cell containing the cutoff is refined.
    """
    candidates, budgets = doc_stats, sources
    for resolution in _CELLS_PER_UNIT:
        binned = candidates.withColumn("cell", floor(col("turn.log_key") * resolution))
        budgets = materialise(_find_cutoff_cells(binned, budgets))
        candidates = join_null_safe(binned, budgets, ["source", "cell"], "left_semi")
    cutoffs = _find_cutoff_cells(candidates.withColumn("cell", col("turn")), budgets)
    return cutoffs.select(
        "source",
        col("cell").alias("last_turn"),
        expr("2 * budget >= size").alias("takes_last"),
    )


def _find_cutoff_cells(binned: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the ``cell`` that exhausts each source's budget, with its ``size`` and the ``budget`` remaining for it."""
    cell_sizes = binned.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    cells = join_null_safe(cell_sizes, budgets.select("source", "budget"), ["source"])
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("cell")
    ) - col("size")
    return cells.withColumn("budget", col("budget") - preceding_size).filter(
        "0 < budget AND budget <= size"
    )
