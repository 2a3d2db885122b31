"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

All rules share one grid of strictness levels. Using labelled documents held out from the design of that grid,
each level gets an exact binomial test of the null hypothesis "the false rejection rate is too high", starting at
the most lenient level and stopping at the first failure (Angelopoulos et al., "Learn then Test", 2021).
Fixed-sequence testing needs no multiple-testing correction across levels, and a Bonferroni correction is applied
across strata. Any level that passes is valid to use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbline.functions.numbers import log_gamma
from kerbline.llm.columns import (
    WORD_PATTERN,
    count_characters,
    evaluate_once,
    find_matches,
    text_or_empty,
)
from kerbline.operators.execution import materialise
from kerbline.operators.joins import join_salted

_REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``part`` / ``whole`` ratio exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        return self.lenient * F.pow(lit(self.strict / self.lenient), strictness)

    def rejects(self, strictness: Column) -> Column:
        return col(self.part) > self.cutoff(strictness) * col(self.whole)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.4, 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.7, 0.15),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.95, 0.4),
    QualityRule("long_words", "word_chars", "n_words", 40, 12),
    QualityRule("short_words", "n_words", "word_chars", 0.9, 0.35),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Bounds each stratum's false rejection rate at ``max_false_rejection`` with the given ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    stratum: str = "lang"
    rules: Sequence[QualityRule] = QUALITY_RULES
    levels: int = 32


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, quality signals, ``base_failed``, ``failed_rules`` and ``kept`` flag.

    ``labels`` assigns a subset of documents a ``quality`` of 1 (good) or 0 (bad). Documents with fewer than 10 words
    or over 20% of their words in repeated n-grams always fail, as do empty and null texts. The guarantee applies
    only to the remaining documents. ``guarantee`` is 'stratum' if the stratum's own labels validate a level (null
    counts as a stratum), 'pooled' if only the pooled labels do, and 'none' if no level is valid, in which case no
    calibrated rule is applied.
    """
    signals = materialise(compute_quality_signals(docs, policy.stratum))
    levels = materialise(calibrate_cutoffs(signals, labels, policy))
    pooled_level = lit(levels.filter("pooled").agg(F.max("level")).first()[0]).cast(
        "int"
    )
    strictness = coalesce("level", pooled_level) / policy.levels
    failed_rules = array_compact(
        array(*(when(rule.rejects(strictness), rule.name) for rule in policy.rules))
    )
    guarantee = (
        when(col("level").isNotNull(), "stratum")
        .when(pooled_level.isNotNull(), "pooled")
        .otherwise("none")
    )
    stratum_levels = levels.filter("NOT pooled").select("stratum", "level")
    return (
        join_salted(signals, stratum_levels, "stratum", salt="row_key", how="left")
        .withColumns({"failed_rules": failed_rules, "guarantee": guarantee})
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("level")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    rejected = materialise(
        evaluate_quality(docs, labels, policy)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    # The rejected keys grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return docs.join(
        rejected.hint("shuffle_hash"),
        _row_key(docs, policy.stratum) == rejected["row_key"],
        "left_anti",
    )


def compute_quality_signals(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Compute the counts used by the quality rules over each full text. Words are split on ASCII whitespace."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = docs.select(
        "doc_id",
        _row_key(docs, stratum_col).alias("row_key"),
        col(stratum_col).alias("stratum"),
        count_characters(text, "[#*$%&|<>]").cast("long").alias("n_symbols"),
        count_characters(text, r"\p{Lu}").cast("long").alias("n_capitals"),
        count_characters(text, r"[^\p{L}\p{M}\s]").cast("long").alias("n_non_letters"),
        inline(
            zip_with(
                array(find_matches(text, WORD_PATTERN)),
                array(lines),
                _word_and_line_counts,
            )
        ),
    )
    return signals.withColumn(
        "base_failed", expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Select the ``level`` and ``cutoffs`` for each stratum that has a valid level, and for all strata ``pooled``.

    Among the valid levels, the median of those with the fewest misclassifications on the labels is selected.
    Null or conflicting labels are ignored, and duplicate rows are counted once.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )

    def is_rejected(level: Column) -> Column:
        return array_contains(
            array(*(rule.rejects(level / policy.levels) for rule in policy.rules)), True
        )

    level_grid = sequence(lit(0), lit(policy.levels))
    histogram = materialise(
        signals.filter("NOT base_failed")
        .distinct()
        .join(consistent_labels, "doc_id")
        .withColumn(
            "passes", size(F.filter(level_grid, lambda level: ~is_rejected(level)))
        )
        .groupBy("stratum", "passes")
        .agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        )
    )
    rejected = col("level") >= col("passes")
    level_stats = (
        histogram.withColumn("pooled", explode(lit([False, True])))
        .withColumn("level", explode(level_grid))
        .groupBy(
            "pooled", when(~col("pooled"), col("stratum")).alias("stratum"), "level"
        )
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(when(rejected, col("good")).otherwise(0)).alias("good_rejected"),
            F.sum(when(rejected, col("good")).otherwise(col("bad"))).alias("mistakes"),
        )
    )
    # Bonferroni correction: allocate half of alpha to the pooled test and split the other half across the strata.
    n_strata = histogram.select("stratum").distinct().count()
    significance = (
        (1 - policy.confidence) / 2 / when(col("pooled"), 1).otherwise(n_strata)
    )
    # Rejections are monotonic in the level, so filtering by p-value is equivalent to stopping at the first failure.
    p_value = binomial_p_value(
        col("good_rejected"), col("n_good"), policy.max_false_rejection
    )
    selected_levels = (
        level_stats.filter(p_value <= significance)
        .withColumn(
            "fewest", F.min("mistakes").over(Window.partitionBy("pooled", "stratum"))
        )
        .filter("mistakes = fewest")
        .groupBy("pooled", "stratum", "n_good")
        .agg(percentile_approx("level", 0.5).alias("level"))
    )
    cutoffs = (
        rule.cutoff(col("level") / policy.levels).alias(rule.name)
        for rule in policy.rules
    )
    return selected_levels.withColumn("cutoffs", struct(*cutoffs))


def binomial_p_value(k: Column, n: Column, rate: float) -> Column:
    """Return the exact P(X <= k) for X ~ Binomial(n, rate), or 1 if k is at or above the mean.

    The sum is truncated 40 standard deviations below k, where further terms are negligible in double precision.
    """
    log_binomial_coeff = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
    log_pmf = log_binomial_coeff + k * math.log(rate) + (n - k) * math.log1p(-rate)
    lower_bound = greatest(k - ceil(40 * sqrt(n * rate)), lit(0))
    cdf_to_pmf_ratio = aggregate(
        sequence(lower_bound, k),
        lit(0.0),
        lambda acc, j: 1 + acc * j / (n - j + 1) * ((1 - rate) / rate),
    )
    return when(k < n * rate, exp(log_pmf) * cdf_to_pmf_ratio).otherwise(1.0)


def _row_key(docs: DataFrame, stratum_col: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, to distinguish rows with duplicate or null ids."""
    return struct(
        docs["doc_id"], xxhash64(docs["text"], docs[stratum_col]).alias("content")
    )


def _word_and_line_counts(words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_repeat_words": when(
            size(words) > _REPEAT_NGRAM_SIZE,
            evaluate_once(_word_ngrams(words), _count_words_in_repeated_ngrams),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_ngrams(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (_REPEAT_NGRAM_SIZE - 1))
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_NGRAM_SIZE))
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams (``windows``) that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(ngrams, i - 1).words == ngram.words) | (
                get(ngrams, i + 1).words == ngram.words
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
