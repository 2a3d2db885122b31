"""Detect and mask PII using weak supervision (Ratner et al., "Data Programming", 2016).

Labelers (labeling functions) vote on every candidate span in the corpus. Spark counts the distinct patterns of votes
and surface features, whose number is small and bounded. Expectation-maximisation estimates each labeler's
reliability from those counts, and the resulting soft labels train a logistic classifier that is applied in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    flatten,
    greatest,
    inline,
    left,
    length,
    lit,
    octet_length,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from kerbline.llm.columns import (
    count_characters,
    evaluate_once,
    find_matches,
    prefix_scan,
    text_or_empty,
)
from kerbline.llm.pii_labelers import DETECTORS, LABELERS, Detector, vote_on_neighbours

_CONTEXT_CHARS = 40
_NUM_LABELERS = len(LABELERS)
_NUM_FEATURES = _NUM_LABELERS + 4
# Prior log-odds that a candidate span is PII.
_PRIOR_LOG_ODDS = float(np.log(0.3 / 0.7))
# Pseudo-counts for labeler reliability: 17 correct votes out of 20. These only matter for a small corpus.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_L2_PENALTY = 0.02
_DROPOUT_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanModel:
    """Fitted labeler ``reliabilities`` and classifier ``weights`` for each detector."""

    detectors: Sequence[Detector]
    reliabilities: list[list[float]]
    weights: list[list[float]]


def fit_span_model(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> SpanModel:
    """Fit a model on all candidate spans in the corpus. A detector with no candidates keeps the prior reliabilities."""
    candidates = docs.select(inline(_candidate_spans(tuple(detectors))))
    patterns = sorted(
        candidates.groupBy("detector", "certain", "features").count().collect()
    )
    reliabilities, weights = [], []
    for detector_index in range(len(detectors)):
        detector_patterns = [
            pattern for pattern in patterns if pattern.detector == detector_index
        ]
        features = np.array(
            [pattern.features for pattern in detector_patterns], float
        ).reshape(-1, _NUM_FEATURES)
        counts = np.array([pattern["count"] for pattern in detector_patterns], float)
        is_certain = np.array([pattern.certain for pattern in detector_patterns], bool)
        reliability, soft_labels = estimate_reliabilities(
            features[:, :_NUM_LABELERS], counts, is_certain
        )
        reliabilities.append(reliability.tolist())
        weights.append(
            train_classifier(features, counts, soft_labels, reliability).tolist()
        )
    return SpanModel(detectors, reliabilities, weights)


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII found in the full ``text``, sorted by kind (in detector order), then start.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``score`` and a ``certain``
    flag. Spans of different kinds may overlap. A null text has no spans. If no model is given, one is fitted on
    ``docs``.
    """
    model = model or fit_span_model(docs)
    fields = ("kind", "start", "end", "score", "certain")
    spans = transform(
        _accepted_spans(model),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )
    return docs.withColumn("spans", spans)


def mask_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""
    model = model or fit_span_model(docs)

    def to_replacement(span: Column) -> Column:
        mask = concat(lit("["), upper(span.kind), lit("]"))
        return struct(
            span.first_byte.alias("start"),
            span.end_byte.alias("end"),
            mask.alias("mask"),
        )

    def apply_replacements(content: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = substring(
                content, max_ends[i] + 1, span.start - max_ends[i]
            ).cast("string")
            return when(span.start >= max_ends[i], concat(preceding_text, span.mask))

        trailing_text = substring(
            content, element_at(max_ends, -1) + 1, length(content)
        ).cast("string")
        return concat_ws("", transform(spans, build_segment), trailing_text)

    def mask_spans(content: Column, spans: Column) -> Column:
        max_ends = prefix_scan(spans.end, lambda acc, x: greatest(acc, x))
        return evaluate_once(
            max_ends, lambda ends: apply_replacements(content, spans, ends)
        )

    # Slice by byte offset, since slicing by code point would rescan the text from the start for every span.
    content = text_or_empty().cast("binary")
    spans = sort_array(transform(_accepted_spans(model), to_replacement))
    masked = zip_with(array(content), array(spans), mask_spans)[0]
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each pattern's probability of being PII.

    ``votes`` has one row per pattern, with values +1, -1 or 0 (abstain). Labeler errors are assumed independent.
    Uncertain patterns with a single vote do not affect the accuracies, as nothing confirms or contradicts that vote.
    """
    counts = counts * (is_certain | (np.count_nonzero(votes, axis=1) > 1))
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(500):
        pii_probs = np.where(
            is_certain, 1.0, _sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(reliability))
        )
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.allclose(previous, reliability):
            break
    return reliability, pii_probs


def train_classifier(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    reliability: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to the soft labels by Newton's method, regularised toward the vote-only weights.

    Each pattern is augmented with copies that drop one vote each, so surface features learn to compensate when a
    labeler abstains. Patterns are weighted by log count so that repeated boilerplate cannot dominate the fit.
    """
    augmented = np.concatenate(
        [
            features,
            *(features * (np.arange(_NUM_FEATURES) != i) for i in range(_NUM_LABELERS)),
        ]
    )
    sample_weights = np.outer(
        [1, *[_DROPOUT_WEIGHT] * _NUM_LABELERS], np.log1p(counts)
    ).ravel()
    targets = np.tile(soft_labels, _NUM_LABELERS + 1)
    weights = prior_weights = np.pad(
        _log_odds(reliability), (0, _NUM_FEATURES - _NUM_LABELERS)
    )
    for _ in range(100):
        predicted = _sigmoid(_PRIOR_LOG_ODDS + augmented @ weights)
        gradient = augmented.T @ (
            sample_weights * (predicted - targets)
        ) + _L2_PENALTY * (weights - prior_weights)
        hessian = (
            augmented.T * (sample_weights * predicted * (1 - predicted))
        ) @ augmented + _L2_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.allclose(step, 0):
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _accepted_spans(model: SpanModel) -> Column:
    """Return the candidate spans that are certain or classified as PII, sorted by kind and start."""
    kinds = [detector.kind for detector in model.detectors]
    weights = array(*map(lit, model.weights))

    def score_span(span: Column) -> Column:
        terms = zip_with(
            span.features,
            weights[span.detector],
            lambda feature, weight: feature * weight,
        )
        log_odds = aggregate(terms, lit(_PRIOR_LOG_ODDS), lambda acc, x: acc + x)
        return struct(
            lit([kinds.index(kind) for kind in kinds])[span.detector].alias("rank"),
            *(
                span[name].alias(name)
                for name in ("start", "end", "first_byte", "end_byte", "certain")
            ),
            lit(kinds)[span.detector].alias("kind"),
            (1 / (1 + exp(-log_odds))).alias("score"),
        )

    scored = transform(_candidate_spans(tuple(model.detectors)), score_span)
    return sort_array(F.filter(scored, lambda span: span.certain | (span.score > 0.5)))


@lru_cache(maxsize=4)
def _candidate_spans(detectors: tuple[Detector, ...]) -> Column:
    """Return every detector's plausible spans in ``text`` with offsets and features, computed per row (no shuffle)."""
    text = text_or_empty()
    hints = list(dict.fromkeys(detector.hint for detector in detectors))

    def run_detectors(hint_flags: Column) -> Column:
        matches = (
            when(
                hint_flags[hints.index(detector.hint)],
                find_matches(text, detector.pattern),
            )
            for detector in detectors
        )
        return flatten(array_compact(transform(array(*matches), to_spans)))

    def to_spans(matches: Column, detector_index: Column) -> Column:
        split_text = split(
            text, lit([detector.pattern for detector in detectors])[detector_index]
        )
        return when(
            size(matches) > 0,
            evaluate_once(
                split_text,
                lambda gaps: _detector_spans(detectors, detector_index, matches, gaps),
            ),
        )

    return evaluate_once(array(*(text.rlike(hint) for hint in hints)), run_detectors)


def _detector_spans(
    detectors: Sequence[Detector], detector_index: Column, matches: Column, gaps: Column
) -> Column:
    """Build spans for one detector's plausible matches, deriving offsets from cumulative match and gap lengths."""

    def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        lengths = transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return array(prefix_scan(lengths, lambda acc, x: acc + x))

    def build_span(value: Column, i: Column, end: Column, end_byte: Column) -> Column:
        before = right(gaps[i], lit(_CONTEXT_CHARS))
        after = left(gaps[i + 1], lit(2))
        is_certain = coalesce(
            *(
                when(detector_index == n, detector.certain(value))
                for n, detector in enumerate(detectors)
            )
        )
        return struct(
            detector_index.alias("detector"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (end_byte - octet_length(value)).alias("first_byte"),
            end_byte.alias("end_byte"),
            is_certain.eqNullSafe(True).alias("certain"),
            evaluate_once(
                before,
                lambda context: _span_features(
                    detectors, detector_index, context, value, after
                ),
            ).alias("features"),
        )

    def build_spans(end_chars: Column, end_bytes: Column) -> Column:
        return transform(
            matches,
            lambda value, i: build_span(value, i, end_chars[i + 1], end_bytes[i + 1]),
        )

    return F.filter(
        zip_with(end_offsets(length), end_offsets(octet_length), build_spans)[0],
        lambda span: span.features.isNotNull(),
    )


def _span_features(
    detectors: Sequence[Detector],
    detector_index: Column,
    before: Column,
    value: Column,
    after: Column,
) -> Column:
    """Build a span's feature vector, or null if the match is implausible.

    Labeler votes (+1, -1 or 0) come first, followed by a bias term and 0/1 flags for long, mostly numeric and quoted.
    """
    detector_votes = (
        when(
            (detector_index == n) & detector.plausible(value),
            detector.votes(before, value),
        )
        for n, detector in enumerate(detectors)
    )
    votes = array_append(coalesce(*detector_votes), vote_on_neighbours(before, after))
    surface_features = array(
        lit(True),
        length(value) >= 24,
        2 * count_characters(value, "[0-9]") > length(value),
        before.rlike(r"""["']\z"""),
    )
    signed_votes = transform(
        votes, lambda vote: coalesce(2 * vote.cast("int") - 1, lit(0))
    )
    return concat(signed_votes, surface_features.cast("array<int>"))
