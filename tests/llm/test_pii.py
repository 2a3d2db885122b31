"""Tests for PII detection against a reference regex search. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kerbline.llm import jobs
from kerbline.llm.columns import prefix_scan
from kerbline.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    mask_pii,
    train_classifier,
)
from kerbline.operators.execution import create_local_df
from tests.compare import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
MASKING_CASES = {
    "Größe \U0001f600 ann@mail.example.com, 203.0.113.7.": "Größe \U0001f600 [EMAIL], [IP].",
    "4111 1111 1111 1111 or +1 (202) 555-0143": "[CARD] or [PHONE]",
    "+1 (202) 555-0143 203.0.113.7": "[PHONE] [IP]",
    "9999999999999999 4111111111111111 4111111111111112": "9999999999999999 [CARD] 4111111111111112",
    "+12025550143@sms.example.com é": "[PHONE] é",
    "a@b.example+12025550143": "[EMAIL][PHONE]",
    "Call (202) 555-0188 or write to bob [at] example [dot] org": "Call [PHONE] or write to [EMAIL]",
    "Her card is 3782 822463 10005 and her SSN 123-45-6789.": "Her card is [CARD] and her SSN [SSN].",
    "Pay to IBAN GB82 WEST 1234 5698 7654 32 today": "Pay to IBAN [IBAN] today",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "Ask Dr. Quillfeather or Mary Exampleton at 12 Nowhere Lane.": "Ask Dr. [NAME] or [NAME] at [ADDRESS].",
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "version 300.1.2.3 of 2024-01-15, order 4111111111111112, pages 10 20 30 40 50 60 70",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 sold 100 200 300 units near George Street",
]


def find_reference_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regex_search(
    spark, medium_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"a.@+- ()\n1é\U0001f600",
        "0",
        "25",
        "256",
        "000",
        "x@y.z",
        "1.2",
        ".0.",
    ]
    fragments += ["4111111111111111", "+1 555 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "7 " * 40_000,
        "a@b" + ".c" * 40_000,
        "é 10.0.0.1 " * 700,
        "1.2.3.00000000000255",
    ]
    texts += [row["text"] for row in read_sample_rows(medium_dir)]
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")

    report_df = jobs.personal_data(spark, str(tmp_path))
    assert not uses_python_udf(report_df)
    for (_, *counts, digest, spans), text in zip(values(report_df), texts, strict=True):
        expected = find_reference_spans(text)
        assert [span for span in spans.split(",") if span in set(expected)] == expected
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_masks_pii_and_preserves_other_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*MASKING_CASES, *PII_FREE_TEXTS, *EDGE_CASE_TEXTS]),
        "spans",
        "detector",
        "count",
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [text for _, text in values(masked_df, "doc_id", "text")] == [
        *MASKING_CASES.values(),
        *PII_FREE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert detect_pii(docs_df.limit(0)).collect() == []


def test_estimates_reliabilities_without_ground_truth_labels():
    rng = np.random.default_rng(2)
    true_reliability = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_pii = rng.random((40_000, 1)) < 0.3
    votes = np.where((rng.random((40_000, 5)) < true_reliability) == is_pii, 1, -1) * (
        rng.random((40_000, 5)) < 0.7
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliability, soft_labels = estimate_reliabilities(
        patterns, counts, np.zeros(len(patterns), bool)
    )
    assert reliability == pytest.approx(true_reliability, abs=0.02)
    weighted_vote = soft_labels[pattern_indices] > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert np.mean(weighted_vote == is_pii.ravel()) > np.mean(
        majority_vote == is_pii.ravel()
    )


@pytest.mark.parametrize("spans", [1, 1e3, 1e9])
def test_non_overlapping_labeler_is_trusted_at_any_corpus_size(spans):
    features = np.array([[0, 0, 0, vote, 0, 1, 1, 0, 0] for vote in (1, 0, -1)], float)
    counts = np.array([spans, 1, 1])
    reliability, soft_labels = estimate_reliabilities(
        features[:, :5], counts, np.zeros(3, bool)
    )
    assert (soft_labels > 0.5).tolist() == [True, False, False]
    positive_logit, _, negative_logit = features @ train_classifier(
        features, counts, soft_labels, reliability
    ) + np.log(0.3 / 0.7)
    assert positive_logit > 0 > negative_logit


def test_classifier_uses_surface_features_for_spans_without_votes():
    features = np.array(
        [[0, 0, 0, 1, 0, 1, 1, 0, 1], [0, 0, 0, -1, 0, 1, 1, 0, 0]], float
    )
    weights = train_classifier(
        features, np.array([5000.0, 5000.0]), np.array([0.9, 0.05]), np.full(5, 0.85)
    )
    quoted_logit, unquoted_logit = features[:, 5:] @ weights[5:] + np.log(0.3 / 0.7)
    assert quoted_logit > 0 > unquoted_logit


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 700)]
    df = create_local_df(spark, list(enumerate(arrays)), "id long, items array<int>")
    actual = values(df, "id", prefix_scan(col("items"), lambda acc, x: acc + x))
    assert [sums for _, sums in actual] == [
        list(accumulate(items, initial=0)) for items in arrays
    ]
