"""Tests for winnowing fingerprints against a reference implementation and the match detection guarantee."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.fingerprints import (
    format_fingerprint,
    hash_ngrams,
    fingerprint_similarity,
    shared_positions,
    winnow,
    with_fingerprint,
)
from kerbline.operators.execution import create_local_df
from tests.compare import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def compute_fingerprints(text, ngram_size=20, window_size=41):
    return list(
        zip(*(array.tolist() for array in winnow(text, ngram_size, window_size)))
    )


def reference_fingerprints(text, ngram_size, window_size):
    hashes = [
        int(hash_ngrams(text[i : i + ngram_size], ngram_size)[0])
        for i in range(len(text) - ngram_size + 1)
    ]
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return [
        (hashes[i], i)
        for i in sorted(
            {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
        )
    ]


@settings(deadline=None)
@given(
    text=st.text("ab\x00\U0001f600", min_size=12),
    ngram_size=st.integers(1, 5),
    window_size=st.integers(1, 8),
)
def test_selects_rightmost_minimum_hash_per_window(text, ngram_size, window_size):
    assert compute_fingerprints(
        text, ngram_size, window_size
    ) == reference_fingerprints(text, ngram_size, window_size)


def test_matches_reference_across_block_boundaries():
    text = generate_text(11_000, 1)
    assert compute_fingerprints(text, 7, 9) == reference_fingerprints(text, 7, 9)


def test_ties_select_rightmost_position():
    assert [position for _, position in compute_fingerprints("a" * 8, 2, 4)] == [
        3,
        4,
        5,
        6,
    ]


def test_detects_and_locates_shared_passage_at_guarantee_threshold():
    rng = random.Random(2)
    for seed in range(100):
        passage = generate_text(30, seed)[:60]
        fingerprints = []
        for context_seed in (1000 + seed, 2000 + seed):
            prefix = generate_text(rng.randrange(40), context_seed)
            fingerprints.append(
                {
                    (value, pos - len(prefix))
                    for value, pos in compute_fingerprints(
                        prefix + passage + generate_text(9, context_seed + 0.5)
                    )
                }
            )
        assert any(0 <= pos <= 40 for _, pos in fingerprints[0] & fingerprints[1])


def test_with_fingerprint_handles_edge_cases(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "fingerprint")
    actual = [
        list(map(tuple, fingerprint))
        for _, fingerprint in values(with_fingerprint(docs_df), "doc_id", "fingerprint")
    ]
    assert actual == [compute_fingerprints(text or "") for text in EDGE_CASE_TEXTS]
    assert actual[0] == actual[1] == [] and len(actual[3]) == 1
    assert with_fingerprint(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        with_fingerprint(docs_df, gram=0)


def test_fingerprint_similarity_shared_positions_and_formatting(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    pairs = [
        (0, first, first),
        (1, first + second, third + second),
        (2, first, third),
        (3, None, ""),
        (4, "", "a"),
    ]
    df = create_local_df(spark, pairs, "id long, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "x"), "b", "y")
    actual = values(
        df,
        "id",
        fingerprint_similarity(df.x, df.y),
        shared_positions(df.x, df.y),
        format_fingerprint(df.x),
    )
    assert [row[1] for row in actual] == [
        1.0,
        pytest.approx(1 / 3, abs=0.08),
        0.0,
        1.0,
        0.0,
    ]
    assert len(first) <= min(actual[1][2]) <= len(first) + 40
    assert actual[0][3] == ",".join(
        f"{pos}:{value:X}" for value, pos in compute_fingerprints(first)
    )
