"""Test the token-counting transducer against the tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import jobs, token_counts
from kerbline.llm.token_counts import (
    END,
    START,
    Transducer,
    TransitionBuilder,
    count_tokens_per_text,
    count_tokens,
)
from tests.compare import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    edge_case_text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return Transducer(vocabulary)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(edge_case_text_strategy, max_size=30))
def test_counts_are_exact(transducer, library_ids, texts):
    texts.append("".join(texts) * 3)
    assert count_tokens_per_text(transducer, texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_are_exact_for_repeated_patterns_with_unpredictable_entry_state(
    transducer, library_ids
):
    texts = [
        prefix + pattern * 1500
        for pattern in ("a", "-", "ab", "0", "\n", "=-=")
        for prefix in ("", "x y")
    ]
    assert count_tokens_per_text(transducer, texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_are_exact_across_chunk_boundaries_and_transition_table_resets(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(token_counts, "_LANES", 2)
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 100)
    texts = [
        generate_text(600, 1)[:size] for size in (255, 256, 257, 0, 512, 1024, 3001)
    ]
    assert count_tokens_per_text(Transducer(vocabulary), texts).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_state_size_stays_bounded_within_long_pretoken(vocabulary, library_ids):
    transition = TransitionBuilder(vocabulary)
    state = START
    total = 0
    text = "".join(random.Random(3).choices("etaoin", k=3000))
    for symbol in [*map(ord, text), END]:
        state, emitted_count = transition(state, symbol)
        total += emitted_count
        assert len(state[1]) < 40
    assert (state, total) == (START, len(library_ids(text)))


def test_count_tokens_handles_edge_case_rows(spark, library_ids):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens"
    ).coalesce(1)
    counts_df = count_tokens(docs_df, jobs.get_default_tokenizer_path())
    assert values(counts_df, "doc_id", "n_tokens") == list(
        enumerate(len(library_ids(text)) for text in EDGE_CASE_TEXTS)
    )
    assert (
        count_tokens(docs_df.limit(0), jobs.get_default_tokenizer_path()).collect()
        == []
    )


def test_job_flags_long_documents(spark, small_dir, library_ids):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(small_dir)}
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert values(jobs.token_counts(spark, small_dir)) == sorted(
        (*row, row[2] > 1024) for row in sizes
    )
