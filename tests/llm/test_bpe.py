"""Tests for streaming BPE, using the tokenizers library as the reference."""

import hashlib
import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import bpe, jobs
from kerbline.llm.vocabulary import Vocabulary
from kerbline.operators.execution import create_local_df
from tests.compare import collect_as_dict, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    edge_case_text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.StreamEncoder(vocabulary)


def encode_streaming(encoder, text, chunk_size):
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(b"".join(encoder.stream(chunks)), "<u4").tolist()


def with_merges(tokenizer_json, merges):
    spec = json.loads(tokenizer_json)
    tokens = [*list(spec["model"]["vocab"])[:256], *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return Vocabulary(json.dumps(spec | {"added_tokens": []}))


@settings(max_examples=400, deadline=None)
@given(text=edge_case_text_strategy, chunk_size=st.integers(1, 40))
def test_token_ids_are_independent_of_chunk_size(
    encoder, library_ids, text, chunk_size
):
    assert encode_streaming(encoder, text, chunk_size) == library_ids(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "-=_*", "0123456789", " \n", "ÃÂ"]
)
def test_pretokens_longer_than_window_match_reference(encoder, library_ids, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20 * encoder.window_size))
    assert (
        encode_streaming(encoder, text, 100)
        == encode_streaming(encoder, text, len(text))
        == library_ids(text)
    )


def test_infinite_pretoken_streams_with_bounded_buffer(encoder, vocabulary):
    chunks_read = itertools.count()
    infinite_chunks = ("abc" * 10 for _ in chunks_read)
    ids = np.frombuffer(
        b"".join(itertools.islice(encoder.stream(infinite_chunks), 200)), "<u4"
    )
    buffered_bytes = 30 * next(chunks_read) - sum(
        len(vocabulary.token_bytes[token_id]) for token_id in ids
    )
    assert encoder.lookahead <= buffered_bytes < encoder.window_size + 30


def test_lookahead_covers_longest_merge_chain(definition):
    right_to_left_vocab = with_merges(
        definition, [["d", "e"], ["c", "d"], ["b", "c"], ["a", "b"]]
    )
    assert bpe.compute_required_lookahead(right_to_left_vocab) == 4
    assert (
        right_to_left_vocab.merge(b"abcd")[0] != right_to_left_vocab.merge(b"abcde")[0]
    )
    assert (
        bpe.compute_required_lookahead(
            with_merges(definition, [["a", "b"], ["b", "c"], ["c", "d"], ["d", "e"]])
        )
        == 1
    )


def test_rejects_unsupported_tokenizers(definition):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )
    with pytest.raises(ValueError, match="later merge"):
        with_merges(definition, [["ab", "c"], ["a", "b"]])


def test_decoder_handles_split_characters_and_invalid_utf8(vocabulary, library):
    rng = random.Random(2)
    decoder = bpe.StreamDecoder(vocabulary)
    for _ in range(300):
        ids = [
            rng.choice([rng.randrange(94, 256), rng.randrange(50257), 50256])
            for _ in range(12)
        ]
        assert "".join(decoder.stream(np.array(ids).reshape(-1, 1))) == library.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, library_ids, packed):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids"
    ).coalesce(1)
    decoded_df = bpe.decode(
        bpe.encode(docs_df, jobs.get_default_tokenizer_path(), packed),
        jobs.get_default_tokenizer_path(),
    )
    for (_, ids, decoded), text in zip(
        values(decoded_df, "doc_id", "token_ids", "text"), EDGE_CASE_TEXTS, strict=True
    ):
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == library_ids(
            text
        )
        assert decoded == (text or "")
    assert (
        bpe.encode(
            docs_df.limit(0), jobs.get_default_tokenizer_path(), packed
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, library_ids):
    rows = [(0, None), (1, [None, -5, *library_ids("hi"), 10**6])]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "id long, token_ids array<int>"),
        jobs.get_default_tokenizer_path(),
    )
    assert collect_as_dict(decoded_df, "id", "text") == {0: "", 1: "hi"}


def test_job_encodes_once_and_reports_digests(spark, small_dir, library_ids, capsys):
    expected = []
    for row in read_sample_rows(small_dir):
        ids = np.array(library_ids(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    report_df = jobs.bpe_round_trip(spark, small_dir)
    report_df.explain()
    assert capsys.readouterr().out.count("bpe_encode(") == 1
    assert values(report_df) == sorted(expected)
