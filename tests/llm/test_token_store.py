"""Test lossless round trips and random access for bit-packed token files."""

import io
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.errors import RejectedDataError
from kerbline.llm import batch_encoding, jobs
from kerbline.llm.token_store import (
    PackedReader,
    PackedWriter,
    pack_bits,
    write_token_store,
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
def word_encoder(definition):
    return batch_encoding.WordEncoder(definition)


def make_packed_file(ids, bits):
    file = io.BytesIO()
    writer = PackedWriter(file, bits, block_ids=37)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return file


def unpack_token_rows(df):
    return [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in values(df)
    ]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_id_ranges_round_trip_at_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 1 << bits, 500, np.uint32)
    packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
    assert pack_bits(ids, bits) == packed_int.to_bytes(-(-500 * bits // 8), "little")
    reader = PackedReader(make_packed_file(ids, bits))
    for start, stop in [
        (0, 500),
        (500, 500),
        (37, 74),
        *np.sort(rng.integers(0, 501, (50, 2))).tolist(),
    ]:
        assert reader.read(start, stop - start).tolist() == ids[start:stop].tolist()


def test_raises_on_invalid_arguments_and_corrupt_files():
    with pytest.raises(ValueError, match="does not fit"):
        make_packed_file(np.array([8]), 3)
    content = make_packed_file(np.arange(100), 7).getvalue()
    with pytest.raises(RejectedDataError, match="complete"):
        PackedReader(io.BytesIO(content[:-1]))
    reader = PackedReader(io.BytesIO(b"\xff" + content[1:]))
    assert reader.read(40, 2).tolist() == [40, 41]
    with pytest.raises(RejectedDataError, match="damaged"):
        reader.read(0, 2)
    with pytest.raises(IndexError):
        reader.read(99, 2)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(edge_case_text_strategy, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, library_ids, texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert word_encoder.encode(sliced).to_pylist() == list(map(library_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(
    word_encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(batch_encoding, "_REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1):
        texts = [generate_text(700, seed), generate_text(20, 3)]
        assert word_encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


def test_stores_edge_case_rows_sorted_by_doc_id(spark, tmp_path, library_ids):
    doc_ids = [None, -7, 0, 5, 5, *range(10**15, 10**15 + len(EDGE_CASE_TEXTS) - 5)]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS[::-1], doc_ids[::-1]),
        "shard",
        "offset",
        "file",
    )
    store = write_token_store(
        docs_df, str(tmp_path), jobs.get_default_tokenizer_path(), end_id=2
    )
    encoded = [[*library_ids(text), 2] for text in EDGE_CASE_TEXTS]
    expected = list(zip(doc_ids, accumulate(map(len, encoded), initial=0), encoded))
    assert unpack_token_rows(store.read()) == expected
    assert unpack_token_rows(store.read(docs_df.filter("doc_id = 5"))) == expected[3:5]

    readers = [
        PackedReader(io.BytesIO(path.read_bytes()))
        for path in sorted(tmp_path.glob("ids/*.bin"))
    ]
    assert {reader.bits for reader in readers} == {16}
    assert [
        token for reader in readers for token in reader.read(0, reader.n_ids)
    ] == sum(encoded, [])


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(
            documents(spark, []), str(tmp_path), jobs.get_default_tokenizer_path(), 2
        )
        .read()
        .collect()
        == []
    )


def test_supports_non_default_tokenizer(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  Words here"
    store = write_token_store(
        documents(spark, [text]), str(tmp_path), path, end_id=70_000
    )
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpack_token_rows(store.read()) == [(0, 0, [*ids, 70_000])]


def test_job_offsets_are_contiguous_across_shards(
    spark, small_dir, tmp_path, library_ids
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir)
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(jobs.packed_tokens(session, small_dir, str(tmp_path))) == expected
    assert len(list(tmp_path.glob("ids/*.bin"))) > 1
