"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from kerbline.operators.execution import create_local_df
from tests.llm.samples import documents, generate_text, with_conflicting_columns, words


def write_corpus(spark, data_dir, texts, labels):
    pq.write_table(
        with_conflicting_columns(documents(spark, texts), "kept", "original").toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_local_df(spark, labels, "doc_id long, quality int").toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    clean_texts = [generate_text(60, seed) for seed in range(80)]
    pii_text = f"{generate_text(60, 80)} write to ann@mail.example.com"
    rejected_texts = [
        "$$$ ".join(words(60, 81)),
        "### ".join(words(60, 82)),
        None,
        "too short",
        clean_texts[0],
        clean_texts[1] + " more",
    ]
    labels = [*((doc_id, 1) for doc_id in range(80)), (81, 0)]
    rows = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, [*clean_texts, pii_text, *rejected_texts], labels
        ),
    ).collect()

    decoded_texts = {row.doc_id: library.decode(row.token_ids) for row in rows}
    assert decoded_texts == dict(
        enumerate([*clean_texts, f"{generate_text(60, 80)} write to [EMAIL]"])
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2} and len(
        rows
    ) in (121, 122)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
