"""Jobs that run one operator over a directory's ``documents`` or ``pages`` table and return a per-row report.

When an operator's full output is large, the report holds sizes and digests instead, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from kerbline import storage
from kerbline.llm import bpe
from kerbline.llm.columns import text_or_empty
from kerbline.llm.fingerprints import with_fingerprint
from kerbline.llm.html_text import extract_main_text
from kerbline.llm.mixing import MixConfig, plan_mix
from kerbline.llm.near_duplicates import cluster_near_duplicates
from kerbline.llm.pii import detect_pii
from kerbline.llm.quality import evaluate_quality
from kerbline.llm.token_counts import count_tokens
from kerbline.llm.token_store import write_token_store
from kerbline.llm.warc import write_archive

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    tokenizer_file = tokenizer_file or get_default_tokenizer_path()
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_file, packed=True
    )
    return bpe.decode(encoded_df, tokenizer_file).select(
        "doc_id",
        _packed_token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the spans marked ``certain``."""
    pii_df = detect_pii(read_table(spark, data_dir, "documents"))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), recipe)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated on the ``labels`` table."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules, "guarantee"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each one's offset, token count and checksum."""
    output_dir = output or storage.new_temp_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    stored_df = write_token_store(
        docs, output_dir, tokenizer_file or get_default_tokenizer_path(), end_id
    ).read()
    return stored_df.select(
        "doc_id",
        "start",
        _packed_token_count().alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed hashes and their positions."""
    return with_fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and return the records read back from it."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"),
        output or storage.new_temp_path(spark, "archive"),
    )
    return archive.records().select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _packed_token_count() -> Column:
    return (length("token_ids") / 4).cast("long")
