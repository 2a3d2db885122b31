"""Build a tokenised training mix from raw documents: filter, deduplicate, mask PII, mix sources and tokenise.

Each stage takes the Spark session, the previous stage's output and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from kerbline.llm import bpe
from kerbline.llm.jobs import TRAINING_MIX, get_default_tokenizer_path, read_table
from kerbline.llm.mixing import mix_sources
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.pii import mask_pii
from kerbline.llm.quality import filter_by_quality
from kerbline.operators.execution import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the ``labels`` table."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether they decode back to the original text."""
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), get_default_tokenizer_path()
    )
    decoded = bpe.decode(
        encoded.withColumnRenamed("text", "original"), get_default_tokenizer_path()
    )
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("text") == coalesce("original", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", mask),
    ("source_mix", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
