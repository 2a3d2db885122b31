"""Cluster near-duplicate documents using LSH over ProbMinHash signatures, followed by exact verification.

Buckets are never expanded into all pairs or truncated:

1. Documents with identical shingles are deduplicated.
2. Each member of an LSH bucket is verified against the member with the lowest id. This resolves groups of copies.
3. If a bucket's other members still span several clusters, often because they only share a passage, they are
   rebucketed by their rarest shingles (prefix filtering), which preserves every similar pair. They are then verified
   against a growing number of pivots, across clusters only, until no bucket has two clusters left to compare.

A single text, bucket, shingle or cluster can cover much of the corpus, so joins on these keys are salted for skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from kerbline.llm.columns import text_or_empty, uniform
from kerbline.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    extract_shingles,
    compute_signature,
)
from kerbline.llm.tasks import configure_executors
from kerbline.operators.components import connected_components
from kerbline.operators.execution import materialise, materialise_and_count
from kerbline.operators.joins import join_group_summary, join_salted

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
_TOLERANCE = 1e-9
_PIVOT_GROWTH = 8
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH banding parameters.

    With the defaults, the false negative rate is 1 in 4,800 at the threshold and 1 in 10 ** 10 at similarity 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_slots: int = 7


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its connected component of near-duplicates.

    Two documents match if the probability Jaccard similarity of their frequency-weighted shingles reaches the
    threshold. A text shorter than one shingle matches only texts with the same words, so all null, empty and blank
    texts form one cluster. Duplicate rows are allowed, but each id must map to a single text. Rows with a null id
    get a null ``class_id``.
    """
    configure_executors(docs.sparkSession)
    texts = docs.select(col("doc_id").alias("node"), text_or_empty().alias("text"))
    sketches = materialise(
        texts.select("node", _minhash_sketch(config).alias("sketch")).select(
            "node", "sketch.*"
        )
    )
    unique_docs = materialise(
        sketches.groupBy("content").agg(
            F.min("node").alias("node"), first("bands").alias("bands"), _row_count()
        )
    )
    banded = unique_docs.dropna(subset="node").select(
        "node", explode("bands").alias("bucket")
    )
    clusters = _with_cluster_id(
        unique_docs, _cluster_candidates(banded, texts, config)
    ).select("content", "class_id", "row_count")

    doc_digests = sketches.select("content", col("node").alias("doc_id"))
    labelled = join_group_summary(doc_digests, clusters, "content", salt="doc_id")
    return labelled.select(
        "doc_id", when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the lowest ``doc_id``, plus all rows with a null id."""
    canonical_ids = (
        cluster_near_duplicates(docs, config)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        _select_and_deduplicate(rows, canonical_ids, "doc_id")
        .union(rows.filter(isnull("doc_id")))
        .select("row.*")
    )


def _select_and_deduplicate(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``ids`` and deduplicate on ``key``, reusing one shuffle for both steps.

    ``ids`` grows with the corpus, so a sort-merge join is forced to prevent a broadcast.
    """
    return df.join(ids.hint("merge"), key, "left_semi").dropDuplicates([key])


def _cluster_candidates(
    banded: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``class_id`` of each ``node`` that has at least one verified match."""
    buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), _row_count())
        .filter("row_count > 1")
    )
    with_pivots = join_group_summary(banded, buckets, "bucket", salt="node")
    members = materialise(
        with_pivots.filter("node != pivot").select("bucket", "node", "pivot")
    )
    candidate_ids = members.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    texts = materialise(_select_and_deduplicate(texts, candidate_ids, "node"))
    clusters = _classes(_verify_pairs(members, texts, config))

    members, num_unresolved = _find_unresolved_members(
        members.select("bucket", "node"), clusters
    )
    if num_unresolved:
        unresolved_docs = materialise(
            texts.join(members.select("node", "class_id").distinct(), "node")
        )
        texts = unresolved_docs.drop("class_id")
        members, num_unresolved = _find_unresolved_members(
            _rebucket_by_rarest_shingles(unresolved_docs, config), clusters
        )
    num_pivots = _PIVOT_GROWTH
    while num_unresolved:
        # Members of a bucket's largest cluster are already connected, so they are not needed as pivots.
        is_pivot = (col("class_id") != col("largest")) & (
            uniform("node") * col("outsiders") < num_pivots
        )
        pivots = members.filter(is_pivot).select(
            "bucket", struct("node", "class_id", "outline").alias("other")
        )
        pairs = join_salted(members, pivots, "bucket", salt="node").filter(
            (col("class_id") != col("other.class_id"))
            & ~(is_pivot & (col("node") < col("other.node")))
            & _is_candidate_pair(col("outline"), col("other.outline"), config)
        )
        edges = _verify_pairs(
            pairs.select("node", col("other.node").alias("pivot")), texts, config
        )
        clusters = _classes(edges.union(clusters))
        members, num_unresolved = _find_unresolved_members(
            members.filter(~is_pivot).select("bucket", "node", "outline"), clusters
        )
        num_pivots *= _PIVOT_GROWTH
    return clusters


def _classes(edges: DataFrame) -> DataFrame:
    components = connected_components(edges.toDF("src", "dst"))
    min_ids = components.groupBy("component").agg(
        F.min("node").alias("class_id"), _row_count()
    )
    return materialise(
        join_group_summary(components, min_ids, "component", salt="node").select(
            "node", "class_id"
        )
    )


def _row_count() -> Column:
    return count("*").alias("row_count")


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "node", "left").withColumn(
        "class_id", coalesce("class_id", "node")
    )


def _find_unresolved_members(
    members: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple clusters, and their row count.

    ``largest`` is the id of the bucket's largest cluster, and ``outsiders`` is the number of members outside it.
    """
    members = materialise(_with_cluster_id(members, clusters))
    unresolved_buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "class_id"))["class_id"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.sum("count").alias("row_count"),
        )
        .filter("outsiders > 0")
    )
    return materialise_and_count(
        join_group_summary(members, unresolved_buckets, "bucket", salt="node").drop(
            "row_count"
        )
    )


def _rebucket_by_rarest_shingles(
    unresolved_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Rebucket each document by every shingle that could be the rarest one it shares with a near-duplicate.

    A shingle qualifies if its weight plus that of all more frequent shingles in the document reaches the threshold.
    Shingles that occur in no other cluster are excluded, which filters out documents that only quote a passage.
    """
    doc_shingles = materialise(
        unresolved_docs.select("node", "class_id", inline(_weighted_shingles(config)))
    )
    shared_shingles = (
        doc_shingles.groupBy("bucket")
        .agg(
            _row_count(),
            (F.min("class_id") != F.max("class_id")).alias("across_classes"),
        )
        .filter("across_classes")
    )
    doc_window = Window.partitionBy("node")
    frequency_window = doc_window.orderBy(desc("row_count"), "bucket")
    bit_mask = expr("shiftleft(1L, int(bucket & 63))")
    word_index = pmod(shiftright("bucket", 6), lit(_BITMAP_WORDS))
    bitmap = (
        bit_or(when(word_index == i, bit_mask).otherwise(0)).over(doc_window)
        for i in range(_BITMAP_WORDS)
    )
    shingle_stats = struct(
        F.sum("weight").over(frequency_window).alias("this_and_commoner"),
        lead("bucket").over(frequency_window).alias("next_rarer"),
        F.sum("weight").over(doc_window).alias("shareable"),
        F.min("weight").over(doc_window).alias("least_weight"),
        array(*bitmap).alias("bitmap"),
    )
    shared_doc_shingles = join_group_summary(
        doc_shingles, shared_shingles, "bucket", salt="node"
    )
    with_stats = shared_doc_shingles.select(
        "bucket", "node", shingle_stats.alias("outline")
    )
    return with_stats.filter(
        col("outline.this_and_commoner") >= config.threshold - _TOLERANCE
    )


def _is_candidate_pair(left: Column, right: Column, config: SimilarityConfig) -> Column:
    """Check whether two members of a bucket need exact verification, given their ``outline`` statistics.

    A pair is pruned only if it cannot reach the threshold or also shares the bucket of a rarer shingle. If the shared
    shingles make up fractions a and b of the documents' weights, similarity is at most ab / (a + b - ab). Each bit
    set in only one bitmap implies a shingle that is not shared.
    """

    def can_reach_threshold(a: Column, b: Column) -> Column:
        return a * b >= (config.threshold - _TOLERANCE) * (a + b - a * b)

    def max_shared_weight(stats: Column, other_stats: Column) -> Column:
        unshared_counts = zip_with(
            stats.bitmap,
            other_stats.bitmap,
            lambda x, y: bit_count(x.bitwiseAND(bitwise_not(y))),
        )
        return stats.shareable - stats.least_weight * aggregate(
            unshared_counts, lit(0), lambda acc, x: acc + x
        )

    shares_rarer_bucket = (left.next_rarer == right.next_rarer).eqNullSafe(True)
    passes_prefilter = ~shares_rarer_bucket & can_reach_threshold(
        left.this_and_commoner, right.this_and_commoner
    )
    return when(
        passes_prefilter,
        can_reach_threshold(
            max_shared_weight(left, right), max_shared_weight(right, left)
        ),
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs whose exact similarity reaches the threshold."""

    @arrow_udf("double")
    def exact_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=16)(
            lambda text: extract_shingles(text, config.shingle_words)
        )
        text_pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [
                probability_jaccard(get_shingles(left), get_shingles(right))
                for left, right in text_pairs
            ],
            pa.float64(),
        )

    pairs = materialise(pairs.select("node", "pivot").distinct())
    pivot_counts = pairs.groupBy("pivot").agg(_row_count())
    with_text = pairs.join(texts.hint("merge"), "node")
    with_both_texts = join_salted(
        with_text,
        texts.toDF("pivot", "other"),
        "pivot",
        salt="node",
        sizes=pivot_counts,
    )
    return with_both_texts.filter(
        exact_similarity("text", "other") >= config.threshold - _TOLERANCE
    ).select("node", "pivot")


def _minhash_sketch(config: SimilarityConfig) -> Column:
    """Compute a digest of the text's weighted shingles and its LSH band keys."""

    @arrow_udf("struct<content: binary, bands: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        digests, band_keys = [], []
        for text in texts:
            shingles = extract_shingles(text.as_py(), config.shingle_words)
            digests.append(
                xxh3_128_digest(shingles.hashes.tobytes() + shingles.weights.tobytes())
            )
            band_keys.append(
                compute_band_keys(
                    compute_signature(shingles, config.bands * config.band_slots),
                    config.bands,
                )
            )
        columns = [
            pa.array(digests, pa.binary()),
            pa.array(band_keys, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["content", "bands"])

    return sketch("text")


def _weighted_shingles(config: SimilarityConfig) -> Column:
    @arrow_udf("array<struct<bucket: long, weight: double>>")
    def weighted_shingles(texts: pa.Array) -> pa.Array:
        hashes, weights = zip(
            *(extract_shingles(text.as_py(), config.shingle_words) for text in texts)
        )
        columns = [np.concatenate(hashes).view(np.int64), np.concatenate(weights)]
        entries = pa.StructArray.from_arrays(columns, ["bucket", "weight"])
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, hashes)]), entries)

    return weighted_shingles("text")
