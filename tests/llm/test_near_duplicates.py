"""Tests for ProbMinHash and near-duplicate clustering against exact similarity and brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from kerbline.llm import jobs
from kerbline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kerbline.llm.probminhash import (
    probability_jaccard,
    extract_shingles,
    compute_signature,
)
from tests.compare import collect_as_dict, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    max_task_share,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def shingle_counts(text, shingle_size=5):
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    )


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(a, x_weight), Fraction(b, y_weight))
            for (a, b), n in weight_pairs.items()
        )
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def brute_force_clusters(texts):
    counts = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        if clusters[left] != clusters[right] and not counts[left].keys().isdisjoint(
            counts[right]
        ):
            if reference_similarity(counts[left], counts[right]) >= Fraction(4, 5):
                low, high = sorted((clusters[left], clusters[right]))
                clusters = {
                    doc_id: low if cluster_id == high else cluster_id
                    for doc_id, cluster_id in clusters.items()
                }
    return clusters


def test_probability_jaccard_is_exact_and_signature_approximates_it():
    rng = random.Random(1)
    for _ in range(40):
        texts = [
            " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(1, 80)))
            for _ in range(2)
        ]
        left, right = (extract_shingles(text, 1) for text in texts)
        expected = float(
            reference_similarity(*(shingle_counts(text, 1) for text in texts))
        )
        assert probability_jaccard(left, right) == pytest.approx(expected)
        assert np.mean(
            compute_signature(left, 4000) == compute_signature(right, 4000)
        ) == pytest.approx(expected, abs=0.035)


def test_signature_samples_shingles_in_proportion_to_weight():
    shingles = extract_shingles("heavy " * 5000 + generate_text(15_000, 2), 1)
    signature = compute_signature(shingles, 2000)
    assert np.isin(signature, shingles.hashes).all()
    assert np.mean(
        signature == shingles.hashes[shingles.weights.argmax()]
    ) == pytest.approx(0.25, abs=0.03)


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    base = words(300, 4)
    passage = words(90, 5)
    texts = [base[start : start + 100] for start in range(0, 90, 9)]
    texts += [words(44, 6), words(54, 6), words(43, 7), words(53, 7)]
    for seed in range(100, 160):
        suffix = words(rng.randrange(2, 40), seed)
        texts += [
            passage + suffix,
            passage + suffix + words(rng.randrange(25), seed + 0.5),
        ]
    rng.shuffle(texts)
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, "ONE\n"]
    actual = collect_as_dict(
        cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))


def test_finds_all_matches_in_large_lsh_buckets_with_shared_passages(spark):
    rng = random.Random(8)
    passages = [words(20, seed) for seed in range(14)]
    texts = [
        " ".join(sum((passages[n] for n in sorted(rng.sample(range(14), 10))), []))
        for _ in range(70)
    ]
    texts += [
        f"{text} {generate_text(4, i + 0.5)}" for i, text in enumerate(texts[::5])
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(bands=12, band_slots=1)
    )
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_large_clusters_are_not_split(spark):
    exact_duplicates = [generate_text(60, 10)] * 400
    near_duplicates = [f"{generate_text(60, 11)} copy{i}" for i in range(400)]
    unrelated = [generate_text(60, seed) for seed in range(1000, 1400)]
    actual = collect_as_dict(
        cluster_near_duplicates(
            documents(spark, exact_duplicates + near_duplicates + unrelated)
        ),
        "doc_id",
        "class_id",
    )
    assert actual == dict(enumerate([0] * 400 + [400] * 400 + list(range(800, 1200))))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(80, 9)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, text),
        (9, None),
        (8, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "class_id", "node", "row", "content"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        (3, text + " more"),
        (8, ""),
    ]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_job_finds_duplicates_in_sample_corpus(spark, small_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_rows(small_dir)}
    )
    assert (
        collect_as_dict(jobs.duplicate_classes(spark, small_dir), "doc_id", "class_id")
        == expected
    )
    assert len(set(expected.values())) < len(expected)


def test_exact_duplicates_do_not_cause_partition_skew(unaided_spark):
    text = generate_text(60, 12)
    clusters_df = cluster_near_duplicates(
        documents(unaided_spark, [f"{text} more", *[text] * 800])
    )
    assert values(clusters_df) == [(doc_id, 0) for doc_id in range(801)]
    assert max_task_share(clusters_df) < 0.35
