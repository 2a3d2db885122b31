"""Tests for source mixing against reference implementations of sort-based sampling and budget redistribution."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from kerbline.llm import jobs
from kerbline.llm.columns import uniform
from kerbline.llm.mixing import MixConfig, mix_sources, plan_mix, compute_source_targets
from kerbline.operators.execution import create_local_df
from tests.compare import collect_as_dict, records, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_cyclic_weights(sources):
    return dict(
        zip(
            sorted(sources, key=lambda name: (name is None, name)),
            itertools.cycle([3, 1, 2]),
        )
    )


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.99, 5])
def test_redistributes_excess_budget_from_capped_sources(spark, budget):
    sizes = {
        "b": 10,
        "B": 5000,
        "é": 700,
        "\U0001f600": 0,
        "\uffee": 90,
        None: 300,
        "": 300,
    }
    sources_df = create_local_df(
        spark, list(sizes.items()), "source string, source_size long"
    )
    actual = collect_as_dict(
        compute_source_targets(sources_df, MixConfig((3, 1, 2), budget)),
        "source",
        "target",
    )
    assert actual == pytest.approx(
        reference_targets(sizes, make_cyclic_weights(sizes), budget, 2)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    sources_df = create_local_df(
        spark,
        [("a", 100), ("b", 100), (None, 10), ("c", 90)],
        "source string, source_size long",
    )
    actual = collect_as_dict(
        compute_source_targets(sources_df, MixConfig({"a": 1, None: 1, "c": 0}, 0.5)),
        "source",
        "target",
    )
    assert actual == {"a": 130, None: 20, "b": 0, "c": 0}


def test_selection_matches_per_source_sort_by_sampling_key(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["small", None]
    rows = [
        (n, rng.choice(sources), rng.randrange(50), rng.choice([0.1, 1.0]))
        for n in range(6000)
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id long, source string, tokens long, score double"
    )
    plan = records(
        plan_mix(
            docs_df.repartition(5),
            MixConfig((3, 1, 2), 0.8, size="tokens", quality="score", seed=4),
        )
    )
    draws = dict(values(docs_df, "doc_id", uniform("doc_id", lit(4))))

    for source in set(sources):
        source_rows = [row for row in plan if row["source"] == source]
        epochs, budget = divmod(source_rows[0]["target"], source_rows[0]["source_size"])
        for row in sorted(
            source_rows,
            key=lambda row: -math.log(draws[row["doc_id"]]) / rows[row["doc_id"]][3],
        ):
            assert row["copies"] == epochs + (budget > 0 and budget >= row["size"] / 2)
            budget -= row["size"]
    sampled_by_score = Counter(
        rows[row["doc_id"]][3]
        for row in plan
        if row["source"] == "hot" and row["copies"]
    )
    assert sampled_by_score[1.0] > 3 * sampled_by_score[0.1] > 0


def test_edge_case_rows_are_replicated_as_planned(spark):
    sources = [None, "blank", "blank", "a", "a", *["b"] * 6, None]
    docs_df = documents(
        spark, EDGE_CASE_TEXTS, [None, 1, 2, 3, 3, *range(4, 11)], sources=sources
    )
    docs_df = with_conflicting_columns(
        docs_df, "size", "turn", "row", "copies", "epochs", "target", "col"
    )
    mixed_df = mix_sources(docs_df, jobs.TRAINING_MIX)
    planned = values(plan_mix(docs_df, jobs.TRAINING_MIX), "doc_id", "copies")
    assert mixed_df.columns == docs_df.columns and not uses_python_udf(mixed_df)
    assert values(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in planned for _ in range(copies)
    ]
    assert planned.count((3, 2)) == 2
    assert mix_sources(docs_df.limit(0), jobs.TRAINING_MIX).collect() == []


def test_job_meets_source_targets_within_half_a_document(spark, medium_dir):
    rows = records(jobs.source_mix(spark, medium_dir))
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows(medium_dir)
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    sizes = {row["source"]: row["source_size"] for row in rows}
    for source, target in reference_targets(
        sizes, make_cyclic_weights(sizes), 1.5, 2
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["size"] for row in source_rows) == sizes[source] and source_rows[
            0
        ]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {row["copies"] for row in source_rows} <= {
            target // sizes[source],
            math.ceil(target / sizes[source]),
        }
