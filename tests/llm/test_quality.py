"""Test quality signals against reference SQL, and calibration against exact arithmetic and held-out labels."""

import math
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from kerbline.llm import jobs, jobs_sql
from kerbline.llm.quality import (
    RiskPolicy,
    QualityRule,
    binomial_p_value,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
)
from kerbline.operators.execution import create_local_df
from tests.compare import assert_matches_sql, collect_as_dict, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    max_task_share,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)

VERDICT_COLUMNS = ("kept", "failed_rules", "guarantee")


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, quality int")


def generate_low_quality_text(seed):
    return "### ".join(words(40, seed))


def test_signals_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.quality_verdicts(spark, medium_dir).drop(*VERDICT_COLUMNS),
        jobs_sql.QUALITY_SIGNALS,
        medium_dir,
    )


def test_edge_case_signals_match_reference_sql_and_expected_counts(spark, tmp_path):
    sample_text = "a b c d e f <x>\n \n \nsame\nsame\nsame\r\na b\tc d e f"
    docs_df = documents(
        spark, [sample_text, "w w w w w", "w w w w w w", *EDGE_CASE_TEXTS]
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(make_labels_df(spark, []).toArrow(), tmp_path / "labels.parquet")
    verdicts_df = jobs.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts_df.drop(*VERDICT_COLUMNS), jobs_sql.QUALITY_SIGNALS, tmp_path
    )
    assert values(verdicts_df)[0] == (0, 16, 27, 2, 1, 12, True, False, "", "none")


def test_p_values_are_exact(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (3, 100),
        (5, 100),
        (20, 700),
        (21, 700),
        (130, 3000),
    ]
    df = create_local_df(spark, cases, "k long, n long")
    for k, n, p_value in values(df, "k", "n", binomial_p_value(df.k, df.n, 0.05)):
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert p_value == (pytest.approx(float(exact), rel=1e-9) if k < n / 20 else 1.0)


def test_false_rejection_bound_holds_per_stratum_even_if_stricter_cutoffs_reduce_error(
    spark,
):
    # Good documents score uniformly in [0, scale] for their stratum. Bad documents outnumber them 3:1
    # and score in the upper half of that range.
    rng = random.Random(1)
    scales = [0.3 + i / 30 for i in range(20)]
    samples = [(scale, quality) for scale in scales for quality in [1, 0, 0, 0] * 500]
    rows = [
        (n, n, str(s), False, s * rng.uniform(0 if is_good else 0.5, 1), 1)
        for n, (s, is_good) in enumerate(samples)
    ]
    schema = "doc_id long, row_key long, stratum string, base_failed boolean, score double, one int"
    policy = RiskPolicy(
        max_false_rejection=0.1,
        rules=[QualityRule("score", "score", "one", 1.0, 0.1)],
        levels=200,
    )
    labels_df = make_labels_df(spark, enumerate(is_good for _, is_good in samples))
    cutoffs = collect_as_dict(
        calibrate_cutoffs(create_local_df(spark, rows, schema), labels_df, policy),
        "stratum",
        "cutoffs.score",
    )
    false_rejection_rates = [1 - cutoffs[str(scale)] / scale for scale in scales]
    assert 0.02 < min(false_rejection_rates) and max(false_rejection_rates) <= 0.1


def test_rejects_low_quality_and_keeps_clean_documents_on_held_out_labels(
    spark, large_dir
):
    labels_df = jobs.read_table(spark, large_dir, "labels")
    verdicts_df = evaluate_quality(
        jobs.read_table(spark, large_dir, "documents"),
        labels_df.filter("hash(doc_id) > 0"),
    )
    held_out_df = verdicts_df.filter("NOT base_failed").join(
        labels_df.filter("hash(doc_id) <= 0"), "doc_id"
    )
    keep_rates = collect_as_dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")).alias("share")),
        "quality",
        "share",
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_sparse_strata_use_pooled_level_and_duplicate_or_null_ids_are_evaluated_per_row(
    spark,
):
    labelled_rows = [(i, generate_text(40, i), None) for i in range(100)] + [
        (100, generate_low_quality_text(1), None)
    ]
    duplicate_id_rows = [
        (200, generate_text(40, 7), "xx"),
        (200, generate_text(40, 7), "xx"),
        (200, generate_low_quality_text(2), "xx"),
    ]
    null_id_rows = [
        (None, generate_text(40, 8), "xx"),
        (None, generate_low_quality_text(3), "xx"),
        (None, None, None),
    ]
    ids, texts, langs = zip(*labelled_rows, *duplicate_id_rows, *null_id_rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids, langs),
        "kept",
        "row_key",
        "stratum",
        "level",
        "n_words",
    )
    labels_df = make_labels_df(
        spark,
        [*((i, 1) for i in range(100)), (100, 0), (5, 1), (6, 0), (7, None), (None, 1)],
    )

    assert collect_as_dict(
        evaluate_quality(docs_df, labels_df), "stratum", "guarantee"
    ) == {None: "stratum", "xx": "pooled"}
    filtered_df = filter_by_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns and not uses_python_udf(filtered_df)
    assert values(filtered_df, "doc_id", "text", "lang") == [
        null_id_rows[0],
        *labelled_rows[:100],
        *duplicate_id_rows[:2],
    ]


def test_applies_no_rules_with_insufficient_labels(spark):
    docs_df = documents(spark, [generate_text(40, 1), generate_low_quality_text(1)])
    labels_df = make_labels_df(spark, [(0, 1), (1, 0)])
    assert (
        values(evaluate_quality(docs_df, labels_df), "kept", "guarantee")
        == [(True, "none")] * 2
    )
    assert filter_by_quality(docs_df.limit(0), labels_df).collect() == []


def test_skewed_language_is_distributed_across_tasks(unaided_spark):
    docs_df = documents(
        unaided_spark,
        [generate_text(20, seed) for seed in range(800)],
        langs=["en"] * 780 + ["xx"] * 20,
    )
    verdicts_df = evaluate_quality(
        docs_df, make_labels_df(unaided_spark, ((i, 1) for i in range(200)))
    )
    assert collect_as_dict(
        verdicts_df.groupBy("guarantee").count(), "guarantee", "count"
    ) == {"stratum": 780, "pooled": 20}
    assert max_task_share(verdicts_df) < 0.35


def test_duplicates_of_one_labelled_row_give_no_guarantee(spark):
    docs_df = documents(spark, [generate_text(40, 1)] * 300, [7] * 300)
    assert (
        values(
            evaluate_quality(docs_df, make_labels_df(spark, [(7, 1)] * 300)),
            "guarantee",
        )
        == [("none",)] * 300
    )
