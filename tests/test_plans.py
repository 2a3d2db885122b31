"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from kerbline.analytics import burden, priority
from kerbline.operators import joins
from kerbline.operators.joins import join_lookup, join_skipping_null_keys, repeated_keys
from kerbline.plans import (
    factors,
    ingestion,
    inputs,
    places,
    priorities,
    publication,
    quality,
    trends,
    warehousing,
)
from kerbline.quality import screening
from kerbline.schemas import CRASH_REF
from kerbline.sources import tables
from kerbline.warehouse.build import write_warehouse
from kerbline.warehouse.facts import population_by_area
from kerbline.warehouse.history import build_crash_versions
from kerbline.warehouse.revisions import CrashTable
from tests.builders import (
    RETRIEVAL,
    make_download_tables,
    frame,
    make_dataframes,
    generate_crashes,
    revision,
    make_valid_tables,
    write_tables,
)
from tests.compare import values


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def rows_per_task(df):
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return [row["count"] for row in partition_ids_df.groupBy("task").count().collect()]


def test_area_ranking_scans_crashes_once_with_column_pruning_and_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(priorities.lga_priority(spark, small_dir), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(crash_year.*)>", plan)
    assert re.findall(r"(\w+):string", read_schema) == ["loc_local_government_area"]
    assert "GreaterThanOrEqual(crash_year,2020)" in plan
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_period_filter_prunes_fact_table_partitions(spark, tmp_path, plan_of):
    warehouse = write_warehouse(
        make_dataframes(spark, make_valid_tables()),
        RETRIEVAL,
        str(tmp_path / "warehouse"),
    )
    plan = plan_of(
        priority.assign_burden_tiles(burden.aggregate_by_area_year(warehouse.crashes)),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*year_key#\d+L >= 2020", plan)


def test_crash_fact_build_has_no_shuffle_or_join(spark, small_dir, plan_of):
    assert not re.search(
        "Exchange|Join", plan_of(warehousing.fact_crash_build(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", [factors.top_contexts, places.corridor_ranking, places.map_point_sample]
)
def test_top_k_per_area_applies_limit_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, small_dir)))


def test_cube_pre_aggregates_before_expand(spark, small_dir, plan_of):
    plan = plan_of(trends.measure_cube(spark, small_dir))
    assert plan.index("Expand") < plan.rindex("Exchange")


def test_name_matching_runs_per_distinct_name_not_per_crash(spark, small_dir, plan_of):
    bridge_df = warehousing.area_name_bridge(spark, small_dir)
    population_df = inputs.population(spark, small_dir)
    plan = plan_of(population_by_area(bridge_df, population_df, key="tmr_lga_name"))
    pre_shuffle_plan = plan[
        plan.index("Exchange hashpartitioning(loc_local") : plan.index("FileScan")
    ]
    assert "regexp" not in pre_shuffle_plan


def test_csv_records_are_split_once_without_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(ingestion.snapshot_crash_diff(spark, small_dir))
    assert plan.count("regexp_extract_all(concat(_record") == 1
    assert "transform(array(regexp_extract_all(concat(_record" in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_small_lookup_join_does_not_shuffle_crashes(spark, small_dir, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        warehousing.fact_crash_keyed(spark, small_dir)
    )


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for name, value in scaled_down_conf.items():
        session.conf.set(name, value)
    df = session.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS key", "md5(string(id)) AS note"
    )
    joined_df = join_lookup(df, repeated_keys(df, ["key"]), ["key"])
    partition_sizes = rows_per_task(
        joined_df.where("note != coalesce(string(row_count), '')")
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000


def test_null_join_keys_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 1600, 1, 16).selectExpr("if(id % 10 = 0, id, NULL) AS key")
    joined_df = join_skipping_null_keys(
        df, session.range(100).toDF("key"), "key", "left_anti"
    )
    assert (
        sum(partition_sizes := rows_per_task(joined_df)) == 1590
        and max(partition_sizes) < 1000
    )


def test_version_history_does_not_shuffle_unrevised_crashes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    revisions_df = frame(
        session,
        "crash_revisions",
        [revision(ref, str(ref), 1) for ref in range(0, 2000, 100)],
    )
    versions_df = build_crash_versions(
        generate_crashes(session, 2000, tasks=2), revisions_df
    )
    partition_stats_df = versions_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), count("valid_to").alias("ended")
    )
    partition_sizes, expired_counts = zip(*values(partition_stats_df, "rows", "ended"))
    assert (sum(partition_sizes), sum(expired_counts)) == (2020, 20)
    assert sum(size > 900 for size in partition_sizes) == 2


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("keys, max_words", [(0, 100), (300, 100), (300, 1)])
@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_prefiltered_join_matches_plain_join_even_with_saturated_filter(
    spark, monkeypatch, how, keys, max_words, threshold
):
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", max_words)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(3000).selectExpr(
        "id", "if(id % 7 = 0, NULL, string(id % 2000)) AS key"
    )
    lookup_df = spark.range(keys).selectExpr(
        "if(id % 50 = 0, NULL, string(id % 200 * 11)) AS key", "id AS found"
    )
    actual_df = join_skipping_null_keys(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and values(actual_df) == values(
        expected_df
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_left_side_is_scanned_once_when_lookup_is_broadcast(spark, plan_of, how):
    plan = plan_of(
        join_skipping_null_keys(spark.range(3000), spark.range(10), "id", how)
    )
    assert plan.count("Range (0, 3000") == 1 and "Exchange hashpartitioning" not in plan


@pytest.fixture
def passes_through(spark, monkeypatch):
    """Patch a function to count passes over the crash DataFrames it returns, assuming the six-crash valid tables."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def instrument(function_name, *modules):
        original = getattr(modules[0], function_name)

        def wrapper(*args, **kwargs):
            df = original(*args, **kwargs)
            return (
                df.mapInArrow(count_rows, df.schema) if CRASH_REF in df.columns else df
            )

        for module in modules:
            monkeypatch.setattr(module, function_name, wrapper)
        return lambda: row_counter.value / 6

    return instrument


@pytest.mark.parametrize(
    "job, most",
    [
        (quality.warehouse_validate, 3),
        (quality.source_profile, 3),
        (publication.bi_export, 2),
    ],
)
def test_jobs_stay_within_crash_scan_limit(spark, tmp_path, passes_through, job, most):
    get_pass_count = passes_through("read_source", tables, quality, publication)
    job(spark, write_tables(tmp_path, **make_valid_tables())).collect()
    assert 1 <= get_pass_count() <= most


def test_screening_join_is_evaluated_once(spark, tmp_path, passes_through):
    get_pass_count = passes_through("screen_crashes", screening)
    warehousing.screened_release_build(
        spark, write_tables(tmp_path, **make_valid_tables())
    ).collect()
    assert get_pass_count() == 1


@pytest.mark.parametrize(
    "job, most",
    [(warehousing.screened_release_build, 3), (warehousing.warehouse_build, 2)],
)
def test_build_does_not_rescan_crashes_for_row_counts(
    spark, tmp_path, passes_through, job, most
):
    get_pass_count = passes_through("read_source", tables, warehousing)
    job(spark, write_tables(tmp_path, **make_valid_tables())).collect()
    assert 1 <= get_pass_count() <= most


def test_new_release_is_stored_in_one_pass(spark, tmp_path, passes_through):
    get_pass_count = passes_through("read_source", tables)
    release_df = tables.read_source(
        spark, write_tables(tmp_path, **make_valid_tables()), "crash_locations"
    )
    table = CrashTable(spark, str(tmp_path / "table"))
    table.store_release(release_df, "old")
    table.store_release(release_df, "new", cut_off=0)
    assert get_pass_count() == 2


def test_revisions_merged_in_one_batch_are_not_deduplicated_again_on_read(
    spark, tmp_path, plan_of
):
    table = CrashTable(spark, str(tmp_path))
    table.merge(
        frame(
            spark,
            "crash_revisions",
            [revision(1, "a", 2), revision(2, " a", 1), revision(3, None, 1)] * 2,
        )
    )
    for stored_table, expected_revision_id in (table.revised, 1), (table.set_aside, 3):
        assert not re.search("Exchange|Window", plan_of(stored_table.read()))
        assert values(stored_table.read(), "revision_id") == [(expected_revision_id,)]
