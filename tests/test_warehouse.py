"""Tests for building, validating, screening and querying the warehouse."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, lit

from kerbline import Period, Settings
from kerbline.analytics.views import build_analytical_views, run_sql
from kerbline.errors import MissingInputError, RejectedDataError
from kerbline.operators.checks import Check, run_checks, expect_no_rows_where
from kerbline.operators.execution import create_local_df
from kerbline.plans import priorities
from kerbline.quality.reconciliation import reconcile_layers
from kerbline.quality.screening import build_screened
from kerbline.quality.validation import (
    expect_persistence_within_period,
    validate_warehouse,
)
from kerbline.schemas import CRASH_SCHEMA
from kerbline.warehouse import dimensions, facts
from kerbline.warehouse.build import build_warehouse, open_warehouse
from tests.builders import (
    RETRIEVAL,
    area,
    crash,
    make_crashes_df,
    make_dataframes,
    make_population_df,
    make_valid_tables,
    write_tables,
)
from tests.compare import collect_as_dict, records, values

TABLES = make_valid_tables()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(make_dataframes(spark, TABLES), RETRIEVAL, folder).require_keys()
    return folder


@pytest.fixture
def warehouse(spark, root):
    return open_warehouse(spark, root)


def test_location_keys_distinguish_nulls_and_column_boundaries(spark):
    locations = [(None, "a"), ("a", None), (None, None), ("ab", "c"), ("a", "bc")]
    crashes_df = make_crashes_df(
        spark,
        [crash(lga, loc_suburb=suburb) for suburb, lga in locations + [(" a", "")]],
    )
    keys = values(dimensions.dim_location(crashes_df), "location_key")
    assert len(set(keys)) == len(keys) == 5
    assert keys == values(
        dimensions.dim_location(crashes_df.repartition(3)), "location_key"
    )
    assert keys == values(
        facts.fact_crash(crashes_df).select("location_key").distinct()
    )


def test_location_key_collision_raises(spark):
    with pytest.raises(Exception, match="share the key 7"):
        colliding_df = create_local_df(
            spark, [(7, "a"), (7, "b")], "location_key long, x string"
        )
        dimensions.require_distinct_keys(colliding_df).collect()


def test_unmatched_area_does_not_shift_surrogate_keys(spark):
    crashes_df = make_crashes_df(
        spark, [crash(name) for name in ("C Town", "B Town", "A Town", "Unknown", None)]
    )
    population_df = make_population_df(spark, [area("A"), area("C", 5), area("c", 9)])
    area_keys_df = dimensions.build_area_keys(dimensions.bridge_lga_name(crashes_df))
    assert collect_as_dict(
        dimensions.dim_lga(area_keys_df, population_df), "lga", "lga_key"
    ) == {"A Town": 1, "C Town": 3}
    assert values(facts.with_area_key(crashes_df, area_keys_df), "lga_key") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    estimates_df = facts.population_by_area(area_keys_df, population_df)
    assert values(estimates_df.filter("year_key = 2001")) == [
        (1, 2001, 1000),
        (3, 2001, 9),
    ]


def test_build_writes_all_tables_and_lineage(warehouse):
    assert len(warehouse.tables) == 11
    assert {
        path.name for path in Path(warehouse.folder).iterdir() if path.is_dir()
    } == set(warehouse.tables)
    assert Path(warehouse.folder, "fact_crash", "year_key=2020").is_dir()
    assert (
        collect_as_dict(warehouse["build_metadata"], "key", "value")["retrieval_id"]
        == RETRIEVAL.retrieval_id
    )


def test_duplicate_keys_keep_previous_warehouse_and_rebuild_is_deterministic(
    spark, root, warehouse
):
    invalid_tables = make_valid_tables(
        crash(crash_ref_number="x"), crash(crash_ref_number=" x")
    )
    invalid_tables["lga_population"].append(area("alder"))
    build = build_warehouse(make_dataframes(spark, invalid_tables), RETRIEVAL, root)
    assert build.repeated_keys == {"fact_crash": 1, "fact_lga_population": 25}
    with pytest.raises(RejectedDataError):
        build.require_keys()
    assert open_warehouse(spark, root).folder == warehouse.folder

    build_warehouse(make_dataframes(spark, TABLES), RETRIEVAL, root)
    rebuilt = open_warehouse(spark, root)
    assert rebuilt.folder != warehouse.folder
    assert all(
        values(rebuilt[name]) == values(table)
        for name, table in warehouse.tables.items()
    )


def test_build_requires_population_table(spark, tmp_path):
    sources = make_dataframes(
        spark, {name: rows for name, rows in TABLES.items() if name != "lga_population"}
    )
    with pytest.raises(MissingInputError, match="lga_population"):
        build_warehouse(sources, RETRIEVAL, str(tmp_path))


def test_valid_warehouse_passes_builtin_checks_and_runs_custom_checks(
    warehouse, tmp_path
):
    fact_df = warehouse["fact_crash"]
    custom_check = Check(
        "has_street",
        "Every crash names a street",
        expect_no_rows_where(fact_df, isnull("crash_street")),
    )
    report = validate_warehouse(
        warehouse, 6, str(tmp_path), extra_checks=[custom_check]
    )
    assert report.failures == ["has_street"]
    with pytest.raises(RejectedDataError, match="has_street"):
        report.require_pass()
    report_json = json.loads(Path(report.path).read_text())
    assert (
        len(report_json["checks"]),
        report_json["passed"],
        "generated_at_utc" in report_json,
    ) == (12, False, True)


def test_each_check_detects_its_violation(spark, warehouse, tmp_path):
    invalid_crash = crash(
        "Elm Town",
        1990,
        (-1, 0, 0, 0),
        crash_ref_number=None,
        crash_latitude=0.0,
        count_casualty_total=4,
    )
    invalid_tables = {
        "fact_crash": warehouse["fact_crash"].unionByName(
            facts.fact_crash(make_crashes_df(spark, [invalid_crash]))
        ),
        "dim_year": warehouse["dim_year"].withColumn("is_complete_year", lit(1)),
        "fact_lga_population": warehouse["fact_lga_population"].filter(
            "lga_match_name != 'birch'"
        ),
    }
    report = validate_warehouse(
        replace(warehouse, tables=warehouse.tables | invalid_tables), 6, str(tmp_path)
    )
    observed = collect_as_dict(
        report.outcomes().filter("NOT passed"), "check_id", "observed"
    )
    assert (observed.pop("crash_row_count"), observed.pop("year_range")) == (
        "7",
        "1990-2025",
    )
    assert list(observed.values()) == ["1"] * 8


def test_duplicate_area_year_fails_persistence_check(spark):
    rows = [(year, "Alder City", 1) for year in (2020, 2020, 2021, 2022, 2023, 2024)]
    area_years_df = create_local_df(
        spark, rows, "year_key long, lga string, fatal_and_serious_casualties long"
    )
    (outcome,) = run_checks(
        [
            Check(
                "persistence_max_five",
                "",
                expect_persistence_within_period(area_years_df),
            )
        ]
    )
    assert (outcome.passed, outcome.observed) == (False, "1")


def test_person_years_include_final_population_year_of_later_release(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, crash_locations=[crash(year=2025), crash(year=2026)]
    )
    pq.write_table(
        pa.Table.from_pylist([area("Alder", erp_2026=1500)]),
        tmp_path / "lga_population.parquet",
    )
    settings = Settings(
        release_years=Period(2001, 2026),
        last_complete_year=2026,
        period=Period(2022, 2026),
    )
    assert values(
        priorities.lga_priority(spark, data_dir, settings), "population_person_years"
    ) == [(2500,)]


def test_sql_resolves_tables_and_views_by_name(warehouse):
    query = """
        SELECT sum(crash_count), (SELECT count(*) FROM fact_crash),
               (SELECT sum(crash_count) FROM vw_police_region_factor_profile)
        FROM vw_recent_crash_context WHERE lga = :lga
    """
    assert values(run_sql(warehouse, query, {"lga": "Birch Shire"})) == [(1, 6, 7)]


def test_reconciliation_detects_missing_crash(spark, warehouse):
    incomplete_view_df = build_analytical_views(warehouse)[
        "vw_lga_yearly_burden"
    ].filter("year_key != 2020")
    reconciliation_df = reconcile_layers(
        make_dataframes(spark, TABLES)["crash_locations"],
        warehouse["fact_crash"],
        incomplete_view_df,
    )
    unexplained = collect_as_dict(
        reconciliation_df.filter("unexplained != 0"), "measure", "unexplained"
    )
    assert unexplained == {
        "crashes": 1,
        "fatalities": 1,
        "hospitalisations": 2,
        "all_casualties": 4,
    }


def test_screening_counts_null_and_duplicate_rows_when_all_rows_are_invalid(
    spark, tmp_path
):
    duplicate_crash = crash(None, crash_ref_number="twice", count_casualty_total=None)
    rows = [
        {},
        duplicate_crash,
        duplicate_crash | {"crash_ref_number": " twice"},
        crash(year=None),
    ]
    build = build_screened(
        make_dataframes(spark, TABLES | {"crash_locations": rows}),
        RETRIEVAL,
        str(tmp_path),
    )
    assert values(build.outcomes()) == [
        ("bad_year", None, 1, 1),
        ("no_reference", None, 1, None),
        ("repeated_reference", 2022, 2, None),
    ]
    assert build.quarantined_crashes.columns == [*CRASH_SCHEMA.names, "reason"]
    assert (build.warehouse.source_rows, build.warehouse["dim_year"].count()) == (0, 0)
    assert "crash_row_count" not in build.report.failures and not build.report.passed


def test_screening_publishes_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    invalid_by_reason = {
        "no_reference": crash(crash_ref_number="\t", year=None),
        "repeated_reference": crash(" Alder City ", year=1990),
        "bad_year": crash(year=2026, crash_latitude=0.0),
        "bad_coordinates": crash(crash_longitude=None, crash_latitude=150.0),
        "negative_count": crash(count_casualty_total=-1),
        "total_mismatch": crash(count_casualty_total=2),
        "unmatched_area": crash("Cedar Town"),
    }
    tables = make_valid_tables(
        *invalid_by_reason.values(), invalid_by_reason["repeated_reference"]
    )
    tables["lga_population"].append(area("Cedar (Qld)"))
    build = build_screened(make_dataframes(spark, tables), RETRIEVAL, str(tmp_path))

    quarantined = records(build.quarantined_crashes)
    assert len(quarantined) == 8
    assert all(
        invalid_by_reason[row["reason"]].items() <= row.items() for row in quarantined
    )
    assert values(build.quarantined_population, "lga_name_2025") == [
        ("Cedar",),
        ("Cedar (Qld)",),
    ]
    assert open_warehouse(spark, str(tmp_path))["fact_crash"].count() == 6

    single_year_build = build_screened(
        make_dataframes(spark, tables | {"crash_locations": [crash()]}),
        RETRIEVAL,
        str(tmp_path),
    )
    assert "year_range" in single_year_build.report.failures
    assert open_warehouse(spark, str(tmp_path)).folder == build.warehouse.folder
