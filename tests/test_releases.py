"""Tests for release ingestion: raw files, acceptance checks, audit, rollover and history. All data is synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from kerbline import DEFAULTS, PopulationSource
from kerbline.operators.execution import compute_content_digest
from kerbline.plans import ingestion, inputs, updates
from kerbline.quality import acceptance
from kerbline.schemas import AREA, CRASH_REF, CRASH_SCHEMA
from kerbline.sources.stored import StoredTable, VersionedFolder
from kerbline.warehouse.history import CrashHistory
from kerbline.warehouse.revisions import CrashTable
from tests import builders
from tests.builders import (
    START,
    crash,
    frame,
    generate_crashes,
    notice,
    revision,
    write_tables,
)
from tests.compare import collect_as_dict, values, get_writer_task_ids

CUT_OFF = int((START + timedelta(hours=5)).timestamp()) * 10**6


def crashes(spark, *refs, **lga_by_ref):
    rows = [crash(crash_ref_number=ref) for ref in refs]
    rows += [crash(lga, crash_ref_number=ref) for ref, lga in lga_by_ref.items()]
    return frame(spark, "crash_locations", rows)


def test_changed_release_replaces_stored_release(spark, tmp_path):
    for row_count in 1, 3, 3:
        data_dir = write_tables(
            tmp_path / "data", crash_locations=[crash(crash_ref_number="a")] * row_count
        )
        assert (
            updates.revision_merge(
                spark, data_dir, output=str(tmp_path / "table")
            ).count()
            == row_count
        )
    assert (
        len(
            [
                path
                for path in (tmp_path / "table" / "release").iterdir()
                if path.is_dir()
            ]
        )
        == 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [{}, {}, crash(crash_ref_number=" a", crash_latitude=float("nan"))] * 2],
)
def test_unchanged_release_is_detected_by_raw_content_digest(spark, tmp_path, rows):
    release_df = frame(spark, "crash_locations", rows)
    table = CrashTable(spark, str(tmp_path))
    table.store_release(release_df, "new", CUT_OFF)
    assert table.release.notes() == {
        "release_name": "new",
        "cut_off": CUT_OFF,
        "source": compute_content_digest(release_df),
    }
    segments = table.release.segments()
    table.store_release(release_df, "new", CUT_OFF)
    assert table.release.segments() == segments and table.read().count() == len(rows)


def test_rollover_is_atomic_and_keeps_only_revisions_after_cut_off(
    spark, tmp_path, monkeypatch
):
    revision_rows = [
        revision(1, "a", 5),
        revision(2, "b", 6),
        revision(3, "c", 1, withdrawn=True),
    ]
    revisions_df = frame(spark, "crash_revisions", revision_rows)
    table = CrashTable(spark, str(tmp_path))
    table.store_release(crashes(spark, "a", "b", "c"), "old")
    table.merge(revisions_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_switch", lambda *_, **__: 1 / 0)
        table.store_release(crashes(spark, "a", "b", "c", None), "new", CUT_OFF)
    assert values(table.read(), CRASH_REF, "revision_id") == [("a", 1), ("b", 2)]

    table.store_release(crashes(spark, "a", "b", "c", None), "new", CUT_OFF)
    table.merge(revisions_df)
    assert values(table.read(), CRASH_REF, "revision_id") == [
        (None, None),
        ("a", None),
        ("b", 2),
        ("c", None),
    ]
    assert values(table.revised.read(), "revision_id") == [(2,)]
    assert (
        table.release.notes().items()
        >= {"release_name": "new", "cut_off": CUT_OFF}.items()
    )


def test_audit_reports_changes_not_explained_by_revisions(spark):
    old_df = crashes(
        spark, "same", "same", "lost", "overlooked", "taken", "gone", "late", None
    )
    new_df = crashes(
        spark, " same", "overlooked", "gone", "late", "new", taken="Elm Town"
    )
    revision_rows = [
        revision(1, "overlooked", 5, lga="Elm Town"),
        revision(2, "taken", 1, lga="Elm Town"),
    ]
    revision_rows += [
        revision(3, "gone", 1, withdrawn=True),
        revision(4, "late", 6, withdrawn=True),
        revision(5, "added", 1),
    ]
    assert values(
        acceptance.find_unexplained_changes(
            old_df, frame(spark, "crash_revisions", revision_rows), new_df, CUT_OFF
        )
    ) == [
        ("added", "lost", 5, True),
        ("gone", "unexpected", 3, True),
        ("lost", "lost", None, False),
        ("new", "unexpected", None, False),
        ("overlooked", "different", 1, True),
    ]


@pytest.mark.parametrize(
    "announced, verdicts",
    [
        ({2020: 2, 2021: 1}, (True, True)),
        ({2020: 1, 2021: 3}, (False, True)),
        ({2020: 3, 2021: 0}, (True, False)),
    ],
)
def test_release_is_published_only_if_it_matches_notices(
    spark, tmp_path, announced, verdicts
):
    release_df = frame(
        spark, "crash_locations", [crash(year=year) for year in (2020, 2021, 2021)]
    )
    notices_df = frame(
        spark,
        "release_notices",
        [notice("any", 0, year, count) for year, count in announced.items()],
    )
    report_df = acceptance.accept_release(release_df, notices_df, str(tmp_path))
    assert values(
        report_df, "loaded_rows", "row_count_passed", "year_range_passed"
    ) == [(1, *verdicts), (2, *verdicts)]
    assert VersionedFolder(spark, str(tmp_path)).exists() == all(verdicts)
    (report_path,) = tmp_path.glob(f"*/{acceptance.REPORT_FILE}")
    assert json.loads(report_path.read_text())["observed"] == {
        "row_count": 3,
        "year_range": "2020 to 2021",
    }


def test_release_fact_table_is_partitioned_by_year_without_shuffle(spark, tmp_path):
    years = (2020, 2021, 2022)
    notices_df = frame(
        spark, "release_notices", [notice("any", 0, year, 10) for year in years]
    )
    report_df = acceptance.accept_release(
        generate_crashes(spark, 30, tasks=3), notices_df, str(tmp_path)
    )
    assert values(report_df, "crash_year", "loaded_rows", "accepted") == [
        (year, 10, True) for year in years
    ]
    task_ids_by_partition = {
        folder.name: get_writer_task_ids(folder)
        for folder in tmp_path.glob("*/fact_crash/year_key=*")
    }
    assert task_ids_by_partition == {f"year_key={year}": [0, 1, 2] for year in years}


def test_history_supports_point_in_time_queries(spark, tmp_path):
    revision_rows = [
        revision(1, "a", 1, lga="Beaten"),
        revision(2, "a", 1, lga="Birch Shire"),
    ]
    revision_rows += [
        revision(3, "a", 2, withdrawn=True),
        revision(4, "a", 100, lga="Elm Town"),
    ]
    history = CrashHistory(spark, str(tmp_path))
    history.rebuild(
        crashes(spark, "a"), frame(spark, "crash_revisions", revision_rows * 2)
    )
    areas = [
        values(history.as_of(START + timedelta(hours=hour)), AREA)
        for hour in (0, 1, 2, 99, 100)
    ]
    assert areas == [[("Alder City",)], [("Birch Shire",)], [], [], [("Elm Town",)]]
    assert values(history.read(), "revision_id", "ended_by") == [
        (None, "correction"),
        (2, "withdrawal"),
        (4, None),
    ]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write schema drift cases: retrieval 'first' adds and renames vehicle_types columns; 'second' drops a crash column."""
    tables = builders.make_download_tables(builders.make_valid_tables())
    csv_by_url = {
        builders.url(
            "vehicle_types"
        ): "Crash Year,Lorry,Involving Truck,Content,\ntbc,Yes,No, new \n",
        builders.url("crash_locations", "v2"): builders.to_csv_text(
            CRASH_SCHEMA.names[:-1], [crash()]
        ),
    }
    tables["source_files"] += [
        {"file_id": -n, "url": url, "content": csv_by_url[url]}
        for n, url in enumerate(csv_by_url)
    ]
    second_payload = builders.make_catalogue_response(
        [*builders.make_catalogue_entries(), builders.make_catalogue_entries("v2")[0]]
    )
    tables["catalog_responses"].append(builders.response("second", 1, second_payload))
    tables["expected_resources"][1]["license"] = "Own Terms"
    return write_tables(tmp_path_factory.mktemp("deliveries"), **tables)


def test_profile_shows_schema_drift_and_does_not_count_malformed_values_as_null(
    spark, deliveries, tmp_path
):
    profile_df = ingestion.delivered_file_profile(spark, deliveries, str(tmp_path))
    null_counts = collect_as_dict(
        profile_df.filter("logical_name = 'vehicle_types'"), "column_name", "null_count"
    )
    assert (null_counts["crash_year"], null_counts["content"]) == (0, 1)
    assert values(
        profile_df.filter("column_name = 'count_unit_other'"), "retrieval_id"
    ) == [("first",)]
    assert (
        json.loads((tmp_path / "reports/second/source_profile.json").read_text())[
            "retrieval_id"
        ]
        == "second"
    )


def test_load_maps_headers_keeps_extra_columns_and_rejects_missing_crash_column(
    spark, deliveries, tmp_path
):
    settings = DEFAULTS.updated({"header_map": {"lorry": "involving_truck"}})
    report_df = ingestion.delivered_columns_load(
        spark, deliveries, settings, str(tmp_path)
    )
    assert values(report_df.filter("status != 'declared'")) == [
        ("first", "vehicle_types", "", "extra", 2, 0, None),
        ("first", "vehicle_types", "content", "extra", 2, 1, None),
        ("second", "crash_locations", "count_unit_other", "lacking", None, None, None),
    ]
    stored_df = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path / 'tables/first')).current()}/vehicle_types"
    )
    assert values(stored_df, "crash_year", "involving_truck", "content") == [
        (None, "Yes", "new"),
        (2022, None, None),
    ]
    assert not Path(tmp_path, "tables/second").exists()


def test_provenance_comes_from_resource_config_and_settings(spark, deliveries):
    settings = replace(
        DEFAULTS, population_source=PopulationSource(publisher="Census", license="Open")
    )
    provenance_df = ingestion.source_provenance(spark, deliveries, settings).filter(
        "license != 'Test Licence'"
    )
    assert values(
        provenance_df,
        "retrieval_id",
        "logical_name",
        "publisher",
        "license",
        "record_count",
    ) == [
        ("first", "lga_population", "Census", "Open", 3),
        ("first", "road_casualties", "Test Office", "Own Terms", 1),
        ("second", "road_casualties", "Test Office", "Own Terms", 1),
    ]
