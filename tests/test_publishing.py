"""Tests for CSV exports, the dashboard summary, the refresh pipeline and the CLI."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from kerbline.cli import main
from kerbline.errors import CorruptSnapshotError, MissingInputError, RejectedDataError
from kerbline.plans import publication
from kerbline.publishing.exports import build_area_index, export_by_area
from kerbline.refresh import STAGES, RefreshPipeline
from kerbline.schemas import AREA, CRASH_SCHEMA
from kerbline.sources.stored import VersionedFolder
from kerbline.warehouse.build import open_warehouse
from tests.builders import (
    crash,
    make_download_tables,
    frame,
    response,
    make_valid_tables,
    write_tables,
)
from tests.compare import collect_as_dict, values


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def outputs(spark, root):
    exports_dir = Path(VersionedFolder(spark, f"{root}/exports").current())
    summary = json.loads(
        Path(root, "dashboard", "summary.json").read_text(encoding="utf-8")
    )
    return {
        folder.stem: read_csv_rows(folder) for folder in exports_dir.iterdir()
    }, summary


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    downloads_dir = write_tables(
        tmp_path_factory.mktemp("downloads"),
        **make_download_tables(make_valid_tables()),
    )
    pipeline = RefreshPipeline(
        spark, downloads_dir, str(tmp_path_factory.mktemp("root"))
    )
    pipeline.run()
    return pipeline


def test_exports_are_plain_csv_with_shared_area_keys(spark, refreshed):
    tables, _ = outputs(spark, refreshed.root)
    assert len(tables) == 10
    assert [row["year_key"] for row in tables["dim_year"]] == [
        "2001",
        "2020",
        "2021",
        "2023",
        "2024",
        "2025",
    ]
    assert [(row["lga_key"], row["lga"]) for row in tables["dim_lga"]] == [
        ("1", "Alder City"),
        ("2", "Birch Shire"),
    ]
    assert [row["lga_key"] for row in tables["fact_lga_population"]] == ["1"] * 25 + [
        "2"
    ] * 25
    location_keys = [int(row["location_key"]) for row in tables["dim_location"]]
    assert location_keys == sorted(
        {int(row["location_key"]) for row in tables["fact_crash"]}
    )
    crashes = {row["year_key"]: row for row in tables["fact_crash"]}
    assert (
        len(crashes["2024"]),
        crashes["2024"]["lga_key"],
        crashes["2023"]["lga_key"],
    ) == (42, "2", "")
    assert crashes["2020"]["crash_street"] == 'Mill Rd, "old"\nalignment'


def test_dashboard_summary_preserves_order_and_nulls(spark, refreshed):
    _, summary = outputs(spark, refreshed.root)
    assert set(summary["metadata"]) == {
        "analysis_period",
        "population_denominator",
        "rate_caveat",
        "low_count_rule",
    }
    assert [year["year_key"] for year in summary["statewide_trend"]] == [
        2020,
        2021,
        2023,
        2024,
    ]
    assert [list(area.values()) for area in summary["top_burden_lgas"]] == [
        [1, "Alder City", 1, 2, 3, 300.0, 1],
        [2, "Birch Shire", 0, 1, 1, 200.0, 1],
        [3, "Unknown", 0, 0, 0, None, 1],
    ]
    assert summary["top_rate_lgas_min_100_fsi"] == []
    regions = summary["police_region_factor_profile"]
    assert [list(region.values()) for region in regions] == [
        ["North", 7, 0.0, 0.0, 0.0]
    ]


def test_rerunning_stages_individually_is_idempotent(spark, refreshed):
    def normalise_row_order(tables, summary):
        return {name: sorted(map(str, rows)) for name, rows in tables.items()}, summary

    before = normalise_row_order(*outputs(spark, refreshed.root))
    for stage in STAGES:
        RefreshPipeline(spark, refreshed.downloads, refreshed.root).run([stage])
    assert normalise_row_order(*outputs(spark, refreshed.root)) == before


def test_rejected_release_leaves_previous_warehouse_current_and_valid(
    spark, refreshed, tmp_path
):
    root = str(shutil.copytree(refreshed.root, tmp_path / "root"))
    duplicates = [crash(crash_ref_number="twice")] * 2
    downloads_dir = write_tables(
        tmp_path / "in",
        **make_download_tables(make_valid_tables(*duplicates), "second", day=1),
    )
    pipeline = RefreshPipeline(spark, downloads_dir, root)
    with pytest.raises(RejectedDataError, match="repeated keys"):
        pipeline.run(["ingest", "population", "warehouse"])
    assert pipeline.snapshots.latest().retrieval.retrieval_id == "second"
    assert open_warehouse(spark, pipeline.warehouse_root).retrieval_id() == "first"
    pipeline.run(["validate"])
    RefreshPipeline(spark, downloads_dir, root, retrieval_id="first").run(["warehouse"])


def test_release_failing_row_check_is_not_published(
    spark, command, refreshed, tmp_path, capsys
):
    root = str(shutil.copytree(refreshed.root, tmp_path / "root"))
    invalid_tables = make_valid_tables(crash(count_casualty_total=-1))
    pipeline = RefreshPipeline(
        spark,
        write_tables(
            tmp_path / "in", **make_download_tables(invalid_tables, "second", day=1)
        ),
        root,
    )
    with pytest.raises(RejectedDataError, match="nonnegative_counts"):
        pipeline.run()
    current = open_warehouse(spark, pipeline.warehouse_root)
    assert current.retrieval_id() == "first" and outputs(spark, root) == outputs(
        spark, refreshed.root
    )
    assert command("superseded", pipeline.warehouse_root) == 0
    assert current.folder not in capsys.readouterr().out


@pytest.mark.parametrize("damage", ["lost", "shortened", "altered", "population"])
def test_corrupt_snapshot_aborts_refresh_before_outputs_change(
    spark, refreshed, tmp_path, damage
):
    root = shutil.copytree(refreshed.root, tmp_path / "root")
    pattern = (
        "lga_population.csv" if damage == "population" else "crash_locations.csv/*"
    )
    target_file = max(
        root.glob(f"raw/first/{pattern}"), key=lambda path: path.stat().st_size
    )
    content = target_file.read_bytes()
    if damage == "lost":
        target_file.unlink()
    else:
        target_file.write_bytes(
            content[:-50] if damage == "shortened" else content.replace(b"0", b"1")
        )

    before = sorted(root.glob("[wed]*/*"))
    with pytest.raises(CorruptSnapshotError):
        RefreshPipeline(spark, refreshed.downloads, str(root)).run(
            STAGES[3:] if damage == "population" else STAGES
        )
    assert sorted(root.glob("[wed]*/*")) == before


def test_expected_row_count_mismatch_fails_validation(spark, refreshed, tmp_path):
    root = str(shutil.copytree(refreshed.root, tmp_path / "root"))
    with pytest.raises(RejectedDataError, match="crash_row_count"):
        RefreshPipeline(spark, refreshed.downloads, root, expected_rows=7).run(
            ["validate"]
        )


def test_failed_check_is_reported_and_blocks_outputs(spark, tmp_path):
    downloads_dir = write_tables(
        tmp_path / "in", **make_download_tables(make_valid_tables(crash("Elm Town")))
    )
    assert (
        publication.full_refresh(
            spark, downloads_dir, output=str(tmp_path / "out")
        ).collect()
        == []
    )
    with pytest.raises(RejectedDataError, match="population_lga_match"):
        RefreshPipeline(spark, downloads_dir, str(tmp_path / "out")).run(["outputs"])
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "raw",
        "reports",
        "warehouse",
    }


def test_refresh_requires_population_from_same_retrieval(spark, tmp_path):
    tables = make_download_tables(make_valid_tables())
    tables["population_responses"] = [
        response("other", 0, tables["population_responses"][0]["payload"])
    ]
    pipeline = RefreshPipeline(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    with pytest.raises(RejectedDataError, match="population"):
        pipeline.run()
    with pytest.raises(MissingInputError, match="population_manifest"):
        pipeline.run(["warehouse"])


def test_export_partitions_by_area_and_rerun_leaves_no_stale_partitions(
    spark, tmp_path
):
    long_label = "\N{LATIN CAPITAL LETTER E WITH ACUTE}l " * 200 + "x"
    labels = ["Elm Town", "ELM Town", "O'Fir, East/../x", long_label, "Unknown", None]
    exported_df = export_by_area(
        frame(spark, "crash_locations", map(crash, labels)), str(tmp_path)
    )
    assert collect_as_dict(
        build_area_index(exported_df), "lga", "crash_count"
    ) == dict.fromkeys(labels, 1)
    partition_dirs = list(
        Path(VersionedFolder(spark, str(tmp_path)).current()).glob("area=*")
    )
    assert len({partition_dir.name.lower() for partition_dir in partition_dirs}) == len(
        labels
    )

    export_by_area(frame(spark, "crash_locations", [crash()]), str(tmp_path))
    (partition_dir,) = Path(VersionedFolder(spark, str(tmp_path)).current()).glob(
        "area=*"
    )
    (row,) = read_csv_rows(partition_dir)
    assert list(row) == CRASH_SCHEMA.names and row[AREA] == "Alder City"


@pytest.mark.parametrize("shuffled", [False, True])
def test_skewed_area_is_split_across_tasks_even_with_duplicate_rows(
    spark, tmp_path, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    crashes_df = frame(
        session,
        "crash_locations",
        [crash("Large")] * 400 + [crash("Small") for _ in range(20)],
    )
    exported_df = export_by_area(
        crashes_df.repartition(16) if shuffled else crashes_df.coalesce(1),
        str(tmp_path),
        rows_per_part=20,
    )
    assert collect_as_dict(build_area_index(exported_df), "lga", "crash_count") == {
        "Large": 400,
        "Small": 20,
    }
    assert sum("area=Small" in path for path in exported_df.inputFiles()) == 1
    assert sum("area=Large" in path for path in exported_df.inputFiles()) > 1


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr("kerbline.cli.build_session", lambda master: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_cli_lists_and_runs_jobs_with_settings(
    spark, command, small_dir, tmp_path, capsys
):
    assert command("jobs") == 0
    assert "lga_priority" in capsys.readouterr().out
    settings_path = tmp_path / "settings.json"
    output_path = tmp_path / "saved"
    settings_path.write_text('{"shortlist_size": 2}')
    assert (
        command(
            "run",
            "top_burden_areas",
            "--data",
            small_dir,
            "--settings",
            settings_path,
            "--save",
            output_path,
        )
        == 0
    )
    assert values(spark.read.parquet(str(output_path)), "position") == [(1,), (2,)]


def test_cli_forwards_options_and_sets_exit_code(command, tmp_path, capsys):
    data_dir = write_tables(tmp_path, **make_valid_tables())
    assert command("run", "warehouse_validate", "--data", data_dir) == 0
    assert (
        command("run", "warehouse_validate", "--data", data_dir, "--expected-rows", 7)
        == 1
    )
    assert capsys.readouterr().out.count("crash_row_count") == 2
    assert (
        command(
            "run", "top_contexts", "--data", data_dir, "--lga", "Birch Shire", "--k", 1
        )
        == 0
    )
    assert (
        "Birch Shire" in (stdout := capsys.readouterr().out)
        and "Alder City" not in stdout
    )
    assert (
        command("run", "period_kpis", "--data", data_dir, "--lga", "Birch Shire") == 1
    )


def test_cli_queries_warehouse_and_reports_errors(command, refreshed, tmp_path, capsys):
    assert (
        command(
            "sql",
            "SELECT lga FROM vw_lga_recent_priority",
            "--warehouse",
            refreshed.warehouse_root,
        )
        == 0
    )
    assert "Birch Shire" in capsys.readouterr().out
    assert (
        command(
            "sql",
            "SELECT nope FROM fact_crash",
            "--warehouse",
            refreshed.warehouse_root,
        )
        == 1
    )
    assert "`nope` cannot be resolved" in capsys.readouterr().err
    assert (
        command("refresh", "--data", tmp_path, "--root", tmp_path, "--stage", "outputs")
        == 1
    )
    assert "nothing has been published" in capsys.readouterr().err
