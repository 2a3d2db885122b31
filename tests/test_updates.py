"""Tests for batch and streaming revision merges, including restarts, failures and duplicate delivery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.errors import ChangedSourceError
from kerbline.plans import updates
from kerbline.schemas import AREA, CRASH_REF, CRASH_SCHEMA
from kerbline.sources.stored import StoredTable
from kerbline.streaming.loads import FactLoad, FileManifest
from kerbline.streaming.revisions import AreaYearBurden, CrashUpsert, QualityMonitor
from kerbline.warehouse.revisions import CrashTable, LocationDimension
from tests.builders import (
    area,
    arrow_table,
    crash,
    make_crashes_df,
    frame,
    generate_crashes,
    revision,
    write_tables,
)
from tests.compare import collect_as_dict, values, get_writer_task_ids

RELEASE = [
    crash(crash_ref_number=ref) for ref in ("moved", " moved", "gone", "kept", None)
]
NEWER_REVISIONS = [
    revision(1, "moved", 9, lga="Birch Shire", casualties=(1, 2, 0, 0)),
    revision(2, "gone", 9, withdrawn=True),
    revision(4, "added", 5, withdrawn=None, lga=None),
    revision(5, " ", 30),
]
OLDER_REVISIONS = [
    revision(3, "added", 5),
    revision(6, "moved", 1),
    revision(7, "gone", 1),
    revision(8, "never", 1, withdrawn=True),
]
EXPECTED_MERGED_ROWS = [
    (None, None, "Alder City"),
    ("added", 4, None),
    ("kept", None, "Alder City"),
    ("moved", 1, "Birch Shire"),
]
parametrize_delivery_order = pytest.mark.parametrize(
    "deliveries",
    [
        (NEWER_REVISIONS, OLDER_REVISIONS, NEWER_REVISIONS),
        (OLDER_REVISIONS, NEWER_REVISIONS + NEWER_REVISIONS),
    ],
)


def write_input_file(job, table_name, rows):
    """Write the rows to a new Parquet file in the job's input directory and return that directory."""
    input_dir = Path(job.root, "inbox")
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a failure between writing a micro-batch and committing it."""
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in str(last_batch_id), f".{last_batch_id}.crc":
        (commits_dir / name).unlink(missing_ok=True)


def run_with_batch_retries(job, table_name, batches):
    """Run the job so that every micro-batch is processed twice."""
    for rows in batches:
        input_dir = write_input_file(job, table_name, rows)
        job.drain(input_dir)
        delete_last_commit(job)
        job.drain(input_dir)
    return job.result()


def fail(*_, **__):
    raise OSError("made-up outage")


@parametrize_delivery_order
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, deliveries):
    table = CrashTable(spark, str(tmp_path))
    table.store_release(frame(spark, "crash_locations", RELEASE))
    for rows in deliveries:
        table.merge(frame(spark, "crash_revisions", rows))
    assert table.read().columns == [*CRASH_SCHEMA.names, "revision_id"]
    assert values(table.read(), CRASH_REF, "revision_id", AREA) == EXPECTED_MERGED_ROWS
    assert values(table.set_aside.read(), "revision_id", CRASH_REF) == [(5, " ")]


def test_release_is_stored_without_shuffle(spark, tmp_path):
    table = CrashTable(spark, str(tmp_path))
    table.store_release(generate_crashes(spark, 30, tasks=3))
    (segment,) = table.release.segments()
    assert get_writer_task_ids(tmp_path / "release" / segment) == [0, 1, 2]
    assert values(table.read(), CRASH_REF, "crash_year") == sorted(
        (str(ref), 2020 + ref % 3) for ref in range(30)
    )


def test_release_partitioned_by_year_is_still_readable(spark, tmp_path):
    table = CrashTable(spark, str(tmp_path))
    release_df = generate_crashes(spark, 6, tasks=1)
    table.release.replace(release_df, ["crash_year"])
    assert values(table.read().drop("revision_id")) == values(release_df)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = CrashTable(spark, str(tmp_path))
    table.store_release(frame(spark, "crash_locations", RELEASE))
    before = values(table.read())
    monkeypatch.setattr(StoredTable, "_switch", fail)
    with pytest.raises(OSError):
        table.merge(frame(spark, "crash_revisions", NEWER_REVISIONS))
    assert values(table.read()) == before


def test_adding_locations_preserves_existing_keys(spark, tmp_path):
    dimension = LocationDimension(spark, str(tmp_path))
    dimension.add(make_crashes_df(spark, RELEASE))
    revisions_df = frame(
        spark,
        "crash_revisions",
        [*NEWER_REVISIONS, revision(9, "x", 0, withdrawn=True, lga="Elm Town")],
    )
    updated_df = dimension.add_revisions(revisions_df)
    assert collect_as_dict(updated_df, AREA, "is_new") == {
        "Alder City": False,
        "Birch Shire": True,
        None: True,
    }
    assert updated_df.filter("location_key = key_before").count() == 1
    rerun_df = dimension.add_revisions(revisions_df)
    keys = values(updated_df, AREA, "location_key")
    assert (
        values(rerun_df, AREA, "location_key")
        == values(rerun_df, AREA, "key_before")
        == keys
    )


@parametrize_delivery_order
def test_late_arriving_revision_does_not_restore_withdrawn_crash(
    spark, tmp_path, deliveries
):
    current_df = run_with_batch_retries(
        CrashUpsert(spark, str(tmp_path)), "crash_revisions", deliveries
    )
    assert values(current_df, "revision_id", "withdrawn") == [
        (1, False),
        (2, True),
        (4, False),
        (8, True),
    ]


@parametrize_delivery_order
def test_totals_retract_previous_values_of_revised_crash(spark, tmp_path, deliveries):
    job = AreaYearBurden(spark, str(tmp_path)).start_from(
        frame(spark, "crash_locations", RELEASE)
    )
    assert values(job.result()) == [(2022, "Alder City", 5, 5)]
    totals_df = run_with_batch_retries(job, "crash_revisions", deliveries)
    assert values(totals_df) == [
        (2022, None, 1, 1),
        (2022, "Alder City", 2, 2),
        (2022, "Birch Shire", 1, 3),
    ]


def test_totals_recover_from_failure_between_writes(spark, tmp_path, monkeypatch):
    release_df = frame(spark, "crash_locations", RELEASE)
    job = AreaYearBurden(spark, str(tmp_path)).start_from(release_df)
    monkeypatch.setattr(job.revised, "upsert", fail)
    with pytest.raises(StreamingQueryException):
        job.drain(write_input_file(job, "crash_revisions", NEWER_REVISIONS))

    restarted_job = AreaYearBurden(spark, str(tmp_path)).start_from(release_df)
    restarted_job.drain(
        write_input_file(
            job, "crash_revisions", [revision(9, "moved", 10, withdrawn=True)]
        )
    )
    assert values(restarted_job.result()) == [
        (2022, None, 1, 1),
        (2022, "Alder City", 2, 2),
    ]


def test_single_revision_batch_reads_only_one_release_bucket(spark, tmp_path):
    release_df = frame(
        spark, "crash_locations", [*RELEASE, *(crash() for _ in range(295))]
    )
    job = AreaYearBurden(spark, str(tmp_path)).start_from(release_df)
    bucket_files = list(tmp_path.glob("released/*/bucket=*/*.parquet"))
    unrelated_files = [
        path
        for path in bucket_files
        if "gone" not in pq.read_table(path)[CRASH_REF].to_pylist()
    ]
    assert len(unrelated_files) == len(bucket_files) - 1 > 20
    for path in unrelated_files:
        path.write_text("deliberately corrupted, so that reading it fails")
    job.drain(
        write_input_file(
            job, "crash_revisions", [revision(2, "gone", 9, withdrawn=True)]
        )
    )
    assert values(job.result()) == [(2022, "Alder City", 299, 299)]
    with pytest.raises(ChangedSourceError):
        job.start_from(frame(spark, "crash_locations", RELEASE))


def test_quality_monitor_deduplicates_revisions_and_counts_by_event_date(
    spark, tmp_path
):
    daily_counts_df = run_with_batch_retries(
        QualityMonitor(spark, str(tmp_path)),
        "crash_revisions",
        [NEWER_REVISIONS, OLDER_REVISIONS + NEWER_REVISIONS],
    )
    assert [(day.isoformat(), *counts) for day, *counts in values(daily_counts_df)] == [
        ("2025-07-01", 7, 2, 0, 0, 0, 0, 0),
        ("2025-07-02", 1, 0, 1, 0, 0, 0, 0),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_fact_load_preserves_source_duplicates_without_adding_more(spark, tmp_path):
    population_df = frame(
        spark, "lga_population", [area("Alder"), area("ALDER"), area("Unknown")]
    )
    job = FactLoad(spark, str(tmp_path), population_df)
    totals_df = run_with_batch_retries(
        job, "crash_locations", [RELEASE[:1], [RELEASE[0], crash("Unknown", None)]]
    )
    assert values(totals_df) == [(None, False, 1, 1, 5), (2022, True, 2, 2, 10)]
    assert (tmp_path / "fact_crash" / "year_key=2022").is_dir()


def test_manifest_flags_duplicate_files_arriving_out_of_order(spark, tmp_path):
    duplicate_file, original_file, other_file = (
        {"file_id": n, "url": url, "content": ""}
        for n, url in [(9, "a"), (3, "a"), (5, "b")]
    )
    manifest_df = run_with_batch_retries(
        FileManifest(spark, str(tmp_path)),
        "source_files",
        [[duplicate_file, other_file], [original_file]],
    )
    assert values(manifest_df, "file_id", "first_file_id", "is_repeat") == [
        (3, 3, False),
        (5, 5, False),
        (9, 3, True),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", crash_locations=RELEASE * 4)
    for _ in range(2):
        totals_df = updates.stream_fact_load(
            spark, data_dir, output=str(tmp_path / "fact")
        )
        assert values(totals_df, "crash_count") == [(20,)]
    write_tables(data_dir, crash_locations=RELEASE)
    with pytest.raises(ChangedSourceError):
        updates.stream_fact_load(spark, data_dir, output=str(tmp_path / "fact"))


def test_single_file_source_is_streamed_in_micro_batches(spark, tmp_path):
    frame(spark, "lga_population", []).write.parquet(
        str(tmp_path / "lga_population.parquet")
    )
    frame(spark, "crash_locations", RELEASE).coalesce(1).write.parquet(
        str(tmp_path / "crash_locations.parquet")
    )
    totals_df = updates.stream_fact_load(
        spark, str(tmp_path), output=str(tmp_path / "fact")
    )
    assert (
        values(totals_df, "crash_count") == [(5,)]
        and (tmp_path / "fact" / "checkpoint" / "commits" / "2").exists()
    )


def test_multi_file_source_is_streamed_in_place_in_micro_batches(spark, tmp_path):
    source_path = str(tmp_path / "crash_locations.parquet")
    output_dir = tmp_path / "fact"
    frame(spark, "lga_population", []).write.parquet(
        str(tmp_path / "lga_population.parquet")
    )
    for expected_count in 5, 10:
        frame(spark, "crash_locations", RELEASE).repartition(3).write.mode(
            "append"
        ).parquet(source_path)
        assert values(
            updates.stream_fact_load(spark, str(tmp_path), output=str(output_dir)),
            "crash_count",
        ) == [(expected_count,)]
    assert {path.name for path in output_dir.iterdir()} == {"checkpoint", "fact_crash"}
    assert (output_dir / "checkpoint" / "commits" / "3").exists()
