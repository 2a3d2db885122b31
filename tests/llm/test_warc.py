"""Test round trips, file format and random access for WARC bundles. All pages and URLs are synthetic."""

import io
import re
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from kerbline.errors import RejectedDataError
from kerbline.llm import jobs, jobs_sql
from kerbline.llm.seekable_zstd import FrameReader, FrameWriter
from kerbline.llm.warc import ArchiveLayout, write_archive
from tests.compare import assert_matches_sql, collect_as_dict, values
from tests.llm.samples import (
    max_task_share,
    pages,
    generate_text,
    with_conflicting_columns,
)

AT_LIMIT, UNDER_LIMIT = "é" * 500, "x" * 999
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n\x00"
ROWS = [
    (1, "https://a.example/1", AT_LIMIT),
    (9, "https://a.example/9", AT_LIMIT),
    (9, "https://a.example/9", AT_LIMIT),
    (4, "https://a.example/4", AT_LIMIT),
    (None, "https://a.example/none", AT_LIMIT),
    (2, "https://a.example/2", UNDER_LIMIT),
    (3, "https://a.example/3", UNDER_LIMIT),
    (5, None, None),
    (6, "https://a.example/ä b\r\nWARC-Type: x", FAKE_WARC_HEADER),
    (7, "", generate_text(30_000, 1)),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("archive")


@pytest.fixture(scope="module")
def archive(spark, root):
    pages_df = with_conflicting_columns(
        pages(spark, ROWS), "payload", "record_id", "original"
    ).coalesce(1)
    layout = ArchiveLayout(frame_bytes=2000, frames_per_bundle=2)
    return write_archive(pages_df, str(root), datetime(2025, 7, 1, tzinfo=UTC), layout)


def test_large_duplicates_become_revisit_records_referring_to_max_page_id(archive):
    records_df = archive.records()
    assert records_df.count() == len(ROWS)
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert values(revisits_df) == [(1, 9, 1000, None), (4, 9, 1000, None)]
    assert (
        collect_as_dict(records_df, "page_id", "url")[6]
        == "https://a.example/%C3%A4%20b%0D%0AWARC-Type:%20x"
    )


def test_all_pages_round_trip(archive):
    expected = sorted(
        ((page_id, html or "") for page_id, _, html in ROWS),
        key=lambda row: row[0] or 0,
    )
    assert values(archive.pages(), "page_id", "html") == expected


def test_looks_up_record_by_id(archive):
    record_ids_df = archive.index().filter("page_id = 6").select("record_id")
    assert values(archive.records(record_ids_df), "payload") == [
        (FAKE_WARC_HEADER.encode(),)
    ]


def test_bundles_conform_to_zstandard_and_warc_formats(archive, root):
    bundles = {path.name: path.read_bytes() for path in root.glob("bundles/*.warc.zst")}
    assert len(bundles) > 1
    for content in bundles.values():
        reader = FrameReader(io.BytesIO(content))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .readall()
        )
        assert decompressed == b"".join(map(reader.read, range(reader.n_frames)))
    index_entries = archive.index().collect()
    assert any(entry.offset for entry in index_entries)
    for entry in index_entries:
        record = FrameReader(io.BytesIO(bundles[entry.bundle])).read(entry.frame)[
            entry.offset :
        ][: entry.length]
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-07-01T00:00:00Z" in header
        )
        assert re.fullmatch(
            r"urn:uuid:\w{8}-\w{4}-8\w{3}-8\w{3}-\w{12}", entry.record_id
        )
        assert len(body) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


def test_corrupt_frame_does_not_affect_other_frames():
    file = io.BytesIO()
    writer = FrameWriter(file)
    assert [writer.write(b"first frame"), writer.write(b"second frame")] == [0, 1]
    with pytest.raises(RejectedDataError):
        FrameReader(io.BytesIO(file.getvalue()))
    writer.finish()
    reader = FrameReader(io.BytesIO(file.getvalue().replace(b"first", b"worst")))
    assert reader.read(1) == b"second frame"
    with pytest.raises(zstandard.ZstdError):
        reader.read(0)


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    pages_df = pages(spark, ROWS[5:]).coalesce(1)
    archive = write_archive(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path)
    )
    assert values(archive.records(), "page_id") == [(2,), (3,), (5,), (6,), (7,)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).records().collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, medium_dir), jobs_sql.ARCHIVE_RECORDS, medium_dir
    )


def test_restoring_skewed_revisits_is_distributed_across_tasks(unaided_spark, tmp_path):
    rows = [
        (page_id, f"https://example.com/{page_id}", "<p>same</p>" * 100)
        for page_id in range(800)
    ]
    restored_df = write_archive(pages(unaided_spark, rows), str(tmp_path)).pages()
    assert values(restored_df) == rows
    assert max_task_share(restored_df) < 0.35
