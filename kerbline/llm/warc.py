"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds ``.warc.zst`` files, whose frames each contain several complete records.
``index/`` is a Parquet table that maps every ``record_id`` to its bundle, frame and offset within the frame, so
reading a record decompresses only one frame. The index is the source of truth: any bundle that it does not
reference is an orphan file from a failed task.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline import storage
from kerbline.errors import RejectedDataError
from kerbline.llm.columns import text_or_empty
from kerbline.llm.seekable_zstd import FrameReader, FrameWriter
from kerbline.llm.tasks import batch_by_size, configure_executors, iter_rows
from kerbline.operators.execution import materialise, get_shuffle_partitions
from kerbline.operators.joins import join_group_summary, join_lookup, join_salted
from kerbline.sources.raw_files import create_file, open_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 4
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    min_revisit_bytes: int = 1000
    frame_bytes: int = 1 << 18
    frames_per_bundle: int = 1 << 14


def write_archive(
    pages: DataFrame,
    root: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> Archive:
    """Write one record per page to a new archive, with the UTF-8 encoded ``html`` as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` is
    stored as a response and the others as revisits of it. A null html becomes an empty payload and a null url becomes
    ``about:blank``. A page without an ID is always a response, and duplicate rows produce duplicate records.
    """
    spark = pages.sparkSession
    configure_executors(spark)
    payloads = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    records = payloads.withColumn("digest", sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    with_originals = join_lookup(
        records, _find_revisits(records, layout.min_revisit_bytes), ["record_id"]
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_bundles = partial(
        _write_warc_files, storage.make_folder(spark, f"{root}/bundles"), date, layout
    )
    with_originals.mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{root}/index")
    return Archive(spark, root)


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    root: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.root}/index"
        )

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read records from the bundles, optionally only those whose ``record_id`` is in ``record_ids``.

        A revisit has a null ``payload``, but carries the size and SHA-1 digest of the payload it refers to.
        """
        configure_executors(self.spark)
        index_df = (
            self.index()
            if record_ids is None
            else self.index().join(record_ids, "record_id", "left_semi")
        )
        frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
        partitioned = index_df.repartition(
            get_shuffle_partitions(self.spark), "bundle", frame_bucket
        )
        read_bundles = partial(
            _read_warc_files, storage.make_folder(self.spark, f"{self.root}/bundles")
        )
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_bundles, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self) -> DataFrame:
        """Reconstruct the pages, resolving each revisit to the HTML of its original response."""
        records = materialise(self.records())
        responses = records.where(col("record_type") == "response")
        revisits = records.where(col("record_type") == "revisit").drop("payload")
        originals = materialise(
            responses.select(col("record_id").alias("refers_to_record"), "payload")
            .join(
                revisits.select("refers_to_record").distinct(),
                "refers_to_record",
                "left_semi",
            )
            .dropDuplicates(["refers_to_record"])
        )
        # Salt the join: revisit rows are small until the payload is attached, so AQE would not detect a skewed key.
        resolved = join_salted(
            revisits, originals, "refers_to_record", salt="record_id", how="left"
        )
        return responses.unionByName(resolved).select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the page, so that record IDs are stable across task retries."""
    digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit to its ``original`` record.

    Shuffles digests instead of payloads, and uses SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible = records.where(
        (length("payload") >= min_bytes) & col("page_id").isNotNull()
    )
    digests = materialise(
        eligible.select(
            "page_id", "record_id", "url", sha2("payload", 256).alias("content")
        )
    )
    originals = (
        digests.groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("row_count"),
        )
        .where(col("row_count") > 1)
    )
    revisits = join_group_summary(digests, originals, "content", salt="page_id").where(
        "page_id < original.page_id"
    )
    return revisits.select("record_id", "original").distinct()


def _format_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(page: Mapping[str, Any], date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    return (
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _parse_record(record: bytes, record_id: str) -> dict[str, Any]:
    headers, body = _parse_message(record)
    if (
        headers.get("WARC-Record-ID") != f"<{record_id}>"
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise RejectedDataError(f"the index does not point to the record {record_id}")
    http_headers, payload = _parse_message(body[: -len(_BLANK_LINE)])
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "record_id": record_id,
        "record_type": headers["WARC-Type"],
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if is_revisit else payload,
        "refers_to_record": (
            headers["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "refers_to": refers_to,
    }


def _write_warc_files(
    folder: str, date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = ((page, _format_record(page, date)) for page in iter_rows(batches))
    frames = batch_by_size(records, lambda entry: len(entry[1]), layout.frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with create_file(folder, bundle) as file:
            writer = FrameWriter(file)
            for entries in chain(
                [first_frame], islice(frames, layout.frames_per_bundle - 1)
            ):
                frame, offset, index_rows = (
                    writer.write(b"".join(record for _, record in entries)),
                    0,
                    [],
                )
                for page, record in entries:
                    index_rows.append(
                        page
                        | {
                            "bundle": bundle,
                            "frame": frame,
                            "offset": offset,
                            "length": len(record),
                        }
                    )
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
            writer.finish()


def _read_warc_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_rows in groupby(iter_rows(batches), itemgetter("bundle")):
        with open_file(folder, bundle) as file:
            reader = FrameReader(file)
            for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                content = reader.read(frame)
                records = [
                    _parse_record(
                        content[row["offset"] : row["offset"] + row["length"]],
                        row["record_id"],
                    )
                    for row in frame_rows
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
