"""Staging and comparison of the releases from successive retrievals.

``retrievals`` holds the successful retrievals, oldest first, and ``files`` holds the downloads with ``file_id``,
``url`` and ``content``. Several retrievals often list the same URL, so each file is parsed once and the result is
then joined to the retrievals through a URL lookup table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from kerbline.config import Bounds
from kerbline.functions.rules import monitored_rule_violations
from kerbline.ingest.catalogue import Retrieval
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import create_local_df
from kerbline.operators.reshaping import union_with_label
from kerbline.schemas import (
    AREA,
    CASUALTY_COMPONENTS,
    CASUALTY_TOTAL,
    CRASH_REF,
    CRASH_SCHEMA,
    LATITUDE,
    LONGITUDE,
    RELEASE_SCHEMAS,
    AGGREGATE_COUNT_COLUMNS,
    AGGREGATE_SCHEMAS,
)
from kerbline.sources.csv_text import header_line, parse_headers, parse_records

# A crash counts as changed between releases when any of these columns differs.
COMPARED_COLUMNS = (
    "crash_year",
    AREA,
    "crash_severity",
    *CASUALTY_COMPONENTS,
    CASUALTY_TOTAL,
)


def _get_crash_url(retrieval: Retrieval) -> str:
    return retrieval.resource("crash_locations").url


def _get_resource_urls(
    retrievals: Sequence[Retrieval], logical_name: str | None = None
) -> set[str]:
    resources = (
        resource for retrieval in retrievals for resource in retrieval.resources
    )
    return {
        resource.url
        for resource in resources
        if logical_name in (None, resource.logical_name)
    }


def _filter_files_by_url(files: DataFrame, urls: Iterable[str]) -> DataFrame:
    return files.filter(col("url").isin(sorted(urls)))


def _stage_records(
    files: DataFrame, urls: Iterable[str], schema: StructType, columns: Sequence[str]
) -> DataFrame:
    pruned_schema = StructType([schema[name] for name in columns])
    return clean_values(
        parse_records(_filter_files_by_url(files, urls), pruned_schema), columns
    )


def stage_crashes(retrievals: Sequence[Retrieval], files: DataFrame) -> DataFrame:
    """Return the cleaned, typed crash records of all releases, each with its source ``file_id``."""
    return _stage_records(
        files,
        _get_resource_urls(retrievals, "crash_locations"),
        CRASH_SCHEMA,
        CRASH_SCHEMA.names,
    ).drop("url")


def compute_tally_totals(
    retrievals: Sequence[Retrieval], files: DataFrame
) -> DataFrame:
    """Return the aggregate tables' record counts and published totals per retrieval, source, year and police region."""
    grain = ("crash_year", "crash_police_region")

    def compute_totals(name: str) -> DataFrame:
        records = _stage_records(
            files,
            _get_resource_urls(retrievals, name),
            AGGREGATE_SCHEMAS[name],
            [*grain, AGGREGATE_COUNT_COLUMNS[name]],
        )
        return records.groupBy("url", *grain).agg(
            F.count("*").alias("record_count"),
            F.sum(AGGREGATE_COUNT_COLUMNS[name]).alias("published_total"),
        )

    retrieval_urls = create_local_df(
        files.sparkSession,
        [
            (retrieval.retrieval_id, source.logical_name, source.url)
            for retrieval in retrievals
            for source in retrieval.resources
        ],
        "retrieval_id string, logical_name string, url string",
    )
    return (
        union_with_label(
            {name: compute_totals(name) for name in AGGREGATE_SCHEMAS}, "logical_name"
        )
        .join(retrieval_urls, ["logical_name", "url"])
        .select(
            "retrieval_id", "logical_name", *grain, "record_count", "published_total"
        )
    )


def detect_header_drift(retrievals: Sequence[Retrieval], files: DataFrame) -> DataFrame:
    """Report each column as 'present', 'missing' or 'extra' per source and URL, along with its raw header."""
    spark = files.sparkSession
    source_urls = sorted(
        {
            (source.logical_name, source.url)
            for retrieval in retrievals
            for source in retrieval.resources
        }
    )
    expected_columns = create_local_df(
        spark,
        [
            (name, url, field.name, True)
            for name, url in source_urls
            for field in RELEASE_SCHEMAS.get(name, ())
        ],
        "logical_name string, url string, column_name string, expected boolean",
    )
    headers = (
        _filter_files_by_url(files, _get_resource_urls(retrievals))
        .groupBy("url", header_line().alias("content"))
        .count()
    )
    actual_columns = (
        parse_headers(headers)
        .groupBy("url", "column_name")
        .agg(
            F.sum("count").alias("file_count"),
            F.min("raw_header").alias("raw_header"),
            F.min("position").alias("position"),
        )
        .join(
            create_local_df(spark, source_urls, "logical_name string, url string"),
            "url",
        )
    )
    status = (
        when(isnull("expected"), "extra")
        .when(isnull("position"), "missing")
        .otherwise("present")
    )
    join_keys = ["logical_name", "url", "column_name"]
    return (
        actual_columns.join(expected_columns, join_keys, "full")
        .select(
            *join_keys, status.alias("status"), "file_count", "raw_header", "position"
        )
        .fillna(0, ["file_count"])
    )


def build_change_log(retrievals: Sequence[Retrieval], files: DataFrame) -> DataFrame:
    """Count the distinct file contents added and dropped since the previous retrieval, per retrieval and source."""
    lookup_rows = []
    for previous, current in pairwise([None, *retrievals]):
        for resource in current.resources:
            key_values = (
                current.retrieval_id,
                resource.logical_name,
                previous and previous.retrieval_id,
            )
            lookup_rows.append((*key_values, resource.url, 1))
            if previous:
                lookup_rows.append(
                    (*key_values, previous.resource(resource.logical_name).url, 0)
                )
    key_columns = ("retrieval_id", "logical_name", "previous_retrieval_id")
    lookup_schema = (
        ", ".join(f"{name} string" for name in (*key_columns, "url"))
        + ", is_current long"
    )

    contents = (
        _filter_files_by_url(files, _get_resource_urls(retrievals))
        .select(
            "url",
            sha2("content", 256).alias("sha256"),
            octet_length("content").alias("bytes"),
        )
        .join(create_local_df(files.sparkSession, lookup_rows, lookup_schema), "url")
        .groupBy(*key_columns, "sha256", "bytes")
        .agg(
            F.sum("is_current").alias("files_now"),
            (F.min("is_current") == 1).alias("is_new"),
        )
    )
    status = (
        when(isnull("previous_retrieval_id"), "first")
        .when(col("new_contents") + col("dropped_contents") == 0, "unchanged")
        .otherwise("changed")
    )
    changes = contents.groupBy(*key_columns).agg(
        F.sum("files_now").alias("file_count"),
        F.sum(col("files_now") * col("bytes")).alias("total_bytes"),
        count_if("is_new").alias("new_contents"),
        count_if(col("files_now") == 0).alias("dropped_contents"),
    )
    return changes.withColumn("status", status)


def diff_crash_releases(
    retrievals: Sequence[Retrieval],
    files: DataFrame,
    compared_columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return the crashes that each release 'added', 'removed' or 'changed'.

    The two releases are aggregated together instead of joined, so a heavily duplicated crash reference
    cannot cause join skew or row explosion.
    """
    lookup_rows = [
        (
            current.retrieval_id,
            previous.retrieval_id,
            _get_crash_url(side),
            int(side is previous),
            int(side is current),
        )
        for previous, current in pairwise(retrievals)
        if _get_crash_url(previous) != _get_crash_url(current)
        for side in (previous, current)
    ]
    lookup_schema = "retrieval_id string, previous_retrieval_id string, url string, before long, after long"
    key_columns = ("retrieval_id", "previous_retrieval_id", CRASH_REF)
    versions = (
        _stage_records(
            files,
            _get_resource_urls(retrievals, "crash_locations"),
            CRASH_SCHEMA,
            [CRASH_REF, *compared_columns],
        )
        .dropna(subset=[CRASH_REF])
        .join(create_local_df(files.sparkSession, lookup_rows, lookup_schema), "url")
        .groupBy(*key_columns, *compared_columns)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    crashes = versions.groupBy(*key_columns).agg(
        F.sum("before").alias("records_before"),
        F.sum("after").alias("records_after"),
        bool_or(least("before", "after") == 0).alias("differs"),
    )
    change_type = (
        when(col("records_before") == 0, "added")
        .when(col("records_after") == 0, "removed")
        .otherwise("changed")
    )
    return crashes.filter("differs").select(
        *key_columns,
        change_type.alias("change_type"),
        "records_before",
        "records_after",
    )


def compute_quality_history(
    retrievals: Sequence[Retrieval], files: DataFrame, bounds: Bounds
) -> DataFrame:
    """Count the crash records that violate each row-level rule, per retrieval."""
    checked_columns = [
        CRASH_REF,
        "crash_year",
        LONGITUDE,
        LATITUDE,
        *CASUALTY_COMPONENTS,
        CASUALTY_TOTAL,
    ]
    violation_counts = {
        "key_surplus": F.count("*") - count_distinct(CRASH_REF),
        **{
            name: count_if(rule)
            for name, rule in monitored_rule_violations(bounds).items()
        },
    }
    counts_by_url = (
        _stage_records(
            files,
            _get_resource_urls(retrievals, "crash_locations"),
            CRASH_SCHEMA,
            checked_columns,
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("record_count"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
    )
    retrieval_urls = [
        (retrieval.retrieval_id, _get_crash_url(retrieval)) for retrieval in retrievals
    ]
    return (
        create_local_df(
            files.sparkSession, retrieval_urls, "retrieval_id string, url string"
        )
        .join(counts_by_url, "url", "left")
        .drop("url")
        .fillna(0)
        .withColumn("is_sound", greatest(*violation_counts) == 0)
    )
