"""Parse the publisher's catalogue responses to find ingestible retrievals and locate their files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    explode,
    from_json,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from kerbline.errors import MissingInputError, RejectedDataError
from kerbline.functions.documents import strict_json_object_keys, parse_json_elements
from kerbline.functions.times import format_utc_timestamp
from kerbline.operators.execution import collect_summary

_RESPONSE_SCHEMA = "success boolean, result struct<metadata_modified: string, resources: array<string>>"
_RESOURCE_SCHEMA = (
    "id string, url string, name string, format string, last_modified string"
)


@dataclass(frozen=True)
class SourceConfig:
    """The dataset to ingest. ``expected_resources`` maps catalogue ids to logical source names.

    ``own_details`` holds per-resource overrides of the first four fields, keyed by logical name.
    """

    dataset_id: str
    package_api: str
    publisher: str
    license: str
    expected_resources: Mapping[str, str]
    own_details: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, expected_df: DataFrame) -> SourceConfig:
        """Build the config from a table with one row per expected resource."""
        rows = sorted(collect_summary(expected_df), key=lambda row: row["logical_name"])
        if not rows:
            raise MissingInputError("the source configuration expects no resources")
        defaults = {
            name: rows[0][name]
            for name in ("dataset_id", "package_api", "publisher", "license")
        }
        overrides = {
            row["logical_name"]: {
                name: row[name] for name in defaults if row[name] != defaults[name]
            }
            for row in rows
        }
        resources = {row["resource_id"]: row["logical_name"] for row in rows}
        return cls(**defaults, expected_resources=resources, own_details=overrides)


@dataclass(frozen=True)
class Resource:
    """Catalogue metadata for an expected source in one retrieval."""

    logical_name: str
    resource_id: str
    source_name: str | None
    format: str | None
    url: str
    source_last_modified: str | None
    local_file: str
    file_count: int


RESOURCE_COLUMNS = tuple(resource_field.name for resource_field in fields(Resource))


@dataclass(frozen=True)
class Retrieval:
    """A single catalogue request and the resources it returned."""

    retrieval_id: str
    retrieved_at_utc: str
    source_metadata_modified: str | None = None
    resources: Sequence[Resource] = ()
    microsecond: int = 0

    @classmethod
    def from_dict(cls, data: Mapping) -> Retrieval:
        """Build a retrieval from a manifest or a row with the same fields."""
        resources = tuple(
            Resource(**{name: entry[name] for name in RESOURCE_COLUMNS})
            for entry in data["resources"]
        )
        metadata = (
            data[name]
            for name in ("retrieval_id", "retrieved_at_utc", "source_metadata_modified")
        )
        return cls(*metadata, resources, data.get("microsecond", 0))

    @property
    def order(self) -> tuple[str, int, str]:
        """Sort key: the retrieval time to the microsecond, with the id as a tie-breaker."""
        return self.retrieved_at_utc, self.microsecond, self.retrieval_id

    def resource(self, logical_name: str) -> Resource:
        """Return the resource with the given logical name."""
        for resource in self.resources:
            if resource.logical_name == logical_name:
                return resource
        raise MissingInputError(
            f"retrieval {self.retrieval_id} has no source {logical_name}"
        )


def _url_extension(url: Column) -> Column:
    """Extract the lower-cased file extension from the URL's last path segment, defaulting to '.csv'."""
    path = regexp_extract(url, r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    extension = regexp_extract(path, r"[^/](\.[^./]+)\z", 1)
    return when(extension == "", ".csv").otherwise(lower(extension))


def parse_catalogue_resources(
    responses: DataFrame, config: SourceConfig, files: DataFrame
) -> DataFrame:
    """Return one row per retrieval and expected resource, using the last matching catalogue entry.

    ``file_count`` is the number of files downloaded from the resource's URL. ``status`` is 'good' or the first
    applicable failure: 'unreadable', 'refused', 'missing_resources' or 'download_failed'.
    """
    expected_map = create_map(
        *(lit(value) for pair in config.expected_resources.items() for value in pair)
    )
    entries = parse_json_elements(col("document.result.resources"), _RESOURCE_SCHEMA)
    matching_entries = F.filter(
        entries, lambda entry: entry["id"] == col("resource_id")
    )
    resources = responses.select(
        "retrieval_id",
        "retrieved_at",
        strict_json_object_keys("payload").isNotNull().alias("readable"),
        from_json("payload", _RESPONSE_SCHEMA).alias("document"),
    ).select("*", explode(expected_map).alias("resource_id", "logical_name"))
    resources = resources.withColumn("entry", try_element_at(matching_entries, lit(-1)))

    file_counts = files.groupBy("url").agg(count("*").alias("file_count"))
    status = (
        when(~col("readable"), "unreadable")
        .when(~col("document.success").eqNullSafe(True), "refused")
        .when(isnull("entry"), "missing_resources")
        .when(isnull("file_count"), "download_failed")
        .otherwise("good")
    )
    return resources.join(file_counts, col("entry.url") == col("url"), "left").select(
        "retrieval_id",
        "retrieved_at",
        col("document.result.metadata_modified").alias("source_metadata_modified"),
        "logical_name",
        "resource_id",
        col("entry.name").alias("source_name"),
        "entry.format",
        "entry.url",
        col("entry.last_modified").alias("source_last_modified"),
        concat("logical_name", _url_extension(col("entry.url"))).alias("local_file"),
        coalesce("file_count", lit(0)).alias("file_count"),
        status.alias("status"),
    )


def audit_retrievals(resources: DataFrame) -> DataFrame:
    """Summarise ``parse_catalogue_resources`` output per retrieval: status, missing ids and latest-successful flag."""
    is_missing = col("status") == "missing_resources"
    missing_ids = array_join(
        sort_array(collect_list(when(is_missing, col("resource_id")))), ","
    )
    failure_status = F.max(nullif("status", lit("good")))
    audited = resources.groupBy("retrieval_id", "retrieved_at").agg(
        coalesce(
            when(bool_or(is_missing), "missing_resources"), failure_status, lit("good")
        ).alias("status"),
        when(bool_or(is_missing), missing_ids).alias("missing_ids"),
    )
    recency_window = Window.partitionBy("status").orderBy(
        desc("retrieved_at"), desc("retrieval_id")
    )
    is_latest = (col("status") == "good") & (row_number().over(recency_window) == 1)
    return audited.select(
        "retrieval_id", "status", "missing_ids", is_latest.alias("is_latest")
    )


def get_successful_retrievals(
    responses: DataFrame, config: SourceConfig, files: DataFrame
) -> list[Retrieval]:
    """Return the retrievals that downloaded every expected resource, oldest first."""
    successful = (
        parse_catalogue_resources(responses, config, files)
        .groupBy("retrieval_id", "retrieved_at", "source_metadata_modified")
        .agg(
            bool_and(col("status") == "good").alias("good"),
            sort_array(collect_list(struct(*RESOURCE_COLUMNS))).alias("resources"),
        )
        .filter("good")
        .withColumn("retrieved_at_utc", format_utc_timestamp("retrieved_at"))
        .withColumn("microsecond", pmod(unix_micros("retrieved_at"), lit(1_000_000)))
        .drop("retrieved_at")
    )
    return sorted(
        map(Retrieval.from_dict, collect_summary(successful)),
        key=lambda retrieval: retrieval.order,
    )


def require_retrievals(
    retrievals: Sequence[Retrieval], retrieval_id: str | None = None
) -> list[Retrieval]:
    """Return the successful retrievals, optionally filtered by id. Raise ``RejectedDataError`` if none match."""
    selected = [
        retrieval
        for retrieval in retrievals
        if retrieval_id in (None, retrieval.retrieval_id)
    ]
    if not selected:
        id_clause = "" if retrieval_id is None else f" named {retrieval_id}"
        raise RejectedDataError(
            f"no retrieval{id_clause} delivered every expected resource"
        )
    return selected
