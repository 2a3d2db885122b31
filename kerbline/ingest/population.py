"""Land the population service's JSON responses as CSV alongside each snapshot, and detect revised estimates."""

from __future__ import annotations

import hashlib
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    from_json,
    inline,
    lag,
    lit,
    size,
    sort_array,
    to_csv,
    transform,
)
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.config import DEFAULTS, Period, Settings
from kerbline.errors import CorruptSnapshotError, RejectedDataError
from kerbline.functions.documents import strict_json_object_keys, parse_json_elements
from kerbline.functions.times import format_utc_timestamp
from kerbline.ingest.snapshots import SnapshotStore, snapshot_name
from kerbline.operators.execution import collect_summary, create_local_df
from kerbline.operators.reshaping import unpivot_years
from kerbline.schemas import ESTIMATE_PREFIX, population_schema
from kerbline.sources.csv_files import CSV_OPTIONS, read_written_csv
from kerbline.sources.raw_files import write_raw_files

POPULATION_FILE = "lga_population.csv"
POPULATION_MANIFEST = "population_manifest.json"

_STATE_CODE_FIELD = "state_code_2021"


def parse_valid_responses(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse responses that have a feature list and no error, returning the state's ``areas`` sorted by code."""
    features = from_json("payload", "features array<string>")["features"]
    feature_schema = StructType().add(
        "attributes",
        population_schema(settings.release_years).add(_STATE_CODE_FIELD, "long"),
    )
    state_areas = F.filter(
        parse_json_elements(features, feature_schema)["attributes"],
        lambda area: area[_STATE_CODE_FIELD] == settings.state_code,
    )
    areas = sort_array(
        transform(state_areas, lambda area: area.dropFields(_STATE_CODE_FIELD))
    )
    is_valid = features.isNotNull() & ~array_contains(
        strict_json_object_keys("payload"), "error"
    )
    return responses.filter(is_valid).select(
        "retrieval_id", "retrieved_at", areas.alias("areas")
    )


def ingest_population(
    responses: DataFrame, raw_root: str, settings: Settings = DEFAULTS
) -> list[str]:
    """Write a wide CSV file and then its manifest for each valid response, and return the retrieval ids.

    Raises:
        RejectedDataError: if there are no valid responses.
    """
    spark = responses.sparkSession
    store = SnapshotStore(spark, raw_root)
    valid_responses = parse_valid_responses(responses, settings)
    retrieval_ids = sorted(
        row["retrieval_id"]
        for row in collect_summary(valid_responses.select("retrieval_id"))
    )
    if not retrieval_ids:
        raise RejectedDataError("the population service gave no usable answer")
    paths = [
        (retrieval_id, f"{snapshot_name(retrieval_id)}/{POPULATION_FILE}")
        for retrieval_id in retrieval_ids
    ]

    header = lit(",".join(population_schema(settings.release_years).names))
    records = transform(
        "areas", lambda area: to_csv(area, {**CSV_OPTIONS, "emptyValue": ""})
    )
    files = valid_responses.join(
        create_local_df(spark, paths, "retrieval_id string, path string"),
        "retrieval_id",
    ).select(
        "retrieval_id",
        format_utc_timestamp("retrieved_at").alias("retrieved_at_utc"),
        lit(POPULATION_FILE).alias("local_file"),
        size("areas").alias("rows"),
        "path",
        concat_ws("\n", header, records, lit("")).alias("content"),
    )
    query = {"state_code": settings.state_code, "years": asdict(settings.release_years)}
    for file_metadata in collect_summary(
        write_raw_files(files, store.root, store.drafts).drop("path", "kept")
    ):
        manifest = {
            **asdict(settings.population_source),
            "query": query,
            **file_metadata,
        }
        storage.write_json(
            spark,
            f"{store.folder(file_metadata['retrieval_id'])}/{POPULATION_MANIFEST}",
            manifest,
        )
    return retrieval_ids


def population_manifest(spark: SparkSession, snapshot_folder: str) -> dict[str, Any]:
    return storage.read_json(spark, f"{snapshot_folder}/{POPULATION_MANIFEST}")


def read_population(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """Read the wide population table listed in a retrieval's manifest, raising on a checksum mismatch."""
    manifest = population_manifest(spark, snapshot_folder)
    path = f"{snapshot_folder}/{manifest['local_file']}"
    if (
        hashlib.sha256(storage.read_bytes(spark, path)).hexdigest()
        != manifest["sha256"]
    ):
        raise CorruptSnapshotError(f"{path} no longer has its checksum")
    return read_written_csv(
        spark, path, population_schema(Period(**manifest["query"]["years"]))
    )


def find_revised_estimates(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the estimates that changed since the previous response, for areas present in both responses."""
    areas_with_code = F.filter("areas", lambda area: area["lga_code_2025"].isNotNull())
    valid_responses = parse_valid_responses(responses, settings).withColumn(
        "areas", areas_with_code
    )
    order_columns = ("retrieved_at", "retrieval_id")
    consecutive_retrievals = valid_responses.filter(size("areas") > 0).select(
        "retrieval_id",
        lag("retrieval_id")
        .over(Window.orderBy(*order_columns))
        .alias("previous_retrieval_id"),
    )

    key_columns = ("lga_code_2025", "population_year")
    history_window = Window.partitionBy(*key_columns).orderBy(*order_columns)
    return (
        unpivot_years(
            valid_responses.select(*order_columns, inline("areas")),
            ESTIMATE_PREFIX,
            "population_year",
            "estimate",
        )
        .groupBy(*order_columns, *key_columns)
        .agg(F.max("estimate").alias("estimate"))
        .select(
            "retrieval_id",
            lag("retrieval_id").over(history_window).alias("previous_retrieval_id"),
            *key_columns,
            lag("estimate").over(history_window).alias("previous_estimate"),
            "estimate",
        )
        .filter(~col("estimate").eqNullSafe(col("previous_estimate")))
        .join(
            consecutive_retrievals,
            ["retrieval_id", "previous_retrieval_id"],
            "left_semi",
        )
    )
