"""Source provenance from a snapshot's manifests: publisher, URL, retrieval time and licence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, to_timestamp

from kerbline import storage
from kerbline.ingest.population import POPULATION_MANIFEST, population_manifest
from kerbline.ingest.snapshots import Snapshot
from kerbline.operators.execution import create_local_df

_METADATA_FIELDS = ("publisher", "dataset", "license", "url", "retrieved_at_utc")
_PROVENANCE_SCHEMA = (
    ", ".join(f"{name} string" for name in ("kind", "logical_name", *_METADATA_FIELDS))
    + ", rows long"
)


def build_provenance(snapshot: Snapshot) -> DataFrame:
    """Return provenance and record counts, with one row per crash source and one for population if ingested."""
    spark = snapshot.spark
    retrieval = snapshot.retrieval
    sources = []
    for resource in retrieval.resources:
        source_metadata = (
            snapshot.detail(resource.logical_name, name)
            for name in ("publisher", "dataset_id", "license")
        )
        sources.append(
            (
                "crash_data",
                resource.logical_name,
                *source_metadata,
                resource.url,
                retrieval.retrieved_at_utc,
            )
        )
    if storage.exists(spark, f"{snapshot.folder}/{POPULATION_MANIFEST}"):
        manifest = population_manifest(spark, snapshot.folder)
        sources.append(
            (
                "population",
                "lga_population",
                *(manifest[name] for name in _METADATA_FIELDS),
                manifest["rows"],
            )
        )

    record_counts = snapshot.summary().select(
        lit("crash_data").alias("kind"), "logical_name", "record_count"
    )
    return (
        create_local_df(spark, sources, _PROVENANCE_SCHEMA)
        .join(record_counts, ["kind", "logical_name"], "left")
        .withColumn("retrieved_at", to_timestamp("retrieved_at_utc"))
        .withColumn("record_count", coalesce("record_count", "rows"))
        .drop("retrieved_at_utc", "rows")
    )
