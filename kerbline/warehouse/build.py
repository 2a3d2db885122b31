"""Build, publish and open the warehouse.

Each build is written to a new version folder under the warehouse root and is published only after it passes
validation, so readers continue to see the previous version if a build fails or is interrupted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from kerbline import storage
from kerbline.config import DEFAULTS, Settings, SeverityWeights
from kerbline.errors import MissingInputError, RejectedDataError
from kerbline.ingest.catalogue import Retrieval
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import (
    create_local_df,
    map_concurrently,
    materialise,
    run_concurrently,
)
from kerbline.operators.joins import repeated_keys
from kerbline.operators.reshaping import union_with_label
from kerbline.schemas import CRASH_REF, LOCATION_COLUMNS, MATCH_NAME, RELEASE_SCHEMAS
from kerbline.sources.stored import (
    CURRENT,
    VersionedFolder,
    read_parquet,
    write_parquet,
)
from kerbline.warehouse.dimensions import (
    bridge_lga_name,
    dim_location,
    dim_year,
    location_key,
)
from kerbline.warehouse.facts import (
    AGGREGATE_FACTS,
    prepare_crash_records,
    fact_crash,
    build_population_fact,
    star_join,
)

CORE_SOURCES = ("crash_locations", "lga_population")
ALL_SOURCES = (*RELEASE_SCHEMAS, "lga_population")

# Uniqueness constraints that source data can violate. The dimensions and the bridge are unique by construction.
UNIQUE_KEYS = {
    "fact_crash": (CRASH_REF,),
    "fact_lga_population": (MATCH_NAME, "population_year"),
}

_TABLE_MANIFEST = "tables.json"


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables by name, and the crash records with their location columns.

    A persisted warehouse also has its ``folder`` and the row count of its crash source.
    """

    tables: Mapping[str, DataFrame]
    crashes: DataFrame
    folder: str | None = None
    source_rows: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingInputError(f"the warehouse has no table {name}")
        return self.tables[name]

    @property
    def spark(self) -> SparkSession:
        return self.crashes.sparkSession

    def retrieval_id(self) -> str:
        """Return the id of the retrieval that a persisted warehouse was built from."""
        return self["build_metadata"].filter("key = 'retrieval_id'").first()["value"]


@dataclass(frozen=True)
class BuildResult:
    """A written warehouse and the duplicate key count of each table checked for uniqueness."""

    warehouse: Warehouse
    repeated_keys: Mapping[str, int]

    @property
    def keys_hold(self) -> bool:
        return not any(self.repeated_keys.values())

    def require_keys(self) -> Warehouse:
        """Return the warehouse, or raise ``RejectedDataError`` if duplicate keys prevented publishing."""
        if not self.keys_hold:
            raise RejectedDataError(
                f"the build was not published; repeated keys: {dict(self.repeated_keys)}"
            )
        return self.warehouse

    def summary(self) -> DataFrame:
        """Per table: its rows as written, its repeated keys, and whether the build was published."""
        counts = {
            name: table.agg(
                count("*").alias("row_count"),
                lit(self.repeated_keys.get(name, 0))
                .cast("long")
                .alias("repeated_keys"),
            )
            for name, table in self.warehouse.tables.items()
        }
        return union_with_label(counts, "table_name").withColumn(
            "published", lit(self.keys_hold)
        )


def lineage(
    spark: SparkSession, retrieval: Retrieval, weights: SeverityWeights
) -> DataFrame:
    """Return key-value lineage metadata recording a build's source snapshot and severity weights."""
    entries = [
        ("retrieval_id", retrieval.retrieval_id),
        ("retrieved_at_utc", retrieval.retrieved_at_utc),
        ("source_metadata_modified", str(retrieval.source_metadata_modified)),
        ("severity_weight_scenario", json.dumps(asdict(weights))),
    ]
    return create_local_df(spark, entries, "key string, value string").coalesce(1)


def require_sources(sources: Mapping[str, DataFrame], names: tuple[str, ...]) -> None:
    """Raise ``MissingInputError`` if a required source is missing, before anything is written."""
    missing = [name for name in names if name not in sources]
    if missing:
        raise MissingInputError(
            f"the warehouse cannot be built without {', '.join(missing)}"
        )


def _build_aggregate_facts(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        fact: clean_values(sources[name])
        for name, fact in AGGREGATE_FACTS.items()
        if name in sources
    }


def aggregate_by_year_and_location(raw_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``crash_count`` and other additive measures in one scan; all dimensions derive from the result.

    Values are cleaned after aggregation, so a year and location has one row for each raw spelling.
    """
    grouped = raw_df.groupBy(col("crash_year").alias("year_key"), *LOCATION_COLUMNS)
    year_locations = clean_values(
        grouped.agg(count("*").alias("crash_count"), *measures)
    )
    return materialise(year_locations).withColumn("location_key", location_key())


def derive_warehouse(
    sources: Mapping[str, DataFrame],
    settings: Settings = DEFAULTS,
    year_locations: DataFrame | None = None,
) -> Warehouse:
    """Define the warehouse as lazy queries over the raw sources, for one-off use without a full build.

    Callers that need several dimensions should pass ``aggregate_by_year_and_location`` output as ``year_locations``.
    """
    require_sources(sources, CORE_SOURCES)
    crashes = prepare_crash_records(sources["crash_locations"], settings.weights)
    year_locations = crashes if year_locations is None else year_locations
    tables = {
        "fact_crash": fact_crash(crashes),
        "dim_year": dim_year(year_locations, settings.last_complete_year),
        "dim_location": dim_location(year_locations),
        "bridge_lga_name": bridge_lga_name(year_locations),
        "fact_lga_population": build_population_fact(sources["lga_population"]),
    }
    return Warehouse(tables | _build_aggregate_facts(sources), crashes)


def write_crash_fact(
    raw_df: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    observation: Observation | None = None,
) -> DataFrame:
    """Write the crash fact partitioned by year, without a shuffle. Each task writes one file per year in its input.

    If given, ``observation`` collects the row count (``rows``) and the distinct years (``years``).
    """
    fact = fact_crash(prepare_crash_records(raw_df, settings.weights))
    if observation is not None:
        # Observing the raw rows would split whole-stage codegen between the scan and the cleaning, which is slower.
        fact = fact.observe(
            observation,
            count("*").alias("rows"),
            collect_set("year_key").alias("years"),
        )
    return write_parquet(fact, f"{folder}/fact_crash", ["year_key"])


def _write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    return map_concurrently(
        spark, lambda name, table: write_parquet(table, f"{folder}/{name}"), tables
    )


def _make_stored_warehouse(
    tables: Mapping[str, DataFrame], folder: str, source_rows: int
) -> Warehouse:
    return Warehouse(
        tables,
        star_join(tables["fact_crash"], tables["dim_location"]),
        folder,
        source_rows,
    )


def write_warehouse(
    sources: Mapping[str, DataFrame],
    retrieval: Retrieval,
    folder: str,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Write the tables to a new folder without validating or publishing them.

    The crash fact needs no join. The source row count and years are observed while the fact is written, and the bridge
    is derived from the written location dimension, so the source is scanned only twice.
    """
    require_sources(sources, CORE_SOURCES)
    raw_df = sources["crash_locations"]
    spark = raw_df.sparkSession
    observation = Observation()

    def write_fact_and_years() -> dict[str, DataFrame]:
        fact = write_crash_fact(raw_df, folder, settings, observation)
        year_keys = create_local_df(
            spark, [(year,) for year in observation.get["years"]], "year_key long"
        ).coalesce(1)
        years = write_parquet(
            dim_year(year_keys, settings.last_complete_year), f"{folder}/dim_year"
        )
        return {"fact_crash": fact, "dim_year": years}

    def write_locations_and_bridge() -> dict[str, DataFrame]:
        locations = write_parquet(
            dim_location(clean_values(raw_df)), f"{folder}/dim_location"
        )
        bridge = write_parquet(bridge_lga_name(locations), f"{folder}/bridge_lga_name")
        return {"dim_location": locations, "bridge_lga_name": bridge}

    def write_remaining_tables() -> dict[str, DataFrame]:
        tables = {
            "fact_lga_population": build_population_fact(sources["lga_population"]),
            "build_metadata": lineage(spark, retrieval, settings.weights),
        }
        return _write_tables(spark, tables | _build_aggregate_facts(sources), folder)

    table_groups = run_concurrently(
        spark, write_fact_and_years, write_locations_and_bridge, write_remaining_tables
    )
    source_rows = observation.get["rows"]
    written_tables = {
        name: table for group in table_groups for name, table in group.items()
    }
    schemas = {name: table.schema.jsonValue() for name, table in written_tables.items()}
    storage.write_json(
        spark,
        f"{folder}/{_TABLE_MANIFEST}",
        {"source_rows": source_rows, "tables": schemas},
    )
    return _make_stored_warehouse(written_tables, folder, source_rows)


def build_warehouse(
    sources: Mapping[str, DataFrame],
    retrieval: Retrieval,
    root: str,
    settings: Settings = DEFAULTS,
    pointer: str = CURRENT,
) -> BuildResult:
    """Rebuild all eleven tables and, if there are no duplicate keys, publish them by updating the pointer."""
    require_sources(sources, ALL_SOURCES)
    versions = VersionedFolder(sources["crash_locations"].sparkSession, root, pointer)
    warehouse = write_warehouse(sources, retrieval, versions.new_folder(), settings)
    duplicate_counts = map_concurrently(
        warehouse.spark,
        lambda name, keys: repeated_keys(warehouse[name], keys).count(),
        UNIQUE_KEYS,
    )
    result = BuildResult(warehouse, duplicate_counts)
    if result.keys_hold:
        versions.publish(warehouse.folder)
    return result


def open_warehouse(spark: SparkSession, root: str, pointer: str = CURRENT) -> Warehouse:
    """Open the warehouse version under ``root`` that ``pointer`` refers to."""
    folder = VersionedFolder(spark, root, pointer).current()
    manifest = storage.read_json(spark, f"{folder}/{_TABLE_MANIFEST}")
    tables = {
        name: read_parquet(spark, f"{folder}/{name}", StructType.fromJson(schema))
        for name, schema in manifest["tables"].items()
    }
    return _make_stored_warehouse(tables, folder, manifest["source_rows"])


def load_aggregate_facts(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Overwrite the aggregate fact tables under ``root`` and return the written tables, keyed by source name."""
    with VersionedFolder(spark, root).replacing() as folder:
        written_tables = _write_tables(spark, _build_aggregate_facts(sources), folder)
    return {
        name: written_tables[fact]
        for name, fact in AGGREGATE_FACTS.items()
        if fact in written_tables
    }
