"""Read source tables stored in one folder as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbline import storage
from kerbline.config import DEFAULTS, Settings
from kerbline.errors import MissingInputError
from kerbline.schemas import SOURCE_SCHEMAS, population_schema
from kerbline.sources.csv_files import scan_csv


def _find_source_path(spark: SparkSession, folder: str, name: str) -> str | None:
    paths = (f"{folder}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if storage.exists(spark, path)), None)


def resolve_source_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a source table, or raise ``MissingInputError`` if it does not exist."""
    path = _find_source_path(spark, folder, name)
    if path is None:
        raise MissingInputError(f"{folder} has no source table {name}")
    return path


def read_source(
    spark: SparkSession,
    folder: str,
    name: str,
    settings: Settings = DEFAULTS,
    declared: bool = True,
) -> DataFrame:
    """Read a raw source table with its declared schema, or with its actual columns if ``declared`` is false."""
    path = resolve_source_path(spark, folder, name)
    schemas = SOURCE_SCHEMAS | {
        "lga_population": population_schema(settings.release_years)
    }
    schema = schemas[name] if declared else None
    if path.endswith(".csv"):
        return scan_csv(spark, path, schema)
    return spark.read.load(path, "parquet", schema)


def read_available_sources(
    spark: SparkSession, folder: str, names: Iterable[str], settings: Settings
) -> dict[str, DataFrame]:
    """Read the named source tables, skipping any that are missing from the folder."""
    return {
        name: read_source(spark, folder, name, settings)
        for name in names
        if _find_source_path(spark, folder, name)
    }
