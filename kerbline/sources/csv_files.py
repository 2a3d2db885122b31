"""Read and write CSV files with Spark's built-in data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.operators.cleaning import (
    replace_missing_with_null,
    normalise_column_names,
    conform_to_schema,
)

# Standard CSV options that preserve whitespace, commas, quotes and line breaks on a round trip.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable (one task reads the whole file), so cap the number of rows written per file.
_ROWS_PER_FILE = 100_000


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read source CSV files that share a header, converting column names to snake case and missing values to null.

    Without a schema, all columns are strings. Disable ``multiline`` if no field contains a line break, so that
    Spark can split a large file across tasks.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multiline)
    cleaned_df = replace_missing_with_null(normalise_column_names(raw_df))
    return cleaned_df if schema is None else conform_to_schema(cleaned_df, schema)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV files with headers to a new folder, and return a DataFrame that reads them back."""
    df.write.partitionBy(*partition_by).options(
        header=True, maxRecordsPerFile=_ROWS_PER_FILE, **CSV_OPTIONS
    ).csv(path)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written with ``CSV_OPTIONS``, without cleaning any values."""
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, **CSV_OPTIONS)
        .csv(path)
    )
