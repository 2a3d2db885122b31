"""Builders for small test inputs. All crashes, places, addresses and payloads are synthetic."""

import csv
import io
import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.ingest.catalogue import Retrieval, SourceConfig
from kerbline.schemas import (
    AREA,
    CASUALTY_COMPONENTS,
    CRASH_SCHEMA,
    POPULATION_SCHEMA,
    RELEASE_SCHEMAS,
    SOURCE_SCHEMAS,
    AGGREGATE_COUNT_COLUMNS,
    UNIT_COLUMNS,
)
from kerbline.warehouse.facts import prepare_crash_records, build_population_fact

START = datetime(2025, 7, 1, tzinfo=UTC)
RETRIEVAL = Retrieval("first", "2025-07-01T00:00:00+00:00")
CONFIG = SourceConfig(
    dataset_id="crashes",
    package_api="https://catalogue.example/api",
    publisher="Test Office",
    license="Test Licence",
    expected_resources={f"id-{name}": name for name in RELEASE_SCHEMAS},
)

_id_counter = itertools.count(1)


def crash(lga="Alder City", year=2022, casualties=(0, 1, 0, 0), **columns):
    """Build a valid crash row with a unique crash reference."""
    return {
        "crash_ref_number": f"{next(_id_counter):08}",
        "crash_year": year,
        AREA: lga,
        "crash_longitude": 150.0,
        "crash_latitude": -25.0,
        **dict(zip(CASUALTY_COMPONENTS, casualties)),
        "count_casualty_total": sum(count or 0 for count in casualties),
        **dict.fromkeys(UNIT_COLUMNS, 0),
        "count_unit_car": 1,
        **columns,
    }


def revision(revision_id, crash_ref, hour, withdrawn=False, **columns):
    metadata = {
        "revision_id": revision_id,
        "revised_at": START + timedelta(hours=hour),
        "withdrawn": withdrawn,
    }
    return metadata | crash(crash_ref_number=crash_ref, **columns)


def notice(release_name, hour, year, record_count):
    fields = {
        "cut_at": START + timedelta(hours=hour),
        "crash_year": year,
        "record_count": record_count,
    }
    return {"notice_id": next(_id_counter), "release_name": release_name, **fields}


def area(name, population=1000, **columns):
    """Build a population row with the same estimate for every year."""
    estimates = dict.fromkeys(POPULATION_SCHEMA.names[2:], population)
    return {
        "lga_code_2025": f"{next(_id_counter):06}",
        "lga_name_2025": name,
        **estimates,
        **columns,
    }


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def frame(spark, table_name, rows):
    return spark.createDataFrame(
        arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_crashes_df(spark, rows):
    return prepare_crash_records(frame(spark, "crash_locations", rows))


def make_population_df(spark, rows):
    return build_population_fact(frame(spark, "lga_population", rows))


def write_tables(data_dir, **tables):
    """Write every source table to the directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def make_valid_tables(*extra_crashes):
    """Build source tables that pass every warehouse data quality check."""
    crashes = [
        crash(year=2001),
        crash(year=2025),
        crash(
            year=2020, casualties=(1, 2, 0, 1), crash_street='Mill Rd, "old"\nalignment'
        ),
        crash("Birch Shire", 2024, loc_post_code="0870"),
        crash("Unknown", 2023, casualties=(0, 0, 1, 0)),
        crash(None, 2021),
    ]
    aggregates = {
        name: [{"crash_year": 2022, "crash_police_region": " North", count_col: 7}]
        for name, count_col in AGGREGATE_COUNT_COLUMNS.items()
    }
    population = [area("Alder (Qld)"), area("BIRCH", 500), area("Cedar")]
    return {
        "crash_locations": [*crashes, *extra_crashes],
        "lga_population": population,
        **aggregates,
    }


def generate_crashes(spark, num_rows, tasks):
    """Generate crashes with sequential references from 0. Every partition has rows for each year from 2020 to 2022."""
    template = crash()
    columns = {
        field.name: lit(template.get(field.name)).cast(field.dataType)
        for field in CRASH_SCHEMA
    }
    columns |= {
        "crash_ref_number": col("id").cast("string"),
        "crash_year": 2020 + col("id") % 3,
    }
    return spark.range(0, num_rows, 1, tasks).withColumns(columns).drop("id")


def make_dataframes(spark, tables):
    return {name: frame(spark, name, rows) for name, rows in tables.items()}


def url(name, release="v1"):
    return f"https://files.example/{release}/{name}.csv"


def make_catalogue_entries(release="v1"):
    return [
        {"id": resource_id, "url": url(name, release)}
        for resource_id, name in CONFIG.expected_resources.items()
    ]


def response(retrieval_id, day, payload):
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "retrieval_id": retrieval_id,
        "retrieved_at": START + timedelta(days=day),
        "payload": text,
    }


def make_catalogue_response(resources):
    return {"success": True, "result": {"resources": resources}}


def features(areas, state=3):
    return {
        "features": [{"attributes": {"state_code_2021": state, **row}} for row in areas]
    }


def to_csv_text(column_names, rows):
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(name.capitalize() for name in column_names)
    writer.writerows([row.get(name) for name in column_names] for row in rows)
    return buffer.getvalue()


def make_release_files(tables, release="v1"):
    """Split each source table into two CSV files, plus one empty file."""
    return [
        {"file_id": next(_id_counter), "url": url(name, release), "content": content}
        for name, schema in RELEASE_SCHEMAS.items()
        for content in (
            to_csv_text(schema.names, tables[name][:2]),
            to_csv_text(schema.names, tables[name][2:]),
            "",
        )
    ]


def expected_resources():
    metadata = {
        name: getattr(CONFIG, name)
        for name in ("dataset_id", "package_api", "publisher", "license")
    }
    return [
        {"resource_id": key, "logical_name": name, **metadata}
        for key, name in CONFIG.expected_resources.items()
    ]


def make_download_tables(tables, retrieval_id="first", day=0):
    """Build the raw download tables for one successful retrieval of the given source tables."""
    return {
        "expected_resources": expected_resources(),
        "catalog_responses": [
            response(
                retrieval_id, day, make_catalogue_response(make_catalogue_entries())
            )
        ],
        "population_responses": [
            response(retrieval_id, day, features(tables["lga_population"]))
        ],
        "source_files": make_release_files(tables),
    }
