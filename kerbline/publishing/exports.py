"""CSV exports. Each export is a folder of part files with headers, written in parallel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    left,
    lit,
    lpad,
    pmod,
    regexp_replace,
    xxhash64,
)

from kerbline.config import DEFAULTS, Settings
from kerbline.functions.measures import fatal_and_serious
from kerbline.functions.text import strip_to_null
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import map_concurrently, materialise, with_salt
from kerbline.operators.joins import join_null_safe
from kerbline.operators.reshaping import union_with_label
from kerbline.schemas import (
    AREA,
    CASUALTY_TOTAL,
    CRASH_REF,
    ESTIMATE,
    FSI,
    AGGREGATE_COUNT_COLUMNS,
)
from kerbline.sources.csv_files import write_csv
from kerbline.sources.stored import VersionedFolder
from kerbline.warehouse.build import Warehouse
from kerbline.warehouse.dimensions import build_area_keys, dim_lga
from kerbline.warehouse.facts import (
    AGGREGATE_FACTS,
    fact_crash,
    population_by_area,
    with_area_key,
)

# Column summed as each table's control total, used to verify that the export is complete.
CONTROL_COLUMNS = {
    "dim_year": "is_complete_year",
    "fact_crash": CASUALTY_TOTAL,
    "fact_lga_population": ESTIMATE,
    **{fact: AGGREGATE_COUNT_COLUMNS[name] for name, fact in AGGREGATE_FACTS.items()},
}


def build_star_schema(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the ten tables that reporting tools import. ``lga_key`` is generated once so it matches across tables."""
    area_keys = materialise(build_area_keys(warehouse["bridge_lga_name"]))
    population = warehouse["fact_lga_population"]
    return {
        "fact_crash": fact_crash(
            with_area_key(warehouse.crashes, area_keys), "lga_key"
        ),
        "dim_year": warehouse["dim_year"].orderBy("year_key"),
        "dim_location": warehouse["dim_location"].orderBy("location_key"),
        "dim_lga": dim_lga(area_keys, population).orderBy("lga_key"),
        "fact_lga_population": population_by_area(area_keys, population).orderBy(
            "lga_key", "year_key"
        ),
        **{fact: warehouse[fact] for fact in AGGREGATE_FACTS.values()},
    }


def export_star_schema(warehouse: Warehouse, root: str) -> dict[str, DataFrame]:
    """Replace the star schema export under ``root`` and return its tables as read back from the CSV files."""
    with VersionedFolder(warehouse.spark, root).replacing() as folder:
        return map_concurrently(
            warehouse.spark,
            lambda name, table: write_csv(table, f"{folder}/{name}.csv"),
            build_star_schema(warehouse),
        )


def compute_control_totals(exported_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each exported table."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        control_total = (
            F.sum(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else lit(None).cast("long")
        )
        return table.agg(
            count("*").alias("row_count"), control_total.alias("control_total")
        )

    return union_with_label(
        {name: compute_totals(name, table) for name, table in exported_tables.items()},
        "export_name",
    )


def _area_folder_name(area_column: str) -> Column:
    """Build a readable, filesystem-safe folder name. A hash suffix distinguishes labels that differ only in case."""
    slug = left(regexp_replace(area_column, "[^A-Za-z0-9]+", "-"), lit(60))
    digest = lpad(F.hex(xxhash64(area_column)), 16, "0")
    return coalesce(concat(slug, lit("_"), digest), lit("no-area"))


def export_by_area(
    raw_crashes: DataFrame,
    root: str,
    settings: Settings = DEFAULTS,
    rows_per_part: int = 50_000,
) -> DataFrame:
    """Replace the export of the period's cleaned crashes, partitioned by area, and return it as read back.

    Rows are counted per area first, so a small area gets one file and a large one is salted across many tasks.
    """
    period_crashes = raw_crashes.filter(
        settings.period.covers("crash_year")
    ).withColumn("lga", strip_to_null(AREA))
    num_parts = ceil(count("*") / rows_per_part).alias("parts")
    areas = materialise(
        period_crashes.groupBy("lga").agg(
            _area_folder_name("lga").alias("area"), num_parts
        )
    )
    partitioned_df = (
        join_null_safe(with_salt(period_crashes, "salt"), areas, ["lga"], "left")
        .withColumn("part", pmod(xxhash64(CRASH_REF, "salt"), "parts"))
        .repartition("area", "part")
        .select(*raw_crashes.columns, "area")
    )
    with VersionedFolder(raw_crashes.sparkSession, root).replacing() as folder:
        return write_csv(
            clean_values(partitioned_df, only=raw_crashes.columns),
            folder,
            partition_by=["area"],
        )


def build_area_index(exported_df: DataFrame) -> DataFrame:
    """Return summary counts for each area partition of the export."""
    return exported_df.groupBy(col(AREA).alias("lga")).agg(
        count("*").alias("crash_count"),
        count_distinct(CRASH_REF).alias("distinct_references"),
        count_distinct("loc_suburb").alias("suburb_count"),
        F.sum(fatal_and_serious()).alias(FSI),
    )
