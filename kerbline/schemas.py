"""Source table schemas, and shared column names and labels."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbline.config import DEFAULTS, Period

# Labels as they appear in the source data.
UNKNOWN = "Unknown"
YES = "Yes"
NO = "No"

CRASH_REF = "crash_ref_number"
AREA = "loc_local_government_area"
LONGITUDE = "crash_longitude"
LATITUDE = "crash_latitude"
FATALITY = "count_casualty_fatality"
HOSPITALISED = "count_casualty_hospitalised"
CASUALTY_TOTAL = "count_casualty_total"

FSI = "fatal_and_serious_casualties"
WEIGHTED_BURDEN = "severity_weighted_burden"
MATCH_NAME = "lga_match_name"
ESTIMATE = "estimated_resident_population"
ESTIMATE_PREFIX = "erp_"
PERSON_YEARS = "population_person_years"

LOCATION_COLUMNS = (
    "loc_suburb",
    AREA,
    "loc_post_code",
    "loc_police_division",
    "loc_police_district",
    "loc_police_region",
    "loc_transport_region",
    "loc_main_roads_region",
    "loc_abs_statistical_area_2",
    "loc_abs_statistical_area_3",
    "loc_abs_statistical_area_4",
    "loc_abs_remoteness",
    "loc_state_electorate",
    "loc_federal_electorate",
)
CASUALTY_COMPONENTS = (
    FATALITY,
    HOSPITALISED,
    "count_casualty_medically_treated",
    "count_casualty_minor_injury",
)
UNIT_COLUMNS = (
    "count_unit_car",
    "count_unit_motorcycle_moped",
    "count_unit_truck",
    "count_unit_bus",
    "count_unit_bicycle",
    "count_unit_pedestrian",
    "count_unit_other",
)
VULNERABLE_UNIT_COLUMNS = (
    "count_unit_motorcycle_moped",
    "count_unit_bicycle",
    "count_unit_pedestrian",
)
CONTEXT_COLUMNS = (
    "crash_lighting_condition",
    "crash_speed_limit",
    "crash_road_surface_condition",
    "crash_dca_group_description",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _long_fields(*names: str) -> list[StructField]:
    return _fields(LongType(), *names)


def _casualty_aggregate_schema(*extra_columns: str) -> StructType:
    attributes = (
        "casualty_severity",
        "casualty_age_group",
        "casualty_gender",
        "casualty_road_user_type",
    )
    dimension_fields = _string_fields(
        "crash_police_region", *attributes, *extra_columns
    )
    return StructType(
        _long_fields("crash_year") + dimension_fields + _long_fields("casualty_count")
    )


def _crash_aggregate_schema(*flag_columns: str) -> StructType:
    dimension_fields = _string_fields(
        "crash_police_region", "crash_severity", *flag_columns
    )
    count_fields = _long_fields("count_crashes", *CASUALTY_COMPONENTS, CASUALTY_TOTAL)
    return StructType(_long_fields("crash_year") + dimension_fields + count_fields)


CRASH_SCHEMA = StructType(
    _string_fields(CRASH_REF, "crash_severity")
    + _long_fields("crash_year")
    + _string_fields("crash_month", "crash_day_of_week")
    + _long_fields("crash_hour")
    + _string_fields("crash_nature", "crash_type")
    + _fields(DoubleType(), LONGITUDE, LATITUDE)
    + _string_fields(
        "crash_street",
        "crash_street_intersecting",
        "state_road_name",
        *LOCATION_COLUMNS,
    )
    + _string_fields(
        "crash_controlling_authority",
        "crash_roadway_feature",
        "crash_traffic_control",
        "crash_speed_limit",
        "crash_road_surface_condition",
        "crash_atmospheric_condition",
        "crash_lighting_condition",
        "crash_road_horiz_align",
        "crash_road_vert_align",
        "crash_dca_code",
        "crash_dca_description",
        "crash_dca_group_description",
        "dca_key_approach_dir",
    )
    + _long_fields(*CASUALTY_COMPONENTS, CASUALTY_TOTAL, *UNIT_COLUMNS)
)

# These tables are pre-aggregated by the publisher and are never joined to individual crash records.
AGGREGATE_SCHEMAS = {
    "road_casualties": _casualty_aggregate_schema(),
    "driver_demographics": _crash_aggregate_schema(
        "involving_male_driver",
        "involving_female_driver",
        "involving_young_driver_16_24",
        "involving_senior_driver_60plus",
        "involving_provisional_driver",
        "involving_visiting_driver",
        "involving_unlicensed_driver",
    ),
    "restraint_helmet_use": _casualty_aggregate_schema("casualty_restraint_helmet_use"),
    "vehicle_types": _crash_aggregate_schema(
        "involving_motorcycle_moped", "involving_truck", "involving_bus"
    ),
    "crash_factors": _crash_aggregate_schema(
        "involving_drink_driving",
        "involving_driver_speed",
        "involving_fatigued_driver",
        "involving_defective_vehicle",
    ),
}

# The count column of each aggregate table. Always sum it; a row count is meaningless on pre-aggregated data.
AGGREGATE_COUNT_COLUMNS = {
    name: "count_crashes" if "count_crashes" in schema.names else "casualty_count"
    for name, schema in AGGREGATE_SCHEMAS.items()
}

# The six sources that make up one release of the crash data.
RELEASE_SCHEMAS = {"crash_locations": CRASH_SCHEMA, **AGGREGATE_SCHEMAS}


def population_schema(period: Period) -> StructType:
    """Return the schema of the wide population table, with one estimate column per year in the period."""
    estimate_fields = _long_fields(
        *(f"{ESTIMATE_PREFIX}{year}" for year in period.years)
    )
    return StructType(
        _string_fields("lga_code_2025", "lga_name_2025") + estimate_fields
    )


POPULATION_SCHEMA = population_schema(DEFAULTS.release_years)

REVISION_SCHEMA = StructType(
    _long_fields("revision_id")
    + _fields(TimestampType(), "revised_at")
    + _fields(BooleanType(), "withdrawn")
    + CRASH_SCHEMA.fields
)

_RESPONSE_SCHEMA = StructType(
    _string_fields("retrieval_id")
    + _fields(TimestampType(), "retrieved_at")
    + _string_fields("payload")
)

SOURCE_SCHEMAS = {
    **RELEASE_SCHEMAS,
    "lga_population": POPULATION_SCHEMA,
    "crash_revisions": REVISION_SCHEMA,
    "next_release": CRASH_SCHEMA,
    "release_notices": StructType(
        _long_fields("notice_id")
        + _string_fields("release_name")
        + _fields(TimestampType(), "cut_at")
        + _long_fields("crash_year", "record_count")
    ),
    "catalog_responses": _RESPONSE_SCHEMA,
    "population_responses": _RESPONSE_SCHEMA,
    "expected_resources": StructType(
        _string_fields(
            "resource_id",
            "logical_name",
            "dataset_id",
            "package_api",
            "publisher",
            "license",
        )
    ),
    "source_files": StructType(
        _long_fields("file_id") + _string_fields("url", "content")
    ),
}
