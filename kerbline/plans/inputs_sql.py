"""DuckDB SQL for shared job inputs. The other ``_sql`` modules build on these definitions."""

from kerbline.schemas import LOCATION_COLUMNS, SOURCE_SCHEMAS

LOCATION_COLUMNS_SQL = ", ".join(LOCATION_COLUMNS)
RECENT_YEARS_FILTER = "crash_year BETWEEN 2020 AND 2024"
IN_STATE_FILTER = (
    "(crash_longitude BETWEEN 137 AND 154 AND crash_latitude BETWEEN -30 AND -9)"
)
NEGATIVE_COUNT_FILTER = "(count_casualty_total < 0 OR count_casualty_fatality < 0 OR count_casualty_hospitalised < 0)"
CASUALTY_SUM_SQL = """(count_casualty_fatality + count_casualty_hospitalised
    + count_casualty_medically_treated + count_casualty_minor_injury)"""


def strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def clean(text: str) -> str:
    return f"nullif({strip(text)}, '')"


def casefold_sql(text: str) -> str:
    """Build a case-folding expression. Only intended for Latin-script text."""
    return f"replace(lower({text}), chr(223), 'ss')"


def ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def rounded_ratio_sql(
    multiplier: int, numerator: str, denominator: str, digits: int = 2
) -> str:
    """Build a ratio expression rounded half away from zero, using integer arithmetic to avoid floating-point error."""
    dividend = f"abs({numerator})::HUGEINT * {multiplier * 10**digits}"
    divisor = f"nullif(abs({denominator}), 0)"
    sign = f"sign({numerator}) * sign({denominator})"
    return f"(({sign} * ((2 * {dividend} + {divisor}) // (2 * {divisor})))::DOUBLE / {10**digits})"


def location_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in LOCATION_COLUMNS
    )


def cleaned_subquery(table: str) -> str:
    """Build a subquery over ``table`` that trims strings and converts empty strings and NaNs to null."""
    cleaners_by_type = {
        "string": clean,
        "double": lambda name: f"if(isnan({name}), NULL, {name})",
    }
    select_exprs = (
        f"{cleaners_by_type.get(field.dataType.simpleString(), str)(field.name)} AS {field.name}"
        for field in SOURCE_SCHEMAS[table]
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


CRASHES_CTE = f"""
WITH crashes AS NOT MATERIALIZED (
    SELECT *, loc_local_government_area AS lga,
           count_casualty_fatality AS killed, count_casualty_hospitalised AS hospitalised,
           count_casualty_medically_treated AS treated, count_casualty_minor_injury AS minor,
           killed + hospitalised AS fsi,
           20 * killed + 5 * hospitalised + 2 * treated + minor AS weighted,
           count_unit_motorcycle_moped + count_unit_bicycle + count_unit_pedestrian AS vulnerable,
           vulnerable + count_unit_car + count_unit_truck + count_unit_bus + count_unit_other AS units
    FROM {cleaned_subquery("crash_locations")}
),
recent AS NOT MATERIALIZED (FROM crashes WHERE {RECENT_YEARS_FILTER}),
placed AS NOT MATERIALIZED (FROM recent WHERE lga IS NOT NULL),
labels AS (
    SELECT lga, count(*) AS n, row_number() OVER (ORDER BY lga) AS lga_key,
           {casefold_sql("regexp_replace(lga, ' (Aboriginal Shire|Region|Shire|City|Town)$', '')")} AS match_name
    FROM crashes WHERE lga <> 'Unknown' GROUP BY lga
),
area_sums AS (
    SELECT crash_year, lga, count(*) AS n,
           sum(COLUMNS('^(killed|hospitalised|fsi|count_casualty_total|weighted|vulnerable|units)$'))::BIGINT
    FROM crashes WHERE lga IS NOT NULL AND crash_year <= 2024 GROUP BY ALL
),
area_years AS (
    SELECT *, row_number() OVER (PARTITION BY crash_year ORDER BY fsi DESC NULLS LAST, lga)
              <= ceil(count(*) OVER (PARTITION BY crash_year) / 5) AS is_top
    FROM area_sums
)"""

_POPULATION_CTE_BODY = f"""
named AS (SELECT *, {casefold_sql(strip("replace(lga_name_2025, ' (Qld)', '')"))} AS match_name FROM lga_population),
estimates AS (
    SELECT * EXCLUDE (heading), right(heading, 4)::BIGINT AS crash_year
    FROM named UNPIVOT INCLUDE NULLS (erp FOR heading IN (COLUMNS('^erp_')))
)"""

POPULATION_CTE = f"WITH {_POPULATION_CTE_BODY}"

AREAS_CTE = f"""{CRASHES_CTE}, {_POPULATION_CTE_BODY},
residents AS (
    SELECT lga, lga_key, crash_year, max(erp) AS erp FROM labels JOIN estimates USING (match_name) GROUP BY ALL
),
areas AS (
    SELECT *, 100000 * fsi::DOUBLE / nullif(erp, 0) AS rate, {rounded_ratio_sql(100000, "fsi", "erp")} AS rounded_rate,
           rank() OVER (ORDER BY fsi DESC NULLS LAST) AS fsi_rank
    FROM (
        SELECT lga, count(*) AS seen, count(*) FILTER (is_top) AS top_years,
               sum(COLUMNS(* EXCLUDE (lga, lga_key, crash_year, is_top)))::BIGINT
        FROM area_years LEFT JOIN residents USING (lga, crash_year) WHERE {RECENT_YEARS_FILTER} GROUP BY lga
    )
)"""
