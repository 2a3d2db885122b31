"""DuckDB reference queries for the profiling, validation and reconciliation jobs."""

from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    IN_STATE_FILTER,
    NEGATIVE_COUNT_FILTER,
    CASUALTY_SUM_SQL,
    RECENT_YEARS_FILTER,
    strip,
    cleaned_subquery,
)
from kerbline.quality.profile import CATEGORY_COLUMNS
from kerbline.schemas import RELEASE_SCHEMAS


def _column_counts_sql(table: str, column: str, data_type: str) -> str:
    null_condition = (
        f"{column} IS NULL OR isnan({column})"
        if data_type == "double"
        else f"{column} IS NULL"
    )
    blank_condition = f"{strip(column)} = ''" if data_type == "string" else "false"
    return f"""
    SELECT '{table}' AS logical_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({null_condition}) AS null_count, count(*) FILTER ({blank_condition}) AS blank_count
    FROM {table}
    """


PROFILE_NULL_COUNTS = " UNION ALL ".join(
    _column_counts_sql(table, field.name, field.dataType.simpleString())
    for table, schema in RELEASE_SCHEMAS.items()
    for field in schema
)

_DUPLICATE_KEY_COUNTS_SQL = {
    "crash_locations": "count(crash_ref_number) - count(DISTINCT crash_ref_number)"
}
SOURCE_PROFILE = f"WITH counts AS ({PROFILE_NULL_COUNTS})" + " UNION ALL ".join(f"""
    SELECT '{table}' AS logical_name, count(*) AS row_count, {len(schema)}::BIGINT AS column_count,
           '{",".join(schema.names)}' AS column_names, min(crash_year) AS year_min, max(crash_year) AS year_max,
           {_DUPLICATE_KEY_COUNTS_SQL.get(table, "NULL")} AS duplicate_crash_reference_count,
           (SELECT sum(null_count)::BIGINT FROM counts WHERE counts.logical_name = '{table}') AS null_cells
    FROM {table}
    """ for table, schema in RELEASE_SCHEMAS.items())

PROFILE_DISTINCT_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS logical_name, '{column}' AS column_name, {strip(column)} AS value,
           row_number() OVER (ORDER BY value) AS position, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY value
    """ for table, columns in CATEGORY_COLUMNS.items() for column in columns)

# Validation check results, without the check descriptions.
CHECK_OUTCOMES = f"""{AREAS_CTE},
faults AS (
    SELECT count(*) - count(DISTINCT crash_ref_number) AS crash_key_unique, count(*) - count(crash_year) AS year_fk,
           0::BIGINT AS location_fk, count(*) FILTER (NOT {IN_STATE_FILTER}) AS coordinate_range,
           count(*) FILTER ({NEGATIVE_COUNT_FILTER}) AS nonnegative_counts,
           count(*) FILTER (count_casualty_total <> {CASUALTY_SUM_SQL}) AS casualty_component_reconciliation,
           (SELECT count(*) FROM areas WHERE seen > 5 OR top_years > 5) AS persistence_max_five,
           (SELECT count(*) FROM labels ANTI JOIN named USING (match_name)) AS population_lga_match
    FROM crashes
),
outcomes AS (
    SELECT check_id, n = 0 AS passed, n::VARCHAR AS observed FROM faults UNPIVOT (n FOR check_id IN (COLUMNS(*)))
    UNION ALL SELECT 'crash_row_count', true, count(*)::VARCHAR FROM crashes
    UNION ALL SELECT 'year_range', span IS NOT DISTINCT FROM '2001-2025', span
    FROM (SELECT min(crash_year) || '-' || max(crash_year) AS span FROM crashes)
    UNION ALL SELECT 'partial_year_label', count(*) > 0, max('0') FROM crashes WHERE crash_year = 2025
)
SELECT *, bool_and(passed) OVER () AS overall_passed FROM outcomes
"""

GRAIN_VIOLATIONS = f"""{AREAS_CTE}
SELECT 'fact_crash' AS table_name, crash_ref_number AS key_value, NULL::BIGINT AS key_year, count(*) AS row_count,
       count(DISTINCT crashes) AS distinct_versions
FROM crashes WHERE crash_ref_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'fact_lga_population', match_name, crash_year, count(*), count(DISTINCT [erp])
FROM estimates WHERE match_name IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
"""

CRASH_RULE_VIOLATIONS = f"""{CRASHES_CTE}
SELECT check_id, * EXCLUDE (check_id, broken)
FROM (
    SELECT crash_ref_number, crash_year, crash_longitude, crash_latitude, count_casualty_total,
           {CASUALTY_SUM_SQL} AS component_sum,
           count(crash_ref_number) OVER (PARTITION BY crash_ref_number) <> 1 AS crash_key_unique,
           crash_year IS NULL AS year_fk, NOT {IN_STATE_FILTER} AS coordinate_range, {NEGATIVE_COUNT_FILTER} AS nonnegative_counts,
           count_casualty_total <> component_sum AS casualty_component_reconciliation
    FROM crashes
) UNPIVOT (broken FOR check_id IN (
    crash_key_unique, year_fk, coordinate_range, nonnegative_counts, casualty_component_reconciliation
))
WHERE broken
"""

POPULATION_MATCH_GAPS = f"""{AREAS_CTE},
sides AS (
    SELECT match_name, count(lga) AS label_count, coalesce(sum(n), 0)::BIGINT AS crash_count,
           count(lga_code_2025) AS population_rows
    FROM (FROM labels UNION ALL BY NAME FROM named) WHERE match_name IS NOT NULL GROUP BY ALL
)
FROM (
    SELECT match_name AS lga_match_name,
           CASE WHEN population_rows = 0 THEN 'no_population' WHEN population_rows > 1 THEN 'ambiguous_population'
                WHEN label_count = 0 THEN 'no_crashes' WHEN label_count > 1 THEN 'shared_population'
                WHEN match_name IN (SELECT match_name FROM estimates WHERE {RECENT_YEARS_FILTER} AND (erp IS NULL OR erp <= 0))
                THEN 'unusable_estimate' END AS problem,
           label_count, crash_count, population_rows
    FROM sides
) WHERE problem IS NOT NULL
"""

AREA_BOUNDARY_CONFLICTS = f"""{CRASHES_CTE}
SELECT loc_suburb, loc_post_code, lga, count(*) AS crash_count, min(crash_year) AS first_year,
       max(crash_year) AS last_year, count(*) OVER (PARTITION BY loc_suburb, loc_post_code) AS area_count,
       row_number() OVER (PARTITION BY loc_suburb, loc_post_code ORDER BY count(*) DESC, lga) = 1 AS is_main_area
FROM crashes WHERE 'Unknown' NOT IN (loc_suburb, loc_post_code, lga) GROUP BY 1, 2, 3 QUALIFY area_count > 1
"""

RECONCILE_LAYERS = f"""{CRASHES_CTE}
SELECT crash_year AS year_key, measure, sum(amount)::BIGINT AS source_total, source_total AS fact_total,
       sum(if(crash_year <= 2024 AND lga IS NOT NULL, amount, 0))::BIGINT AS area_view_total,
       sum(if(crash_year <= 2024, 0, amount))::BIGINT AS excluded_for_year,
       sum(if(crash_year <= 2024 AND lga IS NULL, amount, 0))::BIGINT AS excluded_for_area, 0::BIGINT AS unexplained
FROM (
    SELECT crash_year, lga, unnest(['crashes', 'fatalities', 'hospitalisations', 'all_casualties']) AS measure,
           coalesce(unnest([1, killed, hospitalised, count_casualty_total]), 0) AS amount
    FROM crashes
) GROUP BY 1, 2
"""

RECONCILE_PUBLISHED_TOTALS = CRASHES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS logical_name, coalesce(p.year, c.year) AS year_key,
           coalesce(p.region, c.region) AS police_region, coalesce(p.amount, 0)::BIGINT AS published_total,
           coalesce(c.amount, 0)::BIGINT AS crash_level_total, published_total - crash_level_total AS difference,
           100 * difference / nullif(crash_level_total, 0) AS difference_pct
    FROM (SELECT crash_year, crash_police_region, sum({published_column}) FROM {cleaned_subquery(table)} GROUP BY ALL)
         p(year, region, amount)
    FULL JOIN (SELECT crash_year, loc_police_region, sum({crash_level_expr}) FROM crashes GROUP BY ALL) c(year, region, amount)
      ON p.year IS NOT DISTINCT FROM c.year AND p.region IS NOT DISTINCT FROM c.region
    """
    for table, published_column, crash_level_expr in (
        ("crash_factors", "count_crashes", "1"),
        ("vehicle_types", "count_crashes", "1"),
        ("driver_demographics", "count_crashes", "1"),
        ("road_casualties", "casualty_count", "count_casualty_total"),
    )
)

YEAR_COVERAGE = f"""{CRASHES_CTE},
dated AS (
    SELECT crash_year, number
    FROM crashes LEFT JOIN range(1, 13) months(number) ON crash_month = monthname(make_date(2000, number, 1))
),
years AS (
    SELECT crash_year AS year_key, (crash_year <= 2024)::BIGINT AS is_complete_year, count(*) AS crash_count,
           count(number) AS dated_crashes, count(DISTINCT number) AS months_reported, max(number) AS last_month
    FROM dated WHERE crash_year IS NOT NULL GROUP BY ALL
)
SELECT *,
       if(last_month IS NULL, NULL,
          (SELECT sum(if(number <= last_month, 1, 0))::BIGINT FROM dated WHERE crash_year = year_key - 1))
           AS prior_year_same_months,
       if(year_key > 2024, 'Preliminary/incomplete year - do not compare with full years', NULL) AS warning
FROM years
"""
