"""DuckDB SQL equivalents of the warehouse jobs."""

from kerbline.plans.ingestion_sql import RETRIEVALS_CTE
from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    IN_STATE_FILTER,
    LOCATION_COLUMNS_SQL,
    NEGATIVE_COUNT_FILTER,
    CASUALTY_SUM_SQL,
    POPULATION_CTE,
    rounded_ratio_sql,
    cleaned_subquery,
)
from kerbline.schemas import AGGREGATE_COUNT_COLUMNS
from kerbline.warehouse.facts import AGGREGATE_FACTS

_TALLY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{fact}', count(*), 0 FROM {name}"
    for name, fact in AGGREGATE_FACTS.items()
)
WAREHOUSE_BUILD = f"""{AREAS_CTE},
written(table_name, row_count, repeated_keys) AS (
    SELECT 'fact_crash', coalesce(sum(n), 0)::BIGINT, count(crash_ref_number) FILTER (n > 1)
    FROM (SELECT crash_ref_number, count(*) AS n FROM crashes GROUP BY ALL)
    UNION ALL SELECT 'fact_lga_population', coalesce(sum(n), 0)::BIGINT, count(match_name) FILTER (n > 1)
    FROM (SELECT match_name, crash_year, count(*) AS n FROM estimates GROUP BY ALL)
    UNION ALL SELECT 'dim_year', count(DISTINCT crash_year), 0 FROM crashes
    UNION ALL SELECT 'dim_location', count(*), 0 FROM (SELECT DISTINCT {LOCATION_COLUMNS_SQL} FROM crashes)
    UNION ALL SELECT 'bridge_lga_name', count(*), 0 FROM labels
    UNION ALL SELECT 'build_metadata', 4, 0
    UNION ALL {_TALLY_ROW_COUNTS_SQL}
)
SELECT *, max(repeated_keys) OVER () = 0 AS published FROM written
"""

SCREENED_RELEASE_BUILD = f"""{AREAS_CTE},
matched AS (SELECT lga FROM labels JOIN named USING (match_name) GROUP BY lga HAVING count(*) = 1)
SELECT CASE WHEN crash_ref_number IS NULL THEN 'no_reference'
            WHEN uses > 1 THEN 'repeated_reference'
            WHEN coalesce(crash_year, 0) NOT BETWEEN 2001 AND 2025 THEN 'bad_year'
            WHEN NOT {IN_STATE_FILTER} THEN 'bad_coordinates'
            WHEN {NEGATIVE_COUNT_FILTER} THEN 'negative_count'
            WHEN count_casualty_total <> {CASUALTY_SUM_SQL} THEN 'total_mismatch'
            WHEN lga <> 'Unknown' AND lga NOT IN (FROM matched) THEN 'unmatched_area'
            ELSE 'loaded' END AS outcome,
       crash_year, count(*) AS crash_count, sum(count_casualty_total)::BIGINT AS all_casualties
FROM (SELECT *, count(*) OVER (PARTITION BY crash_ref_number) AS uses FROM crashes) GROUP BY 1, 2
"""

BUILD_LINEAGE = f"""{RETRIEVALS_CTE}
SELECT key, value FROM (
    SELECT DISTINCT retrieval_id,
           strftime(make_timestamp(epoch_us(retrieved_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS retrieved_at_utc,
           coalesce(source_metadata_modified, 'None') AS source_metadata_modified,
           '{{"fatality": 20, "hospitalised": 5, "medical": 2, "minor": 1}}' AS severity_weight_scenario
    FROM delivered WHERE is_latest
) UNPIVOT (value FOR key IN (COLUMNS(*)))
"""

DIM_YEAR_BUILD = """
SELECT DISTINCT crash_year AS year_key, (crash_year <= 2024)::BIGINT AS is_complete_year,
       if(crash_year <= 2024, 'Complete reporting year in current release',
          'Incomplete/preliminary reporting year - exclude from like-for-like annual ranking') AS completeness_note
FROM crash_locations WHERE crash_year IS NOT NULL
"""

# Location surrogate keys are arbitrary, so these two queries omit them.
LOCATIONS_WITHOUT_KEY = (
    f"{CRASHES_CTE} SELECT DISTINCT {LOCATION_COLUMNS_SQL} FROM crashes"
)
CRASH_FACT_WITH_LOCATIONS = f"""{CRASHES_CTE}
SELECT * EXCLUDE (lga, killed, hospitalised, treated, minor, vulnerable, units)
         RENAME (crash_year AS year_key, fsi AS fatal_and_serious_casualties, weighted AS severity_weighted_burden)
FROM crashes
"""

POPULATION_UNPIVOT = f"""{POPULATION_CTE}
SELECT lga_code_2025, lga_name_2025, match_name AS lga_match_name, crash_year AS population_year,
       erp AS estimated_resident_population
FROM estimates
"""

AREA_NAME_BRIDGE = f"{CRASHES_CTE} SELECT lga AS tmr_lga_name, match_name AS lga_match_name FROM labels"

DIM_LGA_BUILD = f"""{AREAS_CTE}
SELECT lga_key, lga, min(lga_code_2025) AS abs_lga_code_2025, min(lga_name_2025) AS abs_lga_name_2025
FROM labels JOIN named USING (match_name) GROUP BY ALL
"""

FACT_CRASH_KEYED = f"""{CRASHES_CTE}
SELECT crash_ref_number, crash_year AS year_key, lga_key, fsi AS fatal_and_serious_casualties
FROM crashes LEFT JOIN labels USING (lga)
"""

POPULATION_KEYED = f"""{AREAS_CTE}
SELECT lga_key, crash_year AS year_key, erp AS estimated_resident_population FROM residents
"""

_CONTROL_COLUMNS = {
    "count_crashes": "crash_severity, count_crashes, count_casualty_total",
    "casualty_count": "casualty_severity, NULL::BIGINT, casualty_count",
}
PROFILE_FACTS_LOAD = " UNION ALL ".join(f"""
    SELECT '{name}' AS logical_name, crash_year, crash_police_region, severity, count(*) AS row_count,
           sum(crashes)::BIGINT AS crashes, sum(casualties)::BIGINT AS casualties
    FROM (SELECT {_CONTROL_COLUMNS[count_column]}, crash_year, crash_police_region FROM {cleaned_subquery(name)})
         conformed(severity, crashes, casualties)
    GROUP BY ALL
    """ for name, count_column in AGGREGATE_COUNT_COLUMNS.items())

LATEST_YEAR_REVIEW = f"""{AREAS_CTE}
SELECT lga, fsi_rank AS fatal_and_serious_burden_rank, rate_rank AS population_normalised_rank, y.fsi AS latest_fsi,
       {rounded_ratio_sql(1, "a.fsi", "seen")} AS mean_yearly_fsi, {rounded_ratio_sql(100, "y.fsi", "statewide")} AS share_of_state_pct
FROM (SELECT *, rank() OVER (ORDER BY rate DESC NULLS LAST) AS rate_rank FROM areas) a
JOIN area_years y USING (lga)
JOIN (SELECT crash_year, sum(fsi) AS statewide FROM crashes GROUP BY ALL) USING (crash_year)
WHERE crash_year = 2024
"""
