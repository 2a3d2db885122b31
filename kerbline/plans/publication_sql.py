"""DuckDB reference queries for the publishing jobs."""

from kerbline.plans.factors_sql import REGION_FACTOR_PERIOD
from kerbline.plans.ingestion_sql import POPULATION_INGEST, STAGED_CRASHES_CTE
from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    LOCATION_COLUMNS_SQL,
    POPULATION_CTE,
)
from kerbline.plans.priorities_sql import TOP_BURDEN_AREAS, TOP_RATE_AREAS
from kerbline.plans.quality_sql import CHECK_OUTCOMES
from kerbline.plans.trends_sql import RECENT_TREND
from kerbline.schemas import AGGREGATE_COUNT_COLUMNS
from kerbline.warehouse.facts import AGGREGATE_FACTS

# These CTEs shadow the source tables so that the reused queries run against the latest release.
FULL_REFRESH = f"""{STAGED_CRASHES_CTE},
crash_locations AS (
    FROM staged WHERE url IN (SELECT url FROM delivered WHERE is_latest AND logical_name = 'crash_locations')
),
lga_population AS (FROM ({POPULATION_INGEST}) SEMI JOIN latest USING (retrieval_id))
SELECT position, lga, fatalities, hospitalisations, fatal_and_serious_casualties,
       (SELECT retrieval_id FROM latest) AS retrieval_id
FROM ({TOP_BURDEN_AREAS})
WHERE (SELECT bool_and(passed) FROM ({CHECK_OUTCOMES}))
  AND ({POPULATION_CTE} SELECT count(match_name) = count(DISTINCT match_name) FROM named)
"""

_TALLY_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{fact_table}', count(*), sum({AGGREGATE_COUNT_COLUMNS[source]}) FROM {source}"
    for source, fact_table in AGGREGATE_FACTS.items()
)
BI_EXPORT = f"""{AREAS_CTE}
SELECT export_name, row_count, amount::BIGINT AS control_total
FROM (
    SELECT 'fact_crash', count(*), sum(count_casualty_total) FROM crashes
    UNION ALL SELECT 'dim_year', count(crash_year), sum((crash_year <= 2024)::INT)
    FROM (SELECT DISTINCT crash_year FROM crashes)
    UNION ALL SELECT 'dim_location', count(*), NULL FROM (SELECT DISTINCT {LOCATION_COLUMNS_SQL} FROM crashes)
    UNION ALL SELECT 'dim_lga', count(DISTINCT lga), NULL FROM residents
    UNION ALL SELECT 'fact_lga_population', count(*), sum(erp) FROM residents
    UNION ALL {_TALLY_TOTALS_SQL}
) exported(export_name, row_count, amount)
"""

DASHBOARD_SUMMARY = f"""
SELECT 'statewide_trend' AS section, row_number() OVER (ORDER BY year_key) AS position, year_key::VARCHAR AS label,
       fatal_and_serious_casualties::DOUBLE AS value
FROM ({RECENT_TREND})
UNION ALL SELECT 'top_burden_lgas', position, lga, fatal_and_serious_casualties FROM ({TOP_BURDEN_AREAS})
UNION ALL SELECT 'top_rate_lgas_min_100_fsi', position, lga, annualised_fatal_and_serious_casualties_per_100k_residents
FROM ({TOP_RATE_AREAS})
UNION ALL SELECT 'police_region_factor_profile',
       row_number() OVER (ORDER BY crash_count DESC NULLS LAST, police_region NULLS FIRST), police_region, crash_count
FROM ({REGION_FACTOR_PERIOD})
"""

AREA_DRILLTHROUGH_EXPORT = f"""{CRASHES_CTE}
SELECT lga, count(*) AS crash_count, count(DISTINCT crash_ref_number) AS distinct_references,
       count(DISTINCT loc_suburb) AS suburb_count, sum(fsi)::BIGINT AS fatal_and_serious_casualties
FROM recent GROUP BY lga
"""
