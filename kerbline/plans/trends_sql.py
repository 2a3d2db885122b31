"""DuckDB reference queries for the trend and report measure jobs."""

from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    RECENT_YEARS_FILTER,
    rounded_ratio_sql,
)
from kerbline.schemas import UNIT_COLUMNS, VULNERABLE_UNIT_COLUMNS

_FSI_COLUMN = "fatal_and_serious_casualties"
_INCOMPLETE_YEAR_WARNING = (
    "'Preliminary/incomplete year - do not compare with full years'"
)

_YEARS_CTE = f"""{CRASHES_CTE},
years AS (
    SELECT crash_year, count(*) AS n, sum(COLUMNS('^(killed|hospitalised|fsi|count_casualty_total|weighted)$'))::BIGINT
    FROM crashes WHERE crash_year IS NOT NULL GROUP BY ALL
)"""
_BURDEN_COLUMNS_SQL = f"""n AS crash_count, killed AS fatalities, hospitalised AS hospitalisations, fsi AS {_FSI_COLUMN},
    count_casualty_total AS all_casualties, weighted AS severity_weighted_burden"""
_FSI_PER_100_CRASHES_SQL = (
    f"{rounded_ratio_sql(100, 'fsi', 'n')} AS {_FSI_COLUMN}_per_100_reported_crashes"
)

STATE_YEARLY_BURDEN = f"""{_YEARS_CTE}
SELECT crash_year AS year_key, (crash_year <= 2024)::BIGINT AS is_complete_year, {_BURDEN_COLUMNS_SQL}, {_FSI_PER_100_CRASHES_SQL} FROM years
"""

RECENT_TREND = (
    f"{STATE_YEARLY_BURDEN} WHERE crash_year BETWEEN 2015 AND 2024 ORDER BY crash_year"
)

COMPLETE_YEAR_TREND = f"""{_YEARS_CTE}
SELECT crash_year AS year_key, n AS crash_count, fsi AS {_FSI_COLUMN}, {_FSI_PER_100_CRASHES_SQL}, fsi - earlier AS fsi_change,
       100 * fsi_change / nullif(earlier, 0) AS fsi_change_pct, crash_year >= 2015 AS in_recent_trend
FROM years LEFT JOIN (SELECT crash_year + 1 AS crash_year, fsi AS earlier FROM years) USING (crash_year)
WHERE crash_year <= 2024
"""

LGA_YEARLY_BURDEN = f"""{AREAS_CTE}
SELECT crash_year AS year_key, lga, erp AS estimated_resident_population, {_BURDEN_COLUMNS_SQL},
       vulnerable AS vulnerable_road_user_units, units AS all_involved_units, {_FSI_PER_100_CRASHES_SQL},
       {rounded_ratio_sql(100, "vulnerable", "units")} AS vulnerable_road_user_unit_share_pct,
       {rounded_ratio_sql(100000, "fsi", "erp")} AS {_FSI_COLUMN}_per_100k_residents
FROM area_years LEFT JOIN residents USING (lga, crash_year)
"""

AREA_BURDEN_TREND = f"""{CRASHES_CTE},
series AS (
    SELECT lga, crash_year, coalesce(fsi, 0) AS harm, lag(harm) OVER (PARTITION BY lga ORDER BY crash_year) AS earlier
    FROM (SELECT DISTINCT lga, unnest(range(2015, 2025)) AS crash_year FROM area_years WHERE crash_year >= 2015)
    LEFT JOIN area_years USING (lga, crash_year)
)
SELECT lga, sum(harm)::BIGINT AS {_FSI_COLUMN}, sum((2 * crash_year - 4039) * harm) / 165 AS slope_per_year,
       100 * slope_per_year / nullif(sum(harm) / 10, 0) AS slope_pct,
       count(*) FILTER (harm > earlier) AS rising_years, first(crash_year ORDER BY harm DESC, crash_year) AS peak_year
FROM series GROUP BY lga
"""

HEADLINE_CHANGE = f"""{_YEARS_CTE}
SELECT latest_year, l.fsi AS latest_fsi, b.fsi AS base_fsi,
       {rounded_ratio_sql(100, "l.fsi - b.fsi", "b.fsi", 1)} AS fsi_change_pct, l.n AS latest_crashes, b.n AS base_crashes,
       {rounded_ratio_sql(100, "l.n - b.n", "b.n", 1)} AS crash_change_pct,
       (SELECT lga FROM placed GROUP BY lga ORDER BY sum(placed.fsi) DESC NULLS LAST, lga LIMIT 1) AS top_lga
FROM (SELECT max(crash_year) AS latest_year FROM years WHERE crash_year BETWEEN 2015 AND 2024)
LEFT JOIN years l ON l.crash_year = latest_year LEFT JOIN years b ON b.crash_year = 2020
"""

PERIOD_KPIS = f"""{CRASHES_CTE}
SELECT count(*) AS crash_count, coalesce(sum(killed), 0)::BIGINT AS fatalities,
       coalesce(sum(hospitalised), 0)::BIGINT AS hospitalisations, fatalities + hospitalisations AS {_FSI_COLUMN},
       count(DISTINCT nullif(lga, 'Unknown')) AS affected_lgas
FROM recent
"""


def _sum_of_sums_sql(*terms: str) -> str:
    return f"list_sum([{', '.join(f'sum({term})' for term in terms)}])::BIGINT"


_MEASURES_SQL = f"""count(*) AS crash_count, sum(killed)::BIGINT AS fatalities,
    sum(hospitalised)::BIGINT AS hospitalisations, {_sum_of_sums_sql("killed", "hospitalised")} AS {_FSI_COLUMN},
    sum(count_casualty_total)::BIGINT AS all_casualties,
    {_sum_of_sums_sql("20 * killed", "5 * hospitalised", "2 * treated", "minor")} AS severity_weighted_burden,
    {_sum_of_sums_sql(*VULNERABLE_UNIT_COLUMNS)} AS vulnerable_road_user_units,
    {_sum_of_sums_sql(*UNIT_COLUMNS)} AS all_involved_units,
    vulnerable_road_user_units / nullif(all_involved_units, 0) AS vulnerable_road_user_unit_share"""


def _grouping_columns_sql(*dimensions: str) -> str:
    grouped_names_sql = ", ".join(
        f"if(grouping({column}) = 0, '{column}', NULL)" for column in dimensions
    )
    return f"coalesce(nullif(concat_ws(',', {grouped_names_sql}), ''), 'none') AS grouped_by, {', '.join(dimensions)}"


MEASURE_CUBE = f"""{CRASHES_CTE}
SELECT {_grouping_columns_sql("year_key", "remoteness", "lga", "transport_region")}, {_MEASURES_SQL},
       if(year_key > 2024, {_INCOMPLETE_YEAR_WARNING}, NULL) AS warning
FROM (SELECT *, crash_year AS year_key, loc_abs_remoteness AS remoteness, loc_transport_region AS transport_region
      FROM crashes)
GROUP BY CUBE (year_key, remoteness, lga, transport_region) HAVING count(*) > 0
"""

SUBURB_DRILLTHROUGH = f"""{CRASHES_CTE}
SELECT lga, loc_suburb, {_MEASURES_SQL}, if(min(crash_year) > 2024, {_INCOMPLETE_YEAR_WARNING}, NULL) AS warning
FROM recent GROUP BY lga, loc_suburb
"""

POPULATION_RATE_CUBE = f"""{AREAS_CTE},
facts AS (SELECT crash_year AS year_key, lga, NULL::VARCHAR AS remoteness, erp FROM residents WHERE {RECENT_YEARS_FILTER}),
people AS (
    SELECT {_grouping_columns_sql("year_key", "lga")}, grouping(year_key, lga) AS level, sum(erp)::BIGINT AS erp
    FROM facts GROUP BY CUBE (year_key, lga) HAVING count(*) > 0
),
harm AS (
    SELECT {_grouping_columns_sql("year_key", "lga", "remoteness")}, grouping(year_key, lga) AS level, sum(hurt)::BIGINT AS hurt
    FROM (SELECT crash_year AS year_key, if(lga IN (SELECT lga FROM facts), lga, NULL) AS lga,
                 loc_abs_remoteness AS remoteness, coalesce(killed, 0) + coalesce(hospitalised, 0) AS hurt
          FROM recent)
    GROUP BY CUBE (year_key, lga, remoteness) HAVING count(*) > 0
),
shown AS (
    SELECT grouped_by, year_key, lga, remoteness, level, coalesce(max(hurt), 0) AS hurt
    FROM (FROM harm UNION ALL BY NAME FROM people) GROUP BY ALL
)
SELECT s.* EXCLUDE (level, hurt), hurt AS {_FSI_COLUMN}, erp AS estimated_resident_population,
       100000 * hurt / nullif(erp, 0) AS fsi_per_100k_residents
FROM shown s LEFT JOIN people p
  ON s.level = p.level AND s.year_key IS NOT DISTINCT FROM p.year_key AND s.lga IS NOT DISTINCT FROM p.lga
"""
