"""DuckDB SQL equivalents of the area ranking jobs."""

from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    RECENT_YEARS_FILTER,
    rounded_ratio_sql,
)

_FSI_COLUMN = "fatal_and_serious_casualties"
_RATE_COLUMN = f"annualised_{_FSI_COLUMN}_per_100k_residents"

LGA_PRIORITY = f"""{AREAS_CTE}
SELECT lga, n AS crash_count, killed AS fatalities, hospitalised AS hospitalisations, fsi AS {_FSI_COLUMN},
       count_casualty_total AS all_casualties, erp AS population_person_years,
       weighted AS severity_weighted_burden, top_years AS years_in_highest_burden_quintile, seen AS years_observed,
       {rounded_ratio_sql(100, "fsi", "n")} AS {_FSI_COLUMN}_per_100_reported_crashes,
       {rounded_ratio_sql(100, "vulnerable", "units")} AS vulnerable_road_user_unit_share_pct,
       rounded_rate AS {_RATE_COLUMN}, fsi_rank AS fatal_and_serious_burden_rank,
       rank() OVER (ORDER BY weighted DESC NULLS LAST) AS severity_weighted_burden_rank,
       rank() OVER (ORDER BY rate DESC NULLS LAST) AS population_normalised_rank
FROM areas
"""

LGA_PERIOD_ROLLUP = f"""{AREAS_CTE}
SELECT lga, n AS crash_count, killed AS fatalities, hospitalised AS hospitalisations, fsi AS {_FSI_COLUMN},
       count_casualty_total AS all_casualties, weighted AS severity_weighted_burden,
       vulnerable AS vulnerable_road_user_units, units AS all_involved_units, erp AS population_person_years,
       top_years AS years_in_highest_burden_quintile, seen AS years_observed
FROM areas
"""

YEARLY_BURDEN_QUINTILE = f"""{CRASHES_CTE}
SELECT crash_year AS year_key, lga, fsi AS {_FSI_COLUMN},
       ntile(5) OVER (PARTITION BY crash_year ORDER BY fsi DESC NULLS LAST, lga) AS burden_quintile
FROM area_years WHERE {RECENT_YEARS_FILTER}
"""

TOP_BURDEN_AREAS = f"""{AREAS_CTE}
SELECT row_number() OVER (ORDER BY fsi DESC NULLS LAST, lga) AS position, lga, killed AS fatalities,
       hospitalised AS hospitalisations, fsi AS {_FSI_COLUMN}, rounded_rate AS {_RATE_COLUMN},
       top_years AS years_in_highest_burden_quintile
FROM areas QUALIFY position <= 20
"""

TOP_RATE_AREAS = f"""{AREAS_CTE}
SELECT row_number() OVER (ORDER BY rounded_rate DESC NULLS LAST, lga) AS position, lga, fsi AS {_FSI_COLUMN},
       rounded_rate AS {_RATE_COLUMN}, fsi_rank AS fatal_and_serious_burden_rank
FROM areas WHERE fsi >= 100 QUALIFY position <= 20
"""

TWO_TRACK_SHORTLIST = f"""{AREAS_CTE},
b AS (SELECT lga, position FROM ({TOP_BURDEN_AREAS})),
r AS (SELECT lga, position FROM ({TOP_RATE_AREAS}))
SELECT lga, CASE WHEN r.position IS NULL THEN 'burden' WHEN b.position IS NULL THEN 'diagnostic' ELSE 'both' END
           AS track,
       b.position AS burden_position, r.position AS rate_position, fsi AS {_FSI_COLUMN},
       erp AS population_person_years, rounded_rate AS rate_per_100k
FROM b FULL JOIN r USING (lga) JOIN areas USING (lga)
"""

PERSISTENT_HIGH_BURDEN = f"""{AREAS_CTE}
SELECT lga, n AS crash_count, killed AS fatalities, hospitalised AS hospitalisations, fsi AS {_FSI_COLUMN},
       fsi_rank AS fatal_and_serious_burden_rank
FROM areas WHERE top_years = 5
"""

_PIVOT_COLUMNS_SQL = ", ".join(
    f"max({value_column}) FILTER (crash_year = {year}) AS {prefix}_{year}"
    for prefix, value_column in (("fsi", "fsi"), ("top", "is_top"))
    for year in range(2020, 2025)
)
LGA_YEAR_MATRIX = f"{CRASHES_CTE} SELECT lga, {_PIVOT_COLUMNS_SQL} FROM area_years WHERE {RECENT_YEARS_FILTER} GROUP BY lga"

ROLLING_PRIORITY = f"""{CRASHES_CTE},
windows AS (
    SELECT end_year, lga, sum(fsi)::BIGINT AS {_FSI_COLUMN}, count(*) FILTER (is_top) AS years_in_highest_burden_quintile,
           rank() OVER (PARTITION BY end_year ORDER BY sum(fsi) DESC NULLS LAST) AS burden_rank
    FROM area_years JOIN range(2005, 2025) ends(end_year) ON crash_year BETWEEN end_year - 4 AND end_year
    GROUP BY end_year, lga
)
SELECT w.*, p.burden_rank AS previous_rank
FROM windows w LEFT JOIN windows p ON p.lga = w.lga AND p.end_year = w.end_year - 1
"""

BURDEN_RATE_QUADRANT = f"""{AREAS_CTE}
SELECT lga, fsi AS {_FSI_COLUMN}, rate AS rate_per_100k,
       median(fsi::DOUBLE) OVER () AS median_fsi, median(rate) OVER () AS median_rate,
       ['neither', 'burden_only', 'rate_only', 'both'][1 + (fsi > median_fsi)::INT + 2 * (rate > median_rate)::INT]
           AS quadrant,
       fsi < 100 AS low_count
FROM areas WHERE fsi IS NOT NULL AND erp > 0
"""

SEVERITY_SCENARIOS = f"""{CRASHES_CTE},
scored AS (
    SELECT scenario, lga, a::BIGINT AS fatality_weight, b::BIGINT AS hospitalised_weight,
           c::BIGINT AS medical_weight, d::BIGINT AS minor_weight,
           sum(a * killed + b * hospitalised + c * treated + d * minor)::BIGINT AS weighted_burden,
           rank() OVER (PARTITION BY scenario ORDER BY weighted_burden DESC NULLS LAST) AS burden_rank
    FROM placed, (VALUES ('baseline', 20, 5, 2, 1), ('fatal_heavy', 100, 10, 2, 1), ('serious_only', 1, 1, 0, 0),
                         ('equal', 1, 1, 1, 1)) weights(scenario, a, b, c, d)
    GROUP BY scenario, lga, a, b, c, d
)
SELECT s.*, b.burden_rank - s.burden_rank AS rank_gain
FROM scored s JOIN scored b ON b.lga = s.lga AND b.scenario = 'baseline'
"""

TRANSPORT_REGION_PRIORITIES = f"""{CRASHES_CTE},
pairs AS (
    SELECT loc_transport_region AS transport_region, lga, count(*) AS n, sum(coalesce(fsi, 0))::BIGINT AS harm
    FROM recent GROUP BY ALL
)
SELECT transport_region, lga, row_number() OVER by_harm AS position, n AS crash_count, harm AS {_FSI_COLUMN},
       (sum(harm) OVER (PARTITION BY transport_region))::BIGINT AS region_fsi,
       100 * sum(harm) OVER by_harm / nullif(region_fsi, 0) AS cumulative_share_pct
FROM pairs WINDOW by_harm AS (PARTITION BY transport_region ORDER BY harm DESC, lga NULLS FIRST)
"""
