"""DuckDB SQL reference queries for the circumstance and factor jobs."""

from kerbline.plans.inputs_sql import (
    CRASHES_CTE,
    RECENT_YEARS_FILTER,
    rounded_ratio_sql,
    cleaned_subquery,
)
from kerbline.schemas import CONTEXT_COLUMNS

_FSI_COLUMN = "fatal_and_serious_casualties"
_CONTEXT_COLUMNS_SQL = ", ".join(CONTEXT_COLUMNS)

CRASH_CONTEXT = f"""{CRASHES_CTE}
SELECT lga, {_CONTEXT_COLUMNS_SQL}, count(*) AS crash_count, sum(fsi)::BIGINT AS {_FSI_COLUMN},
       sum(weighted)::BIGINT AS severity_weighted_burden
FROM recent GROUP BY ALL
"""

TOP_CONTEXTS = f"""{CRASHES_CTE}
SELECT lga,
       row_number() OVER (PARTITION BY lga ORDER BY sum(fsi) DESC NULLS LAST,
                          {", ".join(f"{name} NULLS FIRST" for name in CONTEXT_COLUMNS)}) AS position,
       {_CONTEXT_COLUMNS_SQL}, count(*) AS crash_count, sum(fsi)::BIGINT AS {_FSI_COLUMN}
FROM placed GROUP BY lga, {_CONTEXT_COLUMNS_SQL} QUALIFY position <= 20
"""

AREA_VS_STATE_PROFILE = f"""{CRASHES_CTE},
wide AS (
    SELECT lga, {_CONTEXT_COLUMNS_SQL}, count(*) OVER (PARTITION BY lga) AS in_area, count(*) OVER () AS in_state,
           if(count_unit_motorcycle_moped > 0 OR count_unit_bicycle > 0 OR count_unit_pedestrian > 0, 'Yes', 'No')
               AS vulnerable_user
    FROM recent
),
counted AS (
    SELECT lga, dimension, category, in_area, in_state, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY dimension, category) AS statewide
    FROM wide UNPIVOT INCLUDE NULLS (category FOR dimension IN ({_CONTEXT_COLUMNS_SQL}, vulnerable_user))
    GROUP BY lga, dimension, category, in_area, in_state
)
SELECT lga,
       row_number() OVER (PARTITION BY lga
                          ORDER BY n * in_state - statewide * in_area DESC, dimension, category NULLS FIRST)
           AS position,
       dimension, category, n AS crash_count, 100 * n / in_area AS area_share_pct,
       100 * statewide / in_state AS state_share_pct, area_share_pct - state_share_pct AS difference_points
FROM counted WHERE lga IS NOT NULL QUALIFY position <= 5
"""

VULNERABLE_USER_BURDEN = f"""{CRASHES_CTE}
SELECT lga, user_type, count(*) AS crash_count, sum(involved)::BIGINT AS units, sum(fsi)::BIGINT AS {_FSI_COLUMN},
       100 * count(*) / in_area AS crash_share_pct,
       rank() OVER (PARTITION BY user_type ORDER BY sum(fsi) DESC NULLS LAST) AS burden_rank
FROM (SELECT lga, fsi, count(*) OVER (PARTITION BY lga) AS in_area, count_unit_bicycle AS bicycle,
             count_unit_motorcycle_moped AS motorcycle_moped, count_unit_pedestrian AS pedestrian FROM placed)
     UNPIVOT (involved FOR user_type IN (motorcycle_moped, bicycle, pedestrian))
WHERE involved > 0 GROUP BY lga, user_type, in_area
"""


def _flagged_crash_count_sql(flag_col: str) -> str:
    return f"sum(if({flag_col} = 'Yes', count_crashes, 0))::BIGINT"


_FACTOR_COUNTS_SQL = {
    "drink_driving": _flagged_crash_count_sql("involving_drink_driving"),
    "speed": _flagged_crash_count_sql("involving_driver_speed"),
    "fatigue": _flagged_crash_count_sql("involving_fatigued_driver"),
}
_FACTOR_SHARES_SQL = ", ".join(
    f"{rounded_ratio_sql(100, count_sql, 'sum(count_crashes)')} AS {factor}_share_pct"
    for factor, count_sql in _FACTOR_COUNTS_SQL.items()
)

REGION_FACTOR_YEARLY = f"""
SELECT crash_year AS year_key, crash_police_region AS police_region, sum(count_crashes)::BIGINT AS crash_count,
       {", ".join(f"{count_sql} AS {factor}_crashes" for factor, count_sql in _FACTOR_COUNTS_SQL.items())},
       {_flagged_crash_count_sql("involving_defective_vehicle")} AS defective_vehicle_crashes, {_FACTOR_SHARES_SQL}
FROM {cleaned_subquery("crash_factors")} GROUP BY 1, 2
"""

REGION_FACTOR_PERIOD = f"""
SELECT crash_police_region AS police_region, sum(count_crashes)::BIGINT AS crash_count, {_FACTOR_SHARES_SQL}
FROM {cleaned_subquery("crash_factors")} WHERE {RECENT_YEARS_FILTER} GROUP BY 1
"""

CASUALTY_DEMOGRAPHICS = f"""
SELECT crash_police_region AS police_region, casualty_severity, dimension, category,
       sum(casualty_count)::BIGINT AS casualties,
       (sum(casualties) OVER (PARTITION BY police_region, casualty_severity, dimension))::BIGINT AS group_casualties,
       100 * casualties / nullif(group_casualties, 0) AS share_pct
FROM {cleaned_subquery("road_casualties")}
     UNPIVOT INCLUDE NULLS (category FOR dimension IN (casualty_age_group, casualty_gender, casualty_road_user_type))
WHERE {RECENT_YEARS_FILTER} GROUP BY 1, 2, 3, 4
"""

RESTRAINT_PROFILE = f"""
SELECT crash_police_region AS police_region, casualty_road_user_type, casualty_restraint_helmet_use,
       sum(casualty_count)::BIGINT AS casualties,
       (sum(casualties) OVER (PARTITION BY police_region, casualty_road_user_type))::BIGINT AS user_type_casualties,
       100 * casualties / nullif(user_type_casualties, 0) AS share_pct
FROM {cleaned_subquery("restraint_helmet_use")} WHERE {RECENT_YEARS_FILTER} GROUP BY 1, 2, 3
"""

VEHICLE_DRIVER_INVOLVEMENT = " UNION ALL ".join(f"""
    SELECT '{table}' AS logical_name, crash_police_region AS police_region, crash_severity, flag,
           coalesce(sum(count_crashes), 0)::BIGINT AS crash_count,
           coalesce({_flagged_crash_count_sql("answer")}, 0) AS involved_crashes,
           100 * involved_crashes / nullif(crash_count, 0) AS share_pct
    FROM {cleaned_subquery(table)} UNPIVOT INCLUDE NULLS (answer FOR flag IN (COLUMNS('^involving_')))
    WHERE {RECENT_YEARS_FILTER} GROUP BY 2, 3, 4
    """ for table in ("vehicle_types", "driver_demographics"))
