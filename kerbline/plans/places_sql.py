"""DuckDB SQL equivalents of the street, intersection and map jobs."""

from kerbline.plans.inputs_sql import CRASHES_CTE, IN_STATE_FILTER, ascii_lower_sql

_FSI_COLUMN = "fatal_and_serious_casualties"
_STREETS_CTE = f"""{CRASHES_CTE},
streets AS (
    SELECT lga, loc_suburb, crash_year, coalesce(fsi, 0) AS harm, sum(harm) OVER (PARTITION BY lga) AS area_harm,
           {ascii_lower_sql("crash_street")} AS one, {ascii_lower_sql("crash_street_intersecting")} AS other
    FROM placed
)"""

CORRIDOR_RANKING = f"""{_STREETS_CTE}
SELECT lga, row_number() OVER (PARTITION BY lga ORDER BY sum(harm) DESC, count(*) DESC, one) AS position,
       one AS street, count(*) AS crash_count, sum(harm)::BIGINT AS {_FSI_COLUMN},
       count(DISTINCT crash_year) FILTER (harm > 0) AS years_with_fsi,
       100 * sum(harm) / nullif(area_harm, 0) AS area_share_pct
FROM streets WHERE one IS NOT NULL GROUP BY lga, one, area_harm QUALIFY position <= 10
"""

INTERSECTION_RANKING = f"""{_STREETS_CTE}
SELECT lga, loc_suburb, least(one, other) AS street_a, greatest(one, other) AS street_b, count(*) AS crash_count,
       sum(harm)::BIGINT AS {_FSI_COLUMN}, rank() OVER (ORDER BY sum(harm) DESC) AS state_rank,
       rank() OVER (PARTITION BY lga ORDER BY sum(harm) DESC) AS area_rank
FROM streets WHERE one <> other GROUP BY 1, 2, 3, 4 HAVING sum(harm) > 0
"""

HIGH_INJURY_NETWORKS = f"""{_STREETS_CTE},
linking AS (FROM streets WHERE harm > 0 AND one <> other),
links AS (SELECT lga, one, other FROM linking UNION SELECT lga, other, one FROM linking),
members AS (
    WITH RECURSIVE reached(lga, one, origin) AS (
        SELECT lga, one, one FROM links
        UNION SELECT lga, other, origin FROM reached JOIN links USING (lga, one) WHERE origin < other
    )
    SELECT lga, one, min(origin) AS network FROM reached GROUP BY ALL
)
SELECT lga, one AS street, network, count(*) OVER (PARTITION BY lga, network) AS network_streets,
       network_crashes, network_fsi
FROM members JOIN (
    SELECT lga, network, count(*) AS network_crashes, sum(harm)::BIGINT AS network_fsi
    FROM linking JOIN members USING (lga, one) GROUP BY ALL
) USING (lga, network)
"""

COORDINATE_GRID = f"""{CRASHES_CTE}
SELECT level::BIGINT AS cells_per_degree, floor(crash_longitude * level)::BIGINT AS cell_x,
       floor(crash_latitude * level)::BIGINT AS cell_y, count(*) AS crash_count, sum(fsi)::BIGINT AS {_FSI_COLUMN},
       avg(crash_longitude) AS mean_longitude, avg(crash_latitude) AS mean_latitude
FROM recent, unnest([1, 8, 64]) levels(level) WHERE {IN_STATE_FILTER} GROUP BY ALL
"""

HOTSPOT_CLUSTERS = f"""{CRASHES_CTE},
hot AS (
    SELECT floor(crash_longitude * 128)::BIGINT AS x, floor(crash_latitude * 128)::BIGINT AS y,
           count(*) AS n, sum(fsi) AS harm, row_number() OVER (ORDER BY x, y) AS cell
    FROM recent WHERE {IN_STATE_FILTER} GROUP BY x, y HAVING harm >= 2
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM (SELECT cell, x + dx AS x, y + dy AS y FROM hot, range(-1, 2) across(dx), range(-1, 2) up(dy)) a
    JOIN hot b USING (x, y)
),
members AS (
    WITH RECURSIVE reached(cell, origin) AS (
        SELECT cell, cell FROM hot
        UNION SELECT other, origin FROM reached JOIN touching USING (cell) WHERE origin < other
    )
    SELECT cell, min(origin) AS anchor FROM reached GROUP BY ALL
)
SELECT arg_min(x, cell) AS anchor_x, arg_min(y, cell) AS anchor_y, count(*) AS cell_count,
       sum(n)::BIGINT AS crash_count, sum(harm)::BIGINT AS {_FSI_COLUMN}, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM hot JOIN members USING (cell) GROUP BY anchor
"""
