"""DuckDB SQL reference queries for the estimation jobs that have an exact result."""

from kerbline.plans.inputs_sql import AREAS_CTE

RATE_CONFIDENCE_INTERVALS = f"""{AREAS_CTE}
SELECT lga, fsi AS fatal_and_serious_casualties, erp AS population_person_years, rate AS rate_per_100k,
       if(fsi = 0, 0, 100000 * (low * low) / erp) AS lower_per_100k,
       100000 * (high * high) / erp AS upper_per_100k,
       100000 * sum(fsi) OVER () / sum(erp) OVER () AS pooled_rate,
       CASE WHEN lower_per_100k > pooled_rate THEN 'above' WHEN upper_per_100k < pooled_rate THEN 'below'
            ELSE 'unclear' END AS verdict
FROM (
    SELECT *, 1.96::DOUBLE AS z, sqrt(fsi + z * z / 4) AS root, root - z / 2 AS low, root + z / 2 AS high
    FROM areas WHERE fsi >= 0 AND erp > 0
)
"""

PRIORITY_FRONTIER_LAYERS = f"""{AREAS_CTE},
rated AS (FROM areas WHERE fsi IS NOT NULL AND erp > 0),
beats AS (
    SELECT w.lga AS winner, l.lga AS loser
    FROM rated w JOIN rated l ON w.fsi >= l.fsi AND w.rate >= l.rate AND (w.fsi > l.fsi OR w.rate > l.rate)
),
layers AS (
    WITH RECURSIVE chains(lga, depth) AS (
        SELECT lga, 1::BIGINT FROM rated UNION SELECT loser, depth + 1 FROM chains JOIN beats ON winner = lga
    )
    SELECT lga, max(depth) AS layer FROM chains GROUP BY ALL
)
SELECT lga, fsi AS fatal_and_serious_casualties, rate AS rate_per_100k, layer,
       (SELECT count(*) FROM beats WHERE loser = lga) AS beaten_by
FROM rated JOIN layers USING (lga)
"""
