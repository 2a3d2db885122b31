"""DuckDB reference queries for the revision and streaming jobs."""

from kerbline.plans.inputs_sql import (
    AREAS_CTE,
    CRASHES_CTE,
    IN_STATE_FILTER,
    LOCATION_COLUMNS_SQL,
    NEGATIVE_COUNT_FILTER,
    CASUALTY_SUM_SQL,
    location_join_condition,
    cleaned_subquery,
)

_SUMMARY_COLUMNS_SQL = "crash_year, lga, crash_severity, count_casualty_total, fsi AS fatal_and_serious_casualties"
_REVISED_CRASHES_CTE = f"""{CRASHES_CTE},
revisions AS (
    SELECT DISTINCT * REPLACE (withdrawn IS TRUE AS withdrawn), loc_local_government_area AS lga,
           count_casualty_fatality + count_casualty_hospitalised AS fsi
    FROM {cleaned_subquery("crash_revisions")}
),
winners AS (
    SELECT DISTINCT ON (crash_ref_number) * FROM revisions WHERE crash_ref_number IS NOT NULL
    ORDER BY revised_at DESC, revision_id DESC
),
merged AS (
    FROM crashes ANTI JOIN winners USING (crash_ref_number) UNION ALL BY NAME FROM winners WHERE NOT withdrawn
)"""

REVISION_MERGE = f"{_REVISED_CRASHES_CTE} SELECT crash_ref_number, revision_id, {_SUMMARY_COLUMNS_SQL} FROM merged"

REVISION_RESTATEMENT = f"""{_REVISED_CRASHES_CTE}
SELECT crash_year AS year_key, lga, count(old) AS crashes_before, count(new) AS crashes_after,
       coalesce(sum(old), 0)::BIGINT AS fsi_before, coalesce(sum(new), 0)::BIGINT AS fsi_after,
       fsi_after - fsi_before AS fsi_change
FROM (
    SELECT crash_year, lga, coalesce(fsi, 0) AS old FROM crashes
    UNION ALL BY NAME SELECT crash_year, lga, coalesce(fsi, 0) AS new FROM merged
)
GROUP BY 1, 2 HAVING fsi_change <> 0 OR crashes_before <> crashes_after
"""

REVISION_ORPHANS = f"""{_REVISED_CRASHES_CTE}
FROM (
    SELECT revision_id, crash_ref_number,
           NOT EXISTS (FROM crashes c WHERE c.crash_year = r.crash_year) AS year_missing,
           NOT EXISTS (FROM crashes c WHERE {location_join_condition("c", "r")}) AS location_missing
    FROM revisions r WHERE NOT withdrawn
) WHERE year_missing OR location_missing
"""

# The location dimension after the upsert. Surrogate keys are omitted because their values are arbitrary.
GROWN_LOCATIONS = f"""{_REVISED_CRASHES_CTE}
SELECT bool_and(is_new) AS is_new, {LOCATION_COLUMNS_SQL}
FROM (SELECT false AS is_new, {LOCATION_COLUMNS_SQL} FROM crashes UNION SELECT true, {LOCATION_COLUMNS_SQL} FROM revisions WHERE NOT withdrawn)
GROUP BY ALL
"""

STREAM_CRASH_UPSERT = f"""{_REVISED_CRASHES_CTE}
SELECT crash_ref_number, revision_id, make_timestamp(epoch_us(revised_at)) AS revised_at, withdrawn, {_SUMMARY_COLUMNS_SQL}
FROM winners
"""

STREAM_AREA_YEAR_BURDEN = f"""{_REVISED_CRASHES_CTE}
SELECT crash_year AS year_key, lga, count(*) AS crash_count,
       sum(coalesce(fsi, 0))::BIGINT AS fatal_and_serious_casualties
FROM merged GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""{_REVISED_CRASHES_CTE}
SELECT make_timestamp(epoch_us(revised_at))::DATE AS revision_day, count(*) AS revisions,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (NOT withdrawn AND crash_ref_number IS NULL) AS no_reference,
       count(*) FILTER (NOT withdrawn AND crash_year IS NULL) AS null_years,
       count(*) FILTER (NOT withdrawn AND NOT {IN_STATE_FILTER}) AS stray_coordinates,
       count(*) FILTER (NOT withdrawn AND {NEGATIVE_COUNT_FILTER}) AS negative_counts,
       count(*) FILTER (NOT withdrawn AND count_casualty_total <> {CASUALTY_SUM_SQL}) AS wrong_totals
FROM revisions GROUP BY 1
"""

STREAM_FACT_LOAD = f"""{AREAS_CTE}
SELECT crash_year AS year_key, (lga IN (SELECT lga FROM residents)) IS TRUE AS population_matched,
       count(*) AS crash_count, sum(fsi)::BIGINT AS fatal_and_serious_casualties,
       sum(weighted)::BIGINT AS severity_weighted_burden
FROM crashes GROUP BY 1, 2
"""

STREAM_FILE_MANIFEST = """
SELECT file_id, url, strlen(content) AS bytes, sha256(content) AS sha256,
       min(file_id) OVER (PARTITION BY url, content) AS first_file_id, first_file_id <> file_id AS is_repeat
FROM source_files
"""

_NEXT_RELEASE_CTE = f"""{_REVISED_CRASHES_CTE},
next AS (
    SELECT *, loc_local_government_area AS lga, count_casualty_fatality + count_casualty_hospitalised AS fsi
    FROM {cleaned_subquery("next_release")}
),
dated AS (
    SELECT *, (revised_at <= (SELECT max(cut_at) FROM release_notices WHERE release_name = 'next_release')) IS TRUE
                  AS is_taken_in
    FROM revisions WHERE crash_ref_number IS NOT NULL
),
last_revisions AS (
    SELECT DISTINCT ON (crash_ref_number, is_taken_in) * FROM dated ORDER BY revised_at DESC, revision_id DESC
)"""

RELEASE_ROLLOVER = f"""{_NEXT_RELEASE_CTE},
kept AS (FROM last_revisions WHERE NOT is_taken_in)
SELECT crash_ref_number, revision_id, {_SUMMARY_COLUMNS_SQL}
FROM (FROM next ANTI JOIN kept USING (crash_ref_number) UNION ALL BY NAME FROM kept WHERE NOT withdrawn)
"""

_CRASH_CONTENTS_SQL = """SELECT crash_ref_number,
    list_sort(list(DISTINCT json_array(crash_year, lga, crash_severity, *COLUMNS('^count_casualty_'))::VARCHAR))"""
RELEASE_REVISION_AUDIT = f"""{_NEXT_RELEASE_CTE},
taken_in AS (FROM last_revisions WHERE is_taken_in),
sides AS (
    SELECT *, if(revision_id IS NULL, was, revised) AS expected
    FROM ({_CRASH_CONTENTS_SQL} AS was FROM crashes GROUP BY 1)
    FULL JOIN ({_CRASH_CONTENTS_SQL} AS found FROM next GROUP BY 1) USING (crash_ref_number)
    FULL JOIN ({_CRASH_CONTENTS_SQL} AS revised FROM taken_in WHERE NOT withdrawn GROUP BY 1) USING (crash_ref_number)
    LEFT JOIN (SELECT crash_ref_number, revision_id FROM taken_in) USING (crash_ref_number)
)
SELECT crash_ref_number,
       CASE WHEN expected IS NULL THEN 'unexpected' WHEN found IS NULL THEN 'lost' ELSE 'different' END AS finding,
       revision_id, revision_id IS NOT NULL AND found IS NOT DISTINCT FROM was AS revision_overlooked
FROM sides WHERE crash_ref_number IS NOT NULL AND found IS DISTINCT FROM expected
"""

RELEASE_ACCEPTANCE = """
WITH years AS (
    SELECT release_name, crash_year, coalesce(sum(record_count), 0)::BIGINT AS announced_rows,
           count(loaded) AS loaded_rows, loaded_rows - announced_rows AS difference
    FROM (
        SELECT 'crash_locations' AS release_name, crash_year, 1 AS loaded FROM crash_locations
        UNION ALL SELECT 'next_release', crash_year, 1 FROM next_release
        UNION ALL BY NAME FROM release_notices WHERE release_name IN ('crash_locations', 'next_release')
    ) GROUP BY 1, 2
), verdicts AS (
    SELECT release_name, sum(difference) = 0 AS row_count_passed,
           (min(crash_year) FILTER (loaded_rows > 0) = min(crash_year) FILTER (announced_rows > 0)
            AND max(crash_year) FILTER (loaded_rows > 0) = max(crash_year) FILTER (announced_rows > 0)) IS TRUE
               AS year_range_passed
    FROM years GROUP BY 1
)
SELECT *, row_count_passed AND year_range_passed AS accepted FROM years JOIN verdicts USING (release_name)
"""

CRASH_HISTORY_BUILD = f"""{_REVISED_CRASHES_CTE},
counting AS (
    SELECT DISTINCT ON (crash_ref_number, revised_at) *, make_timestamp(epoch_us(revised_at)) AS valid_from
    FROM revisions WHERE crash_ref_number IS NOT NULL ORDER BY revision_id DESC
),
endings AS (
    SELECT crash_ref_number AS ended, valid_from AS valid_to, if(withdrawn, 'withdrawal', 'correction') AS ended_by
    FROM counting
)
SELECT crash_ref_number, revision_id, valid_from, valid_to, ended_by, crash_year, lga, crash_severity,
       fsi AS fatal_and_serious_casualties
FROM (FROM crashes UNION ALL BY NAME FROM counting WHERE NOT withdrawn)
ASOF LEFT JOIN endings ON ended = crash_ref_number AND coalesce(valid_from, TIMESTAMP '0001-01-01') < valid_to
"""
