"""DuckDB SQL equivalents of the ingestion jobs. CSV parsing assumes well-formed quoting."""

from collections.abc import Sequence

from kerbline.operators.cleaning import MISSING_VALUES
from kerbline.plans.inputs_sql import (
    IN_STATE_FILTER,
    NEGATIVE_COUNT_FILTER,
    CASUALTY_SUM_SQL,
    clean,
    strip,
)
from kerbline.quality.profile import CATEGORY_COLUMNS
from kerbline.schemas import (
    CRASH_SCHEMA,
    POPULATION_SCHEMA,
    RELEASE_SCHEMAS,
    AGGREGATE_COUNT_COLUMNS,
)

RETRIEVALS_CTE = r"""
WITH documents AS (
    SELECT retrieval_id, retrieved_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM catalog_responses
),
entries AS (
    SELECT *, list_filter(json_extract(document, '$.result.resources[*]'), lambda e: (e ->> 'id') = resource_id)[-1]
                  AS entry
    FROM documents, expected_resources
),
listed AS (
    SELECT retrieval_id, retrieved_at, document ->> '$.result.metadata_modified' AS source_metadata_modified,
           logical_name, resource_id, entry ->> 'name' AS source_name, entry ->> 'format' AS format,
           entry ->> 'url' AS url, entry ->> 'last_modified' AS source_last_modified,
           logical_name || coalesce(nullif(lower(regexp_extract(
               regexp_replace(entry ->> 'url', '^[a-z]+://[^/?#]*|[?#].*', '', 'g'), '[^/](\.[^./]+)$', 1)), ''),
               if((entry ->> 'url') IS NULL, NULL, '.csv')) AS local_file,
           coalesce(downloaded, 0) AS file_count,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 1
                WHEN (document -> 'success')::VARCHAR IS DISTINCT FROM 'true' THEN 2
                WHEN entry IS NULL THEN 3 WHEN file_count = 0 THEN 4 ELSE 5 END AS step,
           ['unreadable', 'refused', 'missing_resources', 'download_failed', 'good'][step] AS status
    FROM entries
    LEFT JOIN (SELECT url AS address, count(*) AS downloaded FROM source_files GROUP BY ALL)
           ON address = (entry ->> 'url')
),
good AS (
    SELECT retrieval_id, lag(retrieval_id) OVER in_time AS previous_retrieval_id,
           lead(retrieval_id) OVER in_time IS NULL AS is_latest
    FROM listed GROUP BY retrieval_id, retrieved_at HAVING min(step) = 5
    WINDOW in_time AS (ORDER BY retrieved_at, retrieval_id)
),
latest AS (FROM good WHERE is_latest),
delivered AS (FROM listed JOIN good USING (retrieval_id))"""

MANIFESTS_CTE = f"""{RETRIEVALS_CTE},
manifests AS (
    SELECT * EXCLUDE (content), strlen(content) AS bytes, sha256(content) AS sha256
    FROM delivered JOIN source_files USING (url)
)"""

CSV_FILES_CTE = RETRIEVALS_CTE + r""",
split AS (
    SELECT file_id, url,
           [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)]
            FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM source_files
),
files AS (
    SELECT *, [lower(trim(regexp_replace(regexp_replace(replace(cell, '+', 'plus'), '[^A-Za-z0-9]+', '_', 'g'),
                                         '([a-z0-9])([A-Z])', '\1_\2', 'g'), '_')) FOR cell IN lines[1]] AS names
    FROM split
),
records AS (SELECT file_id, url, names, unnest(lines[2:]) AS cells FROM files)"""


def staging_subquery(source: str, columns: Sequence[str]) -> str:
    """Build a subquery over ``CSV_FILES_CTE`` that selects a source's cleaned, typed records."""

    def typed_column_sql(name: str) -> str:
        cell_sql = f"cells[list_position(names, '{name}')]"
        cleaned_sql = clean(f"if({cell_sql} IN {MISSING_VALUES}, NULL, {cell_sql})")
        extract_number_prefix = (
            rf"regexp_extract({cleaned_sql}, '^([+-]?[0-9]+)(\.[0-9]+)?$'"
        )
        return {
            "string": cleaned_sql,
            "bigint": f"try_cast({extract_number_prefix}, 1) AS BIGINT)",
            "double": f"try_cast({extract_number_prefix}, 0) AS DOUBLE)",
        }[RELEASE_SCHEMAS[source][name].dataType.simpleString()]

    return f"""(
        SELECT file_id, url, {", ".join(f"{typed_column_sql(name)} AS {name}" for name in columns)}
        FROM records WHERE url IN (SELECT url FROM delivered WHERE logical_name = '{source}')
    )"""


STAGED_CRASHES_CTE = f"{CSV_FILES_CTE}, staged AS {staging_subquery('crash_locations', CRASH_SCHEMA.names)}"

CATALOG_RESOURCES = (
    f"{RETRIEVALS_CTE} SELECT * EXCLUDE (step, retrieved_at) FROM listed"
)

RETRIEVAL_AUDIT = f"""{RETRIEVALS_CTE}
SELECT retrieval_id, arg_min(status, step) AS status,
       string_agg(resource_id, ',' ORDER BY resource_id) FILTER (step = 3) AS missing_ids,
       retrieval_id IN (SELECT retrieval_id FROM latest) AS is_latest
FROM listed GROUP BY retrieval_id
"""

SNAPSHOT_INGEST = f"""{MANIFESTS_CTE}
SELECT retrieval_id, logical_name, file_id, resource_id, source_name, format, url, source_last_modified, local_file,
       bytes, sha256
FROM manifests
"""

SNAPSHOT_VERIFY = f"""{MANIFESTS_CTE}
SELECT logical_name, 'intact' AS status, count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes
FROM manifests WHERE is_latest GROUP BY logical_name
"""

_SOURCE_YEARS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS logical_name, * FROM {staging_subquery(name, ['crash_year'])}"
    for name in RELEASE_SCHEMAS
)
LATEST_SNAPSHOT_READ = f"""{CSV_FILES_CTE}
SELECT retrieval_id, logical_name, file_count, count(file_id) AS record_count, min(crash_year) AS year_min,
       max(crash_year) AS year_max, count(file_id) - count(crash_year) AS records_without_year
FROM delivered LEFT JOIN ({_SOURCE_YEARS_SQL}) USING (logical_name, url) WHERE is_latest GROUP BY ALL
"""

CRASH_CSV_STAGING = f"{STAGED_CRASHES_CTE} SELECT * EXCLUDE (url) FROM staged"

TALLY_CSV_STAGING = CSV_FILES_CTE + " UNION ALL ".join(f"""
    SELECT retrieval_id, logical_name, crash_year, crash_police_region, count(*) AS record_count,
           sum({count_column})::BIGINT AS published_total
    FROM delivered JOIN {staging_subquery(name, ["crash_year", "crash_police_region", count_column])} USING (url)
    WHERE logical_name = '{name}' GROUP BY ALL
    """ for name, count_column in AGGREGATE_COUNT_COLUMNS.items())

_EXPECTED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS logical_name, unnest({schema.names}) AS column_name"
    for name, schema in RELEASE_SCHEMAS.items()
)
HEADER_DRIFT = f"""{CSV_FILES_CTE},
urls AS (SELECT DISTINCT logical_name, url FROM delivered),
expected AS (SELECT *, true AS is_expected FROM urls JOIN ({_EXPECTED_COLUMNS_SQL}) USING (logical_name)),
found AS (
    SELECT logical_name, url, column_name, list_position(names, column_name)::BIGINT AS place, header[place] AS spelling
    FROM (SELECT url, names, lines[1] AS header, unnest(list_distinct(names)) AS column_name FROM files)
    JOIN urls USING (url)
)
SELECT logical_name, url, column_name,
       CASE WHEN is_expected IS NULL THEN 'extra' WHEN count(place) = 0 THEN 'missing' ELSE 'present' END AS status,
       count(place) AS file_count, min(spelling) AS raw_header, min(place) AS position
FROM found FULL JOIN expected USING (logical_name, url, column_name) GROUP BY 1, 2, 3, is_expected
"""

SOURCE_CHANGE_LOG = f"""{MANIFESTS_CTE},
held AS (
    SELECT retrieval_id, logical_name, previous_retrieval_id, file_count, sum(bytes)::BIGINT AS total_bytes,
           list(DISTINCT sha256) AS contents
    FROM manifests GROUP BY ALL
)
SELECT n.* EXCLUDE (contents),
       len(n.contents) - coalesce(len(list_intersect(n.contents, p.contents)), 0) AS new_contents,
       coalesce(len(p.contents) - len(list_intersect(n.contents, p.contents)), 0) AS dropped_contents,
       CASE WHEN p.contents IS NULL THEN 'first' WHEN new_contents + dropped_contents = 0 THEN 'unchanged'
            ELSE 'changed' END AS status
FROM held n LEFT JOIN held p ON p.retrieval_id = n.previous_retrieval_id AND p.logical_name = n.logical_name
"""

SNAPSHOT_CRASH_DIFF = f"""{STAGED_CRASHES_CTE},
held AS (
    SELECT retrieval_id AS holder, crash_ref_number, count(*) AS n,
           list_sort(list(DISTINCT json_array(crash_year, loc_local_government_area, crash_severity,
                                              *COLUMNS('^count_casualty_'))::VARCHAR)) AS versions
    FROM delivered JOIN staged USING (url)
    WHERE logical_name = 'crash_locations' AND crash_ref_number IS NOT NULL GROUP BY ALL
),
steps AS (FROM good WHERE previous_retrieval_id IS NOT NULL)
SELECT retrieval_id, previous_retrieval_id, crash_ref_number,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(b.n, 0) AS records_before, coalesce(a.n, 0) AS records_after
FROM (FROM steps JOIN held ON holder = previous_retrieval_id) b
FULL JOIN (FROM steps JOIN held ON holder = retrieval_id) a
     USING (retrieval_id, previous_retrieval_id, crash_ref_number)
WHERE a.versions IS DISTINCT FROM b.versions
"""

SNAPSHOT_QUALITY_HISTORY = f"""{STAGED_CRASHES_CTE}
SELECT retrieval_id, count(file_id) AS record_count, record_count - count(DISTINCT crash_ref_number) AS key_surplus,
       record_count - count(crash_year) AS null_years, count(*) FILTER (NOT {IN_STATE_FILTER}) AS stray_coordinates,
       count(*) FILTER ({NEGATIVE_COUNT_FILTER}) AS negative_counts,
       count(*) FILTER (count_casualty_total <> {CASUALTY_SUM_SQL}) AS wrong_totals,
       key_surplus + null_years + stray_coordinates + negative_counts + wrong_totals = 0 AS is_sound
FROM delivered LEFT JOIN staged USING (url) WHERE logical_name = 'crash_locations' GROUP BY retrieval_id
"""

_ATTRIBUTE_SQL_TEMPLATES = {
    "string": "nullif(area ->> '{0}', '') AS {0}",
    "bigint": "if(json_type(area, '{0}') LIKE '%INT', try_cast(area ->> '{0}' AS BIGINT), NULL) AS {0}",
}
_ATTRIBUTES_SQL = ", ".join(
    _ATTRIBUTE_SQL_TEMPLATES[field.dataType.simpleString()].format(field.name)
    for field in POPULATION_SCHEMA
)
POPULATION_INGEST = f"""
SELECT retrieval_id, {_ATTRIBUTES_SQL}
FROM (
    SELECT retrieval_id, unnest(json_extract(document, '$.features[*].attributes')) AS area
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM population_responses)
    WHERE NOT list_contains(json_keys(document), 'error')
)
WHERE (area -> 'state_code_2021')::VARCHAR = '3'
"""

POPULATION_RESTATEMENTS = f"""
WITH estimates AS (
    SELECT retrieval_id, lga_code_2025, right(heading, 4)::BIGINT AS population_year, max(erp) AS estimate
    FROM ({POPULATION_INGEST}) UNPIVOT INCLUDE NULLS (erp FOR heading IN (COLUMNS('^erp_')))
    WHERE lga_code_2025 IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT retrieval_id, lag(retrieval_id) OVER (ORDER BY retrieved_at, retrieval_id) AS previous_retrieval_id
    FROM population_responses SEMI JOIN estimates USING (retrieval_id)
)
SELECT retrieval_id, previous_retrieval_id, lga_code_2025, population_year, previous_estimate, estimate
FROM steps JOIN estimates USING (retrieval_id)
JOIN estimates earlier(previous_retrieval_id, lga_code_2025, population_year, previous_estimate)
     USING (previous_retrieval_id, lga_code_2025, population_year)
WHERE estimate IS DISTINCT FROM previous_estimate
"""


def _delivered_cells_cte(column_names_sql: str) -> str:
    """Build CTEs with one row per CSV cell. A source with no records gets a null ``file_id`` row per column."""
    return rf"""{CSV_FILES_CTE},
shipped AS (SELECT DISTINCT url, unnest({column_names_sql}) AS column_name FROM files),
cells AS (
    SELECT url, column_name, file_id, list_position({column_names_sql}, column_name) AS place,
           if(cells[place] IN {MISSING_VALUES}, NULL, cells[place]) AS cell,
           try_cast(regexp_extract({strip("cell")}, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS whole
    FROM shipped LEFT JOIN records USING (url)
)"""


_QUALIFIED_CATEGORY_COLUMNS = [
    f"{source}.{name}" for source, names in CATEGORY_COLUMNS.items() for name in names
]
DELIVERED_FILE_PROFILE = f"""{_delivered_cells_cte("names")}
SELECT retrieval_id, logical_name, column_name, count(file_id) AS row_count, row_count - count(cell) AS null_count,
       if(column_name = 'crash_year', min(whole), NULL) AS year_min,
       if(column_name = 'crash_year', max(whole), NULL) AS year_max,
       if((logical_name, column_name) = ('crash_locations', 'crash_ref_number'), count(cell) - count(DISTINCT cell),
          NULL) AS duplicate_references,
       if(logical_name || '.' || column_name IN {_QUALIFIED_CATEGORY_COLUMNS}, count(DISTINCT {strip("cell")}), NULL) AS category_count
FROM delivered JOIN cells USING (url) GROUP BY 1, 2, 3
"""

_DECLARED_COLUMNS_SQL = ", ".join(
    str((source, field.name, field.dataType.simpleString()))
    for source, schema in RELEASE_SCHEMAS.items()
    for field in schema
)
_RENAMED_COLUMNS_SQL = "[if(n = 'involving_visiting_driver', 'involving_non_local_driver', n) FOR n IN names]"
DELIVERED_COLUMNS_LOAD = rf"""{_delivered_cells_cte(_RENAMED_COLUMNS_SQL)},
declared(logical_name, column_name, kind) AS (VALUES {_DECLARED_COLUMNS_SQL}),
lacking AS (
    SELECT DISTINCT retrieval_id, logical_name, column_name, 'lacking' AS status
    FROM delivered JOIN files USING (url) JOIN declared USING (logical_name)
    WHERE logical_name = 'crash_locations' AND len(lines) > 1 AND NOT list_contains(names, column_name)
)
SELECT retrieval_id, logical_name, column_name, if(kind IS NULL, 'extra', 'declared') AS status,
       count(file_id) AS row_count,
       CASE kind WHEN 'bigint' THEN count(whole)
                 WHEN 'double' THEN count(*) FILTER ({strip("cell")} ~ '[+-]?[0-9]+(\.[0-9]+)?')
                 ELSE count({clean("cell")}) END AS filled_count,
       sum(whole) FILTER (kind = 'bigint')::BIGINT AS integer_total
FROM delivered ANTI JOIN lacking USING (retrieval_id)
JOIN cells USING (url) LEFT JOIN declared USING (logical_name, column_name) GROUP BY 1, 2, 3, kind
UNION ALL BY NAME FROM lacking
"""

SOURCE_PROVENANCE = f"""{CSV_FILES_CTE},
answers AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM population_responses)
SELECT * REPLACE (date_trunc('second', make_timestamp(epoch_us(retrieved_at))) AS retrieved_at) FROM (
    SELECT retrieval_id, 'crash_data' AS kind, logical_name, publisher, dataset_id AS dataset, url, license,
           retrieved_at, count(file_id) AS record_count
    FROM delivered JOIN expected_resources USING (resource_id, logical_name) LEFT JOIN records USING (url) GROUP BY ALL
    UNION ALL
    SELECT retrieval_id, 'population', 'lga_population', 'Example Statistics Office', 'regional-population',
           'https://stats.opendata.example/population', 'Example Attribution Terms', retrieved_at,
           len([1 FOR code IN json_extract(document, '$.features[*].attributes.state_code_2021') IF code = '3'])
    FROM answers SEMI JOIN good USING (retrieval_id)
    WHERE json_type(document, 'features') = 'ARRAY' AND NOT list_contains(json_keys(document), 'error')
)
"""
