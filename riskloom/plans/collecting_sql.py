"""DuckDB reference queries for the collection jobs."""

from riskloom.plans.inputs_sql import EVENT_COLUMNS_SQL, query

_FIELDS = EVENT_COLUMNS_SQL.split(", ")
_CELLS_BY_NAME = ", ".join(
    f"nullif(cells[len(header) + 1 - list_position(list_reverse(header), '{name}')], '') AS {name}"
    for name in _FIELDS
)


def build_pagination_ctes(max_attempt: str) -> str:
    """Build CTEs for the parsed ``responses`` and each pull's pages (``walked``) reachable within ``max_attempt``."""
    return f"""
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
        THEN body::JSON END AS document
    FROM api_responses
),
usable AS MATERIALIZED (
    SELECT *, coalesce(json_array_length(document -> 'results'), 0)::BIGINT AS records,
        coalesce((document -> 'has_more')::VARCHAR = 'true', false) AS has_more
    FROM responses WHERE document IS NOT NULL AND attempt <= {max_attempt}
    QUALIFY row_number() OVER (PARTITION BY pull_id, page ORDER BY attempt, response_id) = 1
),
walked AS (
    SELECT * FROM usable WHERE page = 1
    UNION ALL
    SELECT usable.* FROM walked JOIN usable ON usable.pull_id = walked.pull_id AND usable.page = walked.page + 1
    WHERE walked.has_more
)"""


def _json_records_sql(key_columns: str, array_expr: str, relation: str) -> str:
    field_exprs = ", ".join(f"element ->> '$.{name}' AS {name}" for name in _FIELDS)
    return f"""
    SELECT {key_columns}, record_no::INT AS record_no, json_type(element) IS DISTINCT FROM 'OBJECT' AS malformed, {field_exprs}
    FROM (SELECT {key_columns}, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_no
          FROM (SELECT {key_columns}, json_extract({array_expr}, '$[*]') AS elements FROM {relation}))"""


API_RECORD_CTES = f"""{build_pagination_ctes("3")}, api_records AS ({_json_records_sql("pull_id, page", "(document -> 'results')", "walked")})"""
SNAPSHOT_RECORD_CTES = f"""
snapshot_records AS ({_json_records_sql("pull_id", "CASE WHEN json_valid(content) THEN content END", "json_snapshots")})"""
CSV_RECORD_CTES = rf"""
csv_lines AS (
    SELECT file_id, (line_no - 1)::INT AS record_no,
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)] AS cells
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM csv_files))
),
csv_headers AS (SELECT file_id, cells AS header FROM csv_lines WHERE record_no = 0),
csv_records AS (
    SELECT file_id, record_no,
        {_CELLS_BY_NAME}
    FROM csv_lines JOIN csv_headers USING (file_id) WHERE record_no > 0
)"""
FEED_CTES = f"""{API_RECORD_CTES}, {CSV_RECORD_CTES},
feeds AS (
    SELECT 'api' AS feed, pull_id AS delivery_id, page, record_no, malformed, {EVENT_COLUMNS_SQL} FROM api_records
    UNION ALL SELECT 'csv', file_id, 0, record_no, false, {EVENT_COLUMNS_SQL} FROM csv_records
)"""

READ_API_PAGES = query(API_RECORD_CTES, "SELECT * FROM api_records")
READ_CSV_FILES = query(CSV_RECORD_CTES, "SELECT * FROM csv_records")
READ_JSON_SNAPSHOTS = query(SNAPSHOT_RECORD_CTES, "SELECT * FROM snapshot_records")
COLLECT_FEEDS = query(FEED_CTES, "SELECT * FROM feeds")

READ_API_WITH_FALLBACK = query(
    API_RECORD_CTES,
    SNAPSHOT_RECORD_CTES,
    f"""
SELECT pull_id, 'live' AS origin, page, record_no, malformed, {EVENT_COLUMNS_SQL} FROM api_records
UNION ALL
SELECT pull_id, 'snapshot', 0, record_no, malformed, {EVENT_COLUMNS_SQL} FROM snapshot_records
WHERE pull_id IN (SELECT pull_id FROM api_responses EXCEPT SELECT pull_id FROM walked)""",
)

API_PULL_AUDIT = query(
    build_pagination_ctes("3"),
    """
SELECT pull_id,
    CASE WHEN pages IS NULL THEN 'unreachable' WHEN finished THEN 'complete' ELSE 'truncated' END AS outcome,
    coalesce(pages, 0) AS pages_read, coalesce(records, 0) AS records_read, declared_total,
    declared_total - records AS missing_records, responses, failed_responses
FROM (SELECT pull_id, count(*) AS responses, count(*) - count(document) AS failed_responses
      FROM responses GROUP BY pull_id)
LEFT JOIN (
    SELECT pull_id, count(*) AS pages, sum(records)::BIGINT AS records, NOT bool_and(has_more) AS finished,
        max(CASE WHEN page = 1 AND json_type(document, 'total') LIKE '%BIGINT'
            THEN try_cast(document ->> 'total' AS BIGINT) END) AS declared_total
    FROM walked GROUP BY pull_id
) USING (pull_id)""",
)

RESUME_API_PULLS = query(
    build_pagination_ctes("attempt"),
    """
SELECT pull_id, page, response_id,
    CASE WHEN max(attempt) OVER (PARTITION BY pull_id ORDER BY page) <= 3 THEN 1 ELSE 2 END AS run_no, records
FROM walked""",
)

CSV_DELIVERY_AUDIT = query(
    CSV_RECORD_CTES,
    f"""
SELECT file_id,
    list_sort([name FOR name IN {_FIELDS} IF NOT list_contains(coalesce(header, []), name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN coalesce(header, []) IF NOT list_contains({_FIELDS}, name)]))
        AS unknown_columns,
    (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id AND record_no > 0) AS records,
    (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id AND len(cells) != len(header)) AS ragged_records,
    CASE WHEN content != '' THEN nullif(min(file_id) OVER (PARTITION BY content), file_id) END AS repeat_of
FROM csv_files f LEFT JOIN csv_headers USING (file_id)""",
)
