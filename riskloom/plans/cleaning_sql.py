"""DuckDB reference queries for the cleaning jobs."""

from riskloom.plans import inputs_sql as sql
from riskloom.plans.inputs_sql import EVENT_COLUMNS_SQL, REPORT_CTES, ALIASES_CTE, query


def _value_counts_sql(column: str) -> str:
    return f"(SELECT {column} AS value, count(*) AS reports FROM raw_reports WHERE {column} IS NOT NULL GROUP BY ALL)"


NORMALIZE_COMPANIES = f"""
SELECT value AS raw_name, {sql.display_name("value")} AS display_name,
    {sql.company_key("display_name")} AS company_key, reports
FROM {_value_counts_sql("company_name")}"""

NORMALIZE_CATEGORIES = query(
    ALIASES_CTE,
    f"SELECT value AS raw_category, {sql.category('value')} AS category, reports FROM {_value_counts_sql('category')}",
)

NORMALIZE_COUNTRIES = query(
    ALIASES_CTE,
    f"SELECT value AS raw_country, {sql.country('value')} AS country, reports FROM {_value_counts_sql('country')}",
)

NORMALIZE_OPTIONAL_TEXT = query(
    REPORT_CTES, "SELECT report_id, event_id, source, description FROM judged"
)

COERCE_NUMBERS = f"""
SELECT report_id, {sql.severity("r.severity")} AS severity, {sql.confidence("r.confidence")} AS confidence
FROM raw_reports r"""

PARSE_PUBLISHED_AT = f"""
SELECT report_id, list_any_value(readings) AS published_at,
    list_position([reading IS NOT NULL FOR reading IN readings], true)::INT AS format_no
FROM (SELECT report_id, {sql.parse_timestamp_candidates("published_at")} AS readings FROM raw_reports)"""

VALIDATE_RECORDS = query(
    REPORT_CTES, f"SELECT report_id, {EVENT_COLUMNS_SQL}, reason_code FROM judged"
)

CLEAN_EVENTS = query(
    REPORT_CTES,
    f"SELECT report_id, {EVENT_COLUMNS_SQL}, company_key, dedup_key, completeness FROM accepted",
)

QUARANTINE_REJECTS = query(
    REPORT_CTES,
    f"""
SELECT report_id, {EVENT_COLUMNS_SQL}, reason_code,
    CASE reason_code
        WHEN 'missing_company' THEN 'missing or blank company_name'
        WHEN 'unknown_category' THEN 'unrecognized category: ' || coalesce('"' || category || '"', 'null')
        WHEN 'invalid_severity' THEN 'invalid severity: ' || coalesce('"' || severity || '"', 'null')
        WHEN 'invalid_confidence' THEN 'invalid confidence: ' || coalesce('"' || confidence || '"', 'null')
        ELSE 'unparseable published_at: ' || coalesce('"' || published_at || '"', 'null')
    END AS reason
FROM raw_reports JOIN (SELECT report_id, reason_code FROM judged WHERE reason_code IS NOT NULL) USING (report_id)""",
)

CANONICAL_COMPANY_NAMES = query(REPORT_CTES, "SELECT * FROM names")

CANONICALIZE_COMPANIES = query(
    REPORT_CTES,
    """
SELECT report_id, company_key, names.company_name, accepted.company_name AS reported_name
FROM accepted JOIN names USING (company_key)""",
)

DEDUP_KEEP_BEST = query(
    REPORT_CTES, f"SELECT dedup_key, report_id, {EVENT_COLUMNS_SQL}, copies FROM kept"
)

DEDUP_DROPPED = query(
    REPORT_CTES,
    """
SELECT report_id, dedup_key, company_name, completeness, kept_report_id,
    CASE WHEN completeness < kept_completeness THEN 'completeness' ELSE 'arrival' END AS lost_on
FROM copies WHERE report_id != kept_report_id""",
)

DEDUP_BY_EPISODE = query(
    REPORT_CTES,
    """gaps AS (
    SELECT *, published_at::DATE - lag(published_at::DATE) OVER (PARTITION BY dedup_key ORDER BY published_at) AS gap
    FROM accepted)""",
    """episodes AS (
    SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY dedup_key ORDER BY published_at) AS episode_no
    FROM gaps)""",
    """
SELECT dedup_key, episode_no::INT AS episode_no, first(report_id ORDER BY completeness DESC, report_id) AS report_id,
    count(*) AS copies, min(published_at) AS first_published, max(published_at) AS last_published
FROM episodes GROUP BY dedup_key, episode_no""",
)

APPLY_COUNTRY_ALIASES = query(
    REPORT_CTES,
    f"""
SELECT report_id, judged.country AS builtin_country, coalesce(canonical, judged.country) AS country, rule_id
FROM judged LEFT JOIN (SELECT * FROM alias_rules WHERE field_name = 'country' AND canonical IS NOT NULL)
    ON {sql.country_key("spelling")} = CASE WHEN judged.country IS NOT NULL THEN {sql.country_key("raw.country")} END
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY rule_id DESC) = 1""",
)

# DuckDB measures edit distance in bytes, so replace non-ASCII characters with a placeholder that no alias key contains.
FUZZY_VALUE_MATCHES = query(
    ALIASES_CTE,
    f"""keys AS (
    SELECT 'category' AS field_name, {sql.category_key("category")} AS key FROM raw_reports
    UNION ALL SELECT 'country', {sql.country_key(sql.clean_optional_text("country"))} FROM raw_reports)""",
    """unknown_keys AS (
    SELECT field_name, key AS lookup_key, count(*) AS reports
    FROM keys ANTI JOIN spellings USING (field_name, key) WHERE key != '' GROUP BY ALL)""",
    """nearest AS (
    SELECT *, levenshtein(regexp_replace(lookup_key, '[^ -~]', '?', 'g'), key)::INT AS edits
    FROM unknown_keys JOIN spellings USING (field_name) WHERE len(key) >= 5
    QUALIFY row_number() OVER (PARTITION BY field_name, lookup_key ORDER BY edits, key) = 1)""",
    """
SELECT field_name, lookup_key, reports,
    CASE WHEN edits <= 2 THEN standard END AS suggestion, CASE WHEN edits <= 2 THEN edits END AS distance
FROM nearest""",
)
