"""Brute-force DuckDB reference queries for the linking jobs, intended for small tables."""

from riskloom.plans.inputs_sql import INCIDENT_CTES, REPORT_CTES, mean_top_scores, query

COMPANY_NAME_CLUSTERS = query(
    REPORT_CTES,
    "keys AS MATERIALIZED (SELECT company_key, count(*) AS reports FROM accepted GROUP BY ALL)",
    """links AS MATERIALIZED (
    SELECT x.company_key AS a, y.company_key AS b FROM keys x JOIN keys y
        ON least(len(x.company_key), len(y.company_key)) >= 10
        AND (left(x.company_key, 4) = left(y.company_key, 4) OR right(x.company_key, 4) = right(y.company_key, 4))
        AND levenshtein(x.company_key, y.company_key) = 1)""",
    """reach(start, member) AS (
    SELECT company_key, company_key FROM keys UNION SELECT start, b FROM reach JOIN links ON a = member)""",
    """
SELECT start AS company_key, max(reports) FILTER (member = start) AS reports,
    first(member ORDER BY keys.reports DESC, member) AS cluster_key, count(*) AS cluster_size,
    sum(keys.reports)::BIGINT AS cluster_reports
FROM reach JOIN keys ON keys.company_key = member GROUP BY start""",
)

RESOLVE_COMPANY_RENAMES = query(
    INCIDENT_CTES,
    """renames AS MATERIALIZED (
    SELECT old_name, new_name FROM company_renames WHERE old_name != new_name
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY decided_at DESC, rename_id DESC) = 1)""",
    """walks(company_name, trail, looped) AS (
    SELECT DISTINCT company_name, [company_name], false FROM incidents
    UNION ALL
    SELECT company_name, list_append(trail, new_name), list_contains(trail, new_name)
    FROM walks JOIN renames ON old_name = trail[-1] WHERE NOT looped)""",
    """resolved AS (
    SELECT company_name, CASE WHEN looped THEN company_name ELSE trail[-1] END AS current_name,
        CASE WHEN looped THEN 0 ELSE len(trail) - 1 END::INT AS hops, looped
    FROM walks QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY len(trail) DESC) = 1)""",
    f"""
SELECT resolved.*, event_count, risk_score FROM resolved JOIN (
    SELECT current_name, count(*) AS event_count, {mean_top_scores("event_risk_score")} AS risk_score
    FROM scored JOIN resolved USING (company_name) GROUP BY current_name
) USING (current_name)""",
)

INCIDENT_STORY_CLUSTERS = query(
    REPORT_CTES,
    "keys AS MATERIALIZED (SELECT dedup_key, min(report_id) AS first_report, count(*) AS n FROM accepted GROUP BY ALL)",
    "ids AS (SELECT DISTINCT company_key, event_id, dedup_key FROM accepted WHERE event_id NOT IN ('0', 'TBD'))",
    """links AS MATERIALIZED (
    SELECT DISTINCT x.dedup_key AS a, y.dedup_key AS b FROM ids x JOIN ids y USING (company_key, event_id))""",
    """reach(start, member) AS (
    SELECT dedup_key, dedup_key FROM keys UNION SELECT start, b FROM reach JOIN links ON a = member)""",
    """
SELECT report_id, story_id, story_reports, story_incidents FROM accepted JOIN (
    SELECT start, min(first_report) AS story_id, sum(n)::BIGINT AS story_reports, count(*) AS story_incidents
    FROM reach JOIN keys ON dedup_key = member GROUP BY start
) ON start = dedup_key""",
)

REWORDED_DUPLICATES = query(
    REPORT_CTES,
    """texts AS MATERIALIZED (
    SELECT report_id, company_key, category, published_at::DATE AS published_on,
        list_distinct(regexp_extract_all(description_key, '[^ ]+')) AS words
    FROM kept WHERE trim(description_key) != '')""",
    """
SELECT a.report_id AS report_a, b.report_id AS report_b, company_key,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM texts a JOIN texts b USING (company_key, category)
WHERE a.report_id < b.report_id AND abs(a.published_on - b.published_on) <= 3 AND similarity >= 0.8""",
)
