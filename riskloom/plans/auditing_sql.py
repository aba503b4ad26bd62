"""DuckDB reference queries for the auditing jobs that produce exact results."""

from riskloom.plans.inputs_sql import (
    EVENT_COLUMNS_SQL,
    REPORT_CTES,
    query,
    build_scoring_ctes,
    normalize_whitespace,
    strip_legal_suffix,
)

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT feed, received_at, '{name}' AS field_name, raw.{name} AS value, {name} IS NOT NULL AS cleans FROM judged"
    for name in EVENT_COLUMNS_SQL.split(", ")
)

FIELD_DEFECT_PROFILE = query(
    REPORT_CTES,
    f"""
SELECT feed, date_trunc('month', received_at)::DATE AS received_month, field_name,
    count(*) FILTER (coalesce({normalize_whitespace("value")}, '') = '') AS missing,
    count(*) FILTER ({normalize_whitespace("value")} != '' AND NOT cleans) AS unusable,
    count(*) FILTER (cleans) AS usable
FROM ({_FIELD_VALUES}) GROUP BY ALL""",
)

DUPLICATE_CONFLICTS = query(
    REPORT_CTES,
    build_scoring_ctes("copies"),
    """
SELECT dedup_key, count(*) AS copies, kept_report_id,
    max(event_risk_score) FILTER (report_id = kept_report_id) AS kept_score,
    min(event_risk_score) AS min_score, max(event_risk_score) AS max_score,
    min(severity) AS min_severity, max(severity) AS max_severity,
    (max(published_at)::DATE - min(published_at)::DATE)::INT AS days_apart
FROM scored GROUP BY dedup_key, kept_report_id HAVING count(DISTINCT event_risk_score) > 1""",
)

EVENT_ID_REUSE = query(
    REPORT_CTES,
    """
SELECT event_id, count(*) AS reports, count(DISTINCT dedup_key) AS incident_count,
    count(DISTINCT company_key) AS company_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM accepted WHERE event_id IS NOT NULL GROUP BY event_id HAVING incident_count > 1""",
)

COMPANY_KEY_COLLISIONS = query(
    REPORT_CTES,
    rf"""
SELECT a.company_name, company_key, n.company_name AS counted_as, count(*) AS reports, count(*) / max(reports) AS share
FROM accepted a JOIN names n USING (company_key)
WHERE regexp_extract_all({strip_legal_suffix("a.company_name")}, '\pL')
    != regexp_extract_all({strip_legal_suffix("n.company_name")}, '\pL')
GROUP BY 1, 2, 3""",
)

SOURCE_SCORECARD = query(
    REPORT_CTES,
    """outcomes AS (
    SELECT coalesce(source, '') AS source, confidence, reason_code,
        report_id IN (SELECT report_id FROM kept) AS won,
        count(reason_code) OVER (PARTITION BY judged.source, reason_code) AS same_reason
    FROM judged)""",
    """
SELECT source, count(*) AS received, count(reason_code) AS rejected,
    count(*) FILTER (reason_code IS NULL AND NOT won) AS duplicates, count(*) FILTER (won) AS kept,
    count(reason_code) / count(*) AS reject_rate,
    first(reason_code ORDER BY same_reason DESC, reason_code) AS top_reason,
    avg(confidence) FILTER (reason_code IS NULL) AS mean_confidence
FROM outcomes GROUP BY source""",
)

SOURCE_OVERLAP = query(
    REPORT_CTES,
    """covers AS (
    SELECT source, dedup_key, min(received_at) AS covered_at, count(*) OVER (PARTITION BY source) AS total
    FROM accepted WHERE source IS NOT NULL GROUP BY source, dedup_key)""",
    """
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared,
    count(*) FILTER (a.covered_at < b.covered_at) AS a_first, count(*) FILTER (b.covered_at < a.covered_at) AS b_first,
    count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap
FROM covers a JOIN covers b ON a.dedup_key = b.dedup_key AND a.source < b.source GROUP BY ALL""",
)

REPORTING_LAG = query(
    REPORT_CTES,
    """
SELECT coalesce(source, '') AS source, count(*) AS reports,
    quantile_cont(delay, 0.5) AS median_lag, quantile_cont(delay, 0.9) AS p90_lag,
    count(*) FILTER (received_at::DATE - published_at::DATE > 7) AS stale, count(*) FILTER (delay < 0) AS future_dated
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay FROM accepted) GROUP BY 1""",
)

SOURCE_TRUST = query(
    REPORT_CTES,
    """claims AS MATERIALIZED (
    SELECT dedup_key, source, arg_min(severity, report_id) AS severity FROM accepted
    WHERE source IS NOT NULL AND description_key != '' GROUP BY dedup_key, source
    QUALIFY count(*) OVER (PARTITION BY dedup_key) > 1)""",
    "trust_0 AS (SELECT DISTINCT source, 1::DOUBLE AS trust FROM claims)",
    *[f"""trust_{step + 1} AS (
    SELECT source, count(*) AS claims, avg(support) AS trust
    FROM (SELECT source,
              sum(trust) OVER (PARTITION BY dedup_key, severity) / sum(trust) OVER (PARTITION BY dedup_key) AS support
          FROM claims JOIN trust_{step} USING (source))
    GROUP BY source)""" for step in range(10)],
    "SELECT * FROM trust_10",
)
