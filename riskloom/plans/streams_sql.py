"""DuckDB reference queries for the streaming jobs' stored output after all input has been processed."""

from riskloom.plans.collecting_sql import CSV_RECORD_CTES, build_pagination_ctes
from riskloom.plans.inputs_sql import (
    INCIDENT_CTES,
    EVENT_COLUMNS_SQL,
    REPORT_CTES,
    build_cleaning_ctes,
    lower,
    query,
    build_scoring_ctes,
)

STREAM_VALIDATE_REPORTS = query(
    REPORT_CTES,
    """
SELECT received_at::DATE AS received_date, feed, coalesce(reason_code, 'accepted') AS outcome, count(*) AS reports
FROM judged GROUP BY ALL""",
)

STREAM_DEDUP_BEST_COPY = query(
    REPORT_CTES,
    "SELECT dedup_key, report_id, completeness, severity, confidence, published_at, copies FROM kept",
)

STREAM_FEED_CORROBORATION = query(
    REPORT_CTES,
    """per_feed AS (SELECT dedup_key, feed, min(received_at) AS received, count(*) AS n FROM accepted GROUP BY ALL)""",
    """
SELECT dedup_key, a.received AS api_received, c.received AS csv_received, a.n AS api_reports, c.n AS csv_reports,
    (epoch_us(c.received) - epoch_us(a.received)) / 1e6 AS gap_seconds, abs(gap_seconds) <= 48 * 3600 AS timely
FROM per_feed a JOIN per_feed c USING (dedup_key) WHERE a.feed = 'api' AND c.feed = 'csv'""",
)

STREAM_COMPANY_SCORES = query(
    INCIDENT_CTES,
    """
SELECT company_name, risk_score, risk_level, event_count, max(published_at) AS latest_published
FROM profiles JOIN scored USING (company_name) GROUP BY ALL""",
)

STREAM_CATEGORY_WINDOWS = query(
    INCIDENT_CTES,
    """
SELECT first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end, category,
    count(*) AS event_count, count(*) FILTER (severity >= 4) AS severe_events,
    avg(severity * 20 * confidence) AS mean_impact
FROM (SELECT *, published_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM scored) GROUP BY ALL""",
)

STREAM_COMPANY_EPISODES = query(
    INCIDENT_CTES,
    """gaps AS (
    SELECT *, lag(published_at) OVER (PARTITION BY company_name ORDER BY published_at) AS previous FROM scored)""",
    """episodes AS (
    SELECT *, count(*) FILTER (published_at >= previous + INTERVAL 72 HOURS)
        OVER (PARTITION BY company_name ORDER BY published_at) AS episode
    FROM gaps)""",
    """
SELECT company_name, min(published_at) AS first_published, max(published_at) AS last_published,
    count(*) AS event_count, max(severity) AS max_severity
FROM episodes GROUP BY company_name, episode""",
)

STREAM_WATCHLIST_ALERTS = query(
    INCIDENT_CTES,
    f"""watches AS (
    SELECT list_id, {lower("company_name")} AS watched_name,
        min(CASE WHEN NOT isnan(alert_score) THEN alert_score ELSE 70 END) AS threshold
    FROM watchlists GROUP BY ALL)""",
    f"""
SELECT list_id, watched_name, threshold, count(*) AS hits, max(event_risk_score) AS max_score,
    min(incident_no) AS first_incident_no
FROM watches JOIN scored ON {lower("company_name")} = watched_name AND event_risk_score >= threshold GROUP BY ALL""",
)

STREAM_CSV_INGEST = query(
    CSV_RECORD_CTES,
    build_cleaning_ctes(
        f"(SELECT row_number() OVER (ORDER BY file_id, record_no) AS report_id, {EVENT_COLUMNS_SQL} FROM csv_records)"
    ),
    build_scoring_ctes("kept"),
    "SELECT * FROM profiles",
)

STREAM_API_PAGES = query(
    build_pagination_ctes("3"),
    """
SELECT pull_id, page, response_id, records,
    (sum(records) OVER (PARTITION BY pull_id ORDER BY page) - records)::BIGINT AS records_before
FROM walked""",
)
