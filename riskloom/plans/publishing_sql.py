"""DuckDB reference queries for the end-to-end ingestion and publishing jobs."""

from riskloom.plans.collecting_sql import (
    CSV_RECORD_CTES,
    FEED_CTES,
    SNAPSHOT_RECORD_CTES,
)
from riskloom.plans.inputs_sql import (
    INCIDENT_CTES,
    EVENT_COLUMNS_SQL,
    REPORT_CTES,
    build_cleaning_ctes,
    query,
    build_scoring_ctes,
)

_SCORE_COLUMNS_SQL = "days_old, recency_weight, event_risk_score"
_FORMATS = "unnest(['json', 'csv', 'parquet']) AS file_format"
_FEED_CLEANING_CTES = build_cleaning_ctes(
    f"(SELECT row_number() OVER (ORDER BY feed, delivery_id, page, record_no) AS report_id, {EVENT_COLUMNS_SQL} FROM feeds)"
)

_SUMMARY = """
SELECT 'completed' AS status, (SELECT count(*) FROM judged) AS received_records,
    (SELECT count(*) FROM kept) AS valid_records, (SELECT count(reason_code) FROM judged) AS rejected_records,
    (SELECT count(*) FROM copies WHERE report_id != kept_report_id) AS duplicate_records,
    (SELECT count(*) FROM names) AS companies_processed"""

INGEST_RUN = query(FEED_CTES, _FEED_CLEANING_CTES, _SUMMARY)

INGEST_SUMMARY = query(REPORT_CTES, _SUMMARY)

INGEST_RUN_OFFLINE = query(
    SNAPSHOT_RECORD_CTES,
    CSV_RECORD_CTES,
    f"""feeds AS (
    SELECT 1 AS feed, pull_id AS delivery_id, 0 AS page, record_no, {EVENT_COLUMNS_SQL} FROM snapshot_records
    UNION ALL SELECT 2, file_id, 0, record_no, {EVENT_COLUMNS_SQL} FROM csv_records)""",
    _FEED_CLEANING_CTES,
    build_scoring_ctes("kept"),
    f"SELECT {EVENT_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL} FROM scored",
)

INGEST_LANDED_REPORTS = query(
    REPORT_CTES, build_scoring_ctes("kept"), "SELECT * FROM profiles"
)

INGEST_RUN_RESTART = query(
    FEED_CTES,
    _FEED_CLEANING_CTES,
    build_scoring_ctes("kept"),
    "SELECT *, event_count AS published_events FROM profiles",
)

PUBLISH_RUN = query(INCIDENT_CTES, "SELECT * FROM profiles")

PUBLISH_SCORED_EVENTS = query(
    INCIDENT_CTES,
    f"SELECT {_FORMATS}, incident_no, {EVENT_COLUMNS_SQL}, {_SCORE_COLUMNS_SQL} FROM scored",
)

PUBLISH_COMPANY_SCORES = query(
    INCIDENT_CTES,
    f"SELECT {_FORMATS}, * REPLACE (array_to_string(top_categories, '; ') AS top_categories) FROM profiles",
)
