"""Column lists and schema definitions shared by all jobs."""

FIELD_TYPES = {
    "event_id": "string",
    "company_name": "string",
    "category": "string",
    "severity": "int",
    "confidence": "double",
    "published_at": "timestamp",
    "country": "string",
    "source": "string",
    "description": "string",
}
FIELDS = tuple(FIELD_TYPES)
RAW_FIELDS_DDL = ", ".join(f"{name} string" for name in FIELDS)
TYPED_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

SCORED_COLUMNS = (*FIELDS, "days_old", "recency_weight", "event_risk_score")
PROFILE_COLUMNS = (
    "company_name",
    "risk_score",
    "risk_level",
    "event_count",
    "top_categories",
    "country",
)

INPUT_TABLES = {
    "raw_reports": f"report_id bigint, feed string, received_at timestamp, {RAW_FIELDS_DDL}",
    "incidents": f"incident_no bigint, {TYPED_FIELDS_DDL}, stored_at timestamp",
    "incident_changes": (
        f"change_id bigint, incident_no bigint, change_type string, changed_at timestamp, {TYPED_FIELDS_DDL}"
    ),
    "api_responses": (
        "response_id bigint, pull_id bigint, page int, attempt int, requested_at timestamp, "
        "http_status int, body string"
    ),
    "csv_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    "json_snapshots": "pull_id bigint, saved_at timestamp, content string",
    "watchlists": "list_id bigint, company_name string, alert_score double",
    "company_renames": "rename_id bigint, old_name string, new_name string, decided_at timestamp",
    "name_reviews": "review_id bigint, queued_at timestamp, name_a string, name_b string, same_company int",
    "saved_searches": (
        "search_id bigint, route string, company string, category string, country string, risk_level string, "
        "min_score double, start_at timestamp, end_at timestamp, row_limit int"
    ),
    "alias_rules": "rule_id bigint, field_name string, spelling string, canonical string",
}
