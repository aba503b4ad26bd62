"""DuckDB reference queries for the incremental update jobs. Each recomputes its result from scratch."""

from riskloom.plans.inputs_sql import (
    AS_OF,
    INCIDENT_CTES,
    EVENT_COLUMNS_SQL,
    REPORT_CTES,
    category_key,
    level,
    mean_top_scores,
    query,
    score,
    to_utc,
    weight,
)

# Check for NaN as a string, because DuckDB evaluates numeric predicates from Parquet statistics, which exclude NaN.
_MERGE_CTES = f"""
winners AS (
    SELECT * FROM incident_changes
    WHERE change_type = 'delete' OR change_type = 'upsert' AND company_name IS NOT NULL AND category IS NOT NULL
        AND published_at IS NOT NULL AND severity BETWEEN 1 AND 5
        AND confidence BETWEEN 0 AND 1 AND confidence::VARCHAR != 'nan'
    QUALIFY row_number() OVER (PARTITION BY incident_no ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * REPLACE ({to_utc("published_at")} AS published_at) FROM (
        SELECT incident_no, {EVENT_COLUMNS_SQL}, NULL AS change_id FROM incidents ANTI JOIN winners USING (incident_no)
        UNION ALL SELECT incident_no, {EVENT_COLUMNS_SQL}, change_id FROM winners WHERE change_type = 'upsert')
)"""

INCREMENTAL_INGEST = query(
    REPORT_CTES,
    f"""
SELECT dedup_key, report_id, {EVENT_COLUMNS_SQL}, copies,
    date_trunc('month', first_received)::DATE AS first_batch, date_trunc('month', received_at)::DATE AS kept_batch
FROM kept JOIN (SELECT dedup_key, min(received_at) AS first_received FROM accepted GROUP BY ALL) USING (dedup_key)""",
)

REPLAY_QUARANTINE = query(
    REPORT_CTES,
    """rules AS (
    SELECT * FROM alias_rules
    WHERE field_name = 'category' AND canonical IN (SELECT standard FROM spellings WHERE field_name = 'category'))""",
    f"""
SELECT report_id, rule_id, canonical AS category,
    CASE WHEN rule_id IS NULL THEN 'unknown_category' WHEN severity IS NULL THEN 'invalid_severity'
        WHEN confidence IS NULL THEN 'invalid_confidence' WHEN published_at IS NULL THEN 'invalid_timestamp'
        ELSE 'released' END AS outcome
FROM judged LEFT JOIN rules ON {category_key("spelling")} = {category_key("raw.category")}
WHERE reason_code = 'unknown_category'
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY rule_id DESC) = 1""",
)

APPLY_INCIDENT_CHANGES = query(_MERGE_CTES, "SELECT * FROM merged")

RESCORE_CHANGED_COMPANIES = query(
    INCIDENT_CTES,
    _MERGE_CTES,
    f"""rescored AS (
    SELECT company_name, {mean_top_scores(score())} AS new_score, count(*) AS events FROM merged GROUP BY 1)""",
    f"""
SELECT company_name,
    CASE WHEN event_count IS NULL THEN 'added' WHEN events IS NULL THEN 'removed' ELSE 'updated' END AS outcome,
    risk_score AS old_score, risk_level AS old_level, coalesce(event_count, 0) AS old_events,
    new_score, {level("new_score")} AS new_level, coalesce(events, 0) AS new_events
FROM profiles FULL JOIN rescored USING (company_name)
WHERE risk_score IS DISTINCT FROM new_score OR event_count IS DISTINCT FROM events""",
)

ADVANCE_AS_OF_DATE = query(
    INCIDENT_CTES,
    f"""
SELECT company_name, count(*) FILTER ({weight()} != {weight(f"({AS_OF} + 1)")}) AS aged_events,
    {mean_top_scores("event_risk_score")} AS old_score, {level("old_score")} AS old_level,
    {mean_top_scores(score(f"({AS_OF} + 1)"))} AS new_score, {level("new_score")} AS new_level
FROM scored GROUP BY company_name HAVING aged_events > 0""",
)

LATE_PARTITION_REFRESH = query(
    INCIDENT_CTES,
    """
SELECT date_trunc('month', published_at)::DATE AS published_month,
    count(*) FILTER (stored_at < TIMESTAMP '2025-06-24') AS rows_before,
    count(*) FILTER (stored_at >= TIMESTAMP '2025-06-24') AS rows_added,
    count(*) AS rows_after, count(DISTINCT company_name) AS company_count
FROM scored GROUP BY ALL""",
)
