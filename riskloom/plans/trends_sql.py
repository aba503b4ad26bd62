"""DuckDB reference queries for the trend jobs."""

from riskloom.plans.inputs_sql import (
    AS_OF,
    INCIDENT_CTES,
    level,
    mean_top_scores,
    query,
    score,
)

_SCORE_HISTORY_CTE = f"""history AS (
    SELECT as_of, company_name, {mean_top_scores(score("as_of"))} AS risk_score, {level("risk_score")} AS risk_level,
        count(*) AS event_count
    FROM scored JOIN (SELECT DATE '2025-01-07' + 7 * range::INT AS as_of FROM range(26)) ON stored_at::DATE <= as_of
    GROUP BY as_of, company_name)"""

COMPANY_SCORE_BACKFILL = query(
    INCIDENT_CTES, _SCORE_HISTORY_CTE, "SELECT * FROM history"
)

RISK_LEVEL_PERIODS = query(
    INCIDENT_CTES,
    _SCORE_HISTORY_CTE,
    """
SELECT company_name, as_of AS valid_from, lead(as_of) OVER (PARTITION BY company_name ORDER BY as_of) AS valid_to,
    risk_level, previous_level, risk_score AS opening_score
FROM (SELECT *, lag(risk_level) OVER (PARTITION BY company_name ORDER BY as_of) AS previous_level FROM history)
WHERE risk_level IS DISTINCT FROM previous_level""",
)

RISK_LEVEL_TRANSITIONS = query(
    INCIDENT_CTES,
    _SCORE_HISTORY_CTE,
    """
SELECT a.risk_level AS from_level, b.risk_level AS to_level, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY a.risk_level) AS share
FROM history a JOIN history b ON a.company_name = b.company_name AND a.as_of + 7 = b.as_of GROUP BY 1, 2""",
)

RISK_LEVEL_BACKTEST = query(
    INCIDENT_CTES,
    _SCORE_HISTORY_CTE,
    """outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM scored s
        WHERE s.company_name = h.company_name AND severity >= 4 AND stored_at::DATE - as_of BETWEEN 1 AND 28) AS hit
    FROM history h WHERE as_of <= DATE '2025-06-03')""",
    """
SELECT as_of, risk_level, count(*) AS companies, count(*) FILTER (hit) AS hit_companies, avg(hit::INT) AS hit_rate,
    avg(hit::INT) / nullif(max(usual), 0) AS lift
FROM (SELECT *, avg(hit::INT) OVER (PARTITION BY as_of) AS usual FROM outcomes) GROUP BY 1, 2""",
)

COMPARE_RUNS = query(
    INCIDENT_CTES,
    f"""runs AS (
    SELECT company_name,
        {mean_top_scores(f"CASE WHEN known THEN {score(f'({AS_OF} - 7)')} END")} AS old_score,
        {mean_top_scores("CASE WHEN known THEN event_risk_score END")} AS aged_score,
        {mean_top_scores("event_risk_score")} AS new_score, count(*) FILTER (NOT known) AS new_events
    FROM (SELECT *, stored_at < TIMESTAMP '2025-06-25' AS known FROM scored) GROUP BY company_name)""",
    f"""
SELECT company_name, old_score, {level("old_score")} AS old_level, new_score, {level("new_score")} AS new_level,
    new_events, round(aged_score - old_score, 2) AS ageing_effect, round(new_score - aged_score, 2) AS news_effect
FROM runs WHERE old_score IS DISTINCT FROM new_score""",
)

SCORE_DECAY_OUTLOOK = query(
    INCIDENT_CTES,
    f"""future AS (
    SELECT company_name, on_day, {mean_top_scores(score("on_day"))} AS later_score
    FROM scored
    JOIN (SELECT DISTINCT company_name, published_at::DATE + unnest([8, 31]) AS on_day FROM scored) USING (company_name)
    GROUP BY company_name, on_day)""",
    f"""drops AS (
    SELECT company_name, min(on_day) AS drop_date, arg_min(later_score, on_day) AS drop_score
    FROM future JOIN profiles USING (company_name)
    WHERE on_day > {AS_OF} AND {level("later_score")} != risk_level GROUP BY company_name)""",
    f"""
SELECT company_name, risk_score, risk_level, drop_date, drop_score, {level("drop_score")} AS drop_level, floor_score
FROM profiles
JOIN (SELECT company_name, arg_max(later_score, on_day) AS floor_score FROM future GROUP BY ALL) USING (company_name)
LEFT JOIN drops USING (company_name)
WHERE risk_level != 'LOW'""",
)

CONFIDENCE_FLOOR_IMPACT = query(
    INCIDENT_CTES,
    f"""
SELECT company_name, count(*) AS event_count, count(*) FILTER (confidence < 0.25) AS weak_events,
    {mean_top_scores("event_risk_score")} AS risk_score, {level("risk_score")} AS risk_level,
    {mean_top_scores("CASE WHEN confidence >= 0.25 THEN event_risk_score END")} AS strict_score,
    {level("strict_score")} AS strict_level
FROM scored GROUP BY company_name HAVING weak_events > 0""",
)

SINGLE_SOURCE_RISKS = query(
    INCIDENT_CTES,
    f"""trials AS (
    SELECT company_name, left_out,
        {mean_top_scores("CASE WHEN source IS DISTINCT FROM left_out THEN event_risk_score END")} AS score_without
    FROM scored JOIN (SELECT DISTINCT company_name, source AS left_out FROM scored) USING (company_name)
    WHERE left_out IS NOT NULL GROUP BY 1, 2)""",
    f"""
SELECT company_name, risk_score, risk_level, left_out AS source, score_without,
    {level("score_without")} AS level_without
FROM profiles JOIN trials USING (company_name)
WHERE coalesce(score_without, 0) < CASE risk_level WHEN 'HIGH' THEN 70 WHEN 'MEDIUM' THEN 40 END
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY score_without NULLS FIRST, left_out) = 1""",
)

INCIDENT_SPIKES = query(
    INCIDENT_CTES,
    """
SELECT company_name, spike_date, count(*) FILTER (days_before BETWEEN 0 AND 6) AS recent_events,
    count(*) FILTER (days_before BETWEEN 7 AND 34) AS baseline_events,
    max(severity) FILTER (days_before BETWEEN 0 AND 6) AS max_severity
FROM (SELECT *, spike_date - published_at::DATE AS days_before
      FROM scored
      JOIN (SELECT DISTINCT company_name, published_at::DATE AS spike_date FROM scored) USING (company_name))
GROUP BY company_name, spike_date HAVING recent_events >= 5 AND 4 * recent_events >= 3 * baseline_events""",
)
