"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.inputs_sql import INCIDENT_CTES, EVENT_COLUMNS_SQL, query


def _round_half_even(value: str) -> str:
    return f"coalesce(round_even(round(({value}) * 100, 7), 0) / 100, 0)"


CONFORM_EVENTS = query(
    INCIDENT_CTES, f"SELECT incident_no, {EVENT_COLUMNS_SQL} FROM scored"
)

SCORE_INCIDENTS = query(
    INCIDENT_CTES,
    f"SELECT incident_no, {EVENT_COLUMNS_SQL}, days_old, recency_weight, event_risk_score FROM scored",
)

COMPANY_RISK_SCORE = query(
    INCIDENT_CTES,
    "SELECT company_name, risk_score, risk_level, event_count FROM profiles",
)

COMPANY_PROFILES = query(INCIDENT_CTES, "SELECT * FROM profiles")

SCORE_BREAKDOWN = query(
    INCIDENT_CTES,
    """taken AS (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY event_risk_score DESC, incident_no)::INT AS place
    FROM scored QUALIFY place <= 5)""",
    """
SELECT company_name, place, incident_no, category, severity, confidence, recency_weight, event_risk_score, risk_score,
    event_risk_score / nullif(sum(event_risk_score) OVER (PARTITION BY company_name), 0) AS share
FROM taken JOIN profiles USING (company_name)""",
)

SCORE_STATS = query(
    INCIDENT_CTES,
    f"""
SELECT {_round_half_even("avg(risk_score)")} AS mean, {_round_half_even("median(risk_score)")} AS median,
    {_round_half_even("stddev_pop(risk_score)")} AS std_dev, {_round_half_even("quantile_cont(risk_score, 0.9)")} AS p90,
    count(*) AS count
FROM profiles""",
)

TOP_COMPANIES = query(
    INCIDENT_CTES,
    """
SELECT row_number() OVER (ORDER BY risk_score DESC, company_name)::INT AS place,
    company_name, risk_score, risk_level, printf('%.2f', risk_score) AS label
FROM profiles QUALIFY place <= 10""",
)

RANK_COMPANIES = query(
    INCIDENT_CTES,
    """
SELECT company_name, risk_score, country, row_number() OVER (ORDER BY risk_score DESC, company_name) AS place,
    row_number() OVER (PARTITION BY country ORDER BY risk_score DESC, company_name) AS country_place
FROM profiles""",
)

COUNTRY_CATEGORY_ROLLUP = query(
    INCIDENT_CTES,
    """
SELECT grain, CASE WHEN grain LIKE 'country%' THEN coalesce(country, '') ELSE 'ALL' END AS country,
    CASE WHEN grain LIKE '%category' THEN category ELSE 'ALL' END AS category,
    count(*) AS event_count, count(DISTINCT company_name) AS company_count,
    count(*) FILTER (event_risk_score >= 70) AS high_events,
    avg(event_risk_score) AS mean_score, max(event_risk_score) AS max_score
FROM (SELECT *, unnest(['country_category', 'country', 'category', 'total']) AS grain FROM scored)
GROUP BY 1, 2, 3""",
)
