"""DuckDB reference queries for the search jobs with their default filters."""

from riskloom.plans.inputs_sql import (
    INCIDENT_CTES,
    EVENT_COLUMNS_SQL,
    lower,
    query,
    to_utc,
)

_PROFILES_BY_NAME_CTE = f"""by_name AS (
    SELECT *, {lower("company_name")} AS name_key FROM profiles
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY risk_score DESC, company_name) = 1)"""


def _optional_filter_sql(filter_col: str, value_col: str) -> str:
    return f"""({filter_col} IS NULL OR {lower(filter_col)} = {lower(f"coalesce({value_col}, '')")})"""


SEARCH_COMPANIES = query(
    INCIDENT_CTES,
    """
SELECT row_number() OVER (ORDER BY risk_score DESC, company_name)::INT AS place, * FROM profiles
WHERE risk_level = 'HIGH' AND lower(country) = 'united states' AND risk_score >= 72 QUALIFY place <= 20""",
)

SEARCH_EVENTS = query(
    INCIDENT_CTES,
    f"""
SELECT incident_no, {EVENT_COLUMNS_SQL}, days_old, recency_weight, event_risk_score FROM scored
WHERE lower(company_name) = 'ombrivane tessark freight' AND lower(category) = 'supply_chain'
    AND event_risk_score >= 36 AND lower(country) = 'united states'
    AND published_at BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2025-06-28'""",
)

LOOKUP_COMPANY = query(
    INCIDENT_CTES,
    _PROFILES_BY_NAME_CTE,
    "SELECT * EXCLUDE (name_key) FROM by_name WHERE name_key = 'ombrivane tessark freight'",
)

LOOKUP_COMPANIES = query(
    INCIDENT_CTES,
    _PROFILES_BY_NAME_CTE,
    f"""
SELECT asked_name, name_key IS NOT NULL AS found, by_name.* EXCLUDE (name_key)
FROM (SELECT DISTINCT company_name AS asked_name FROM watchlists WHERE company_name IS NOT NULL)
LEFT JOIN by_name ON name_key = {lower("asked_name")}""",
)

WATCHLIST_EXPOSURE = query(
    INCIDENT_CTES,
    _PROFILES_BY_NAME_CTE,
    f"""
SELECT list_id, count(watched) AS names, count(name_key) AS matched, count(*) FILTER (risk_level = 'HIGH') AS high_risk,
    avg(risk_score) AS mean_score, max(risk_score) AS max_score,
    first(company_name ORDER BY risk_score DESC NULLS LAST, company_name) AS riskiest_company
FROM (SELECT DISTINCT list_id, {lower("company_name")} AS watched FROM watchlists)
LEFT JOIN by_name ON name_key = watched
GROUP BY list_id""",
)

SAVED_COMPANY_SEARCHES = query(
    INCIDENT_CTES,
    f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY risk_score DESC, company_name) AS place,
    company_name, risk_score, p.risk_level
FROM saved_searches s JOIN profiles p
    ON {_optional_filter_sql("s.risk_level", "p.risk_level")} AND {_optional_filter_sql("s.country", "p.country")}
    AND risk_score >= coalesce(min_score, 0)
WHERE route = 'companies' AND coalesce(min_score, 0) BETWEEN 0 AND 100
QUALIFY row_limit IS NULL OR place <= row_limit""",
)

SAVED_EVENT_SEARCHES = query(
    INCIDENT_CTES,
    f"""
SELECT search_id, incident_no, company_name, published_at, event_risk_score
FROM saved_searches s JOIN scored e
    ON {_optional_filter_sql("s.company", "e.company_name")} AND {_optional_filter_sql("s.category", "e.category")}
    AND {_optional_filter_sql("s.country", "e.country")} AND event_risk_score >= coalesce(min_score, 0)
    AND published_at BETWEEN coalesce({to_utc("start_at")}, published_at) AND coalesce({to_utc("end_at")}, published_at)
WHERE route = 'events' AND coalesce(min_score, 0) BETWEEN 0 AND 100
    AND list_count([s.company, s.category, s.country, min_score::VARCHAR, coalesce(start_at, end_at)::VARCHAR]) >= 2""",
)
