"""Search company profiles and scored events. Text filters use case-insensitive exact matching."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, lower, row_number

from riskloom.functions.times import utc_timestamp_literal
from riskloom.operators.ranking import top_n_per_group, running_total
from riskloom.operators.skew import salted_join
from riskloom.policy import MAX_SCORE, RISK_LEVELS
from riskloom.schemas import PROFILE_COLUMNS
from riskloom.storage.scratch import materialize

# Largest limit that is ranked in a single task; larger results are ranked in parallel.
MAX_LEADERBOARD = 1000


def risk_sort_order() -> list:
    """Return the standard company sort order: risk score descending, then name."""
    return [desc("risk_score"), "company_name"]


def top_companies_by_risk(companies: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the top ``limit`` companies (all by default) sorted by risk, with the rank column ``place`` first."""
    if limit is not None and limit < 1:
        raise ValueError("limit must be at least 1")
    order_by = risk_sort_order()
    if limit is not None and limit <= MAX_LEADERBOARD:
        top_companies = companies.orderBy(*order_by).limit(limit)
        return top_companies.select(
            row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
        )
    ranked = running_total(companies, [], order_by, "1", "place")
    if limit is not None:
        ranked = ranked.filter(f"place <= {limit}")
    return ranked.selectExpr("int(place) AS place", *companies.columns).orderBy("place")


def search_companies(
    profiles: DataFrame,
    risk_level: str | None = None,
    country: str | None = None,
    min_score: float | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the profiles that match all given filters, highest risk first, with their rank in ``place``.

    Raises ``ValueError`` for an unknown level, a score outside 0 to 100 or a limit below 1.
    """
    if risk_level is not None and risk_level.lower() not in map(str.lower, RISK_LEVELS):
        raise ValueError(f"risk_level must be one of {', '.join(RISK_LEVELS)}")
    matches = where_equal_ignore_case(
        profiles, {"risk_level": risk_level, "country": country}
    )
    return top_companies_by_risk(
        _where_at_least(matches, "risk_score", min_score), limit
    )


def search_events(
    scored_events: DataFrame,
    company: str | None = None,
    category: str | None = None,
    min_score: float | None = None,
    country: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the events that match all given filters. Time bounds are inclusive; a date means midnight UTC.

    Raises ``ValueError`` for a score outside 0 to 100 or fewer than two filters (the time range counts as one).
    """
    if (
        sum(
            value is not None
            for value in (company, category, min_score, country, start or end)
        )
        < 2
    ):
        raise ValueError("an event search needs at least two filters")
    if start is not None:
        scored_events = scored_events.filter(
            col("published_at") >= utc_timestamp_literal(start)
        )
    if end is not None:
        scored_events = scored_events.filter(
            col("published_at") <= utc_timestamp_literal(end)
        )
    matches = where_equal_ignore_case(
        scored_events,
        {"company_name": company, "category": category, "country": country},
    )
    return _where_at_least(matches, "event_risk_score", min_score)


def find_company(profiles: DataFrame, name: str) -> DataFrame:
    """Return the profile matching ``name``, if any. Among names that differ only in case, select the highest risk."""
    return (
        where_equal_ignore_case(profiles, {"company_name": name})
        .orderBy(*risk_sort_order())
        .limit(1)
    )


def find_companies(requested_names: DataFrame, profiles: DataFrame) -> DataFrame:
    """``find_company`` for every distinct ``company_name`` in ``asked``; unknown names have ``found`` false."""
    distinct_names = (
        requested_names.selectExpr("company_name AS asked_name").dropna().distinct()
    )
    return (
        distinct_names.selectExpr("asked_name", "lower(asked_name) AS name_key")
        .join(_profile_per_name_key(profiles), "name_key", "left")
        .selectExpr("asked_name", "company_name IS NOT NULL AS found", *PROFILE_COLUMNS)
    )


def watchlist_exposure(watchlists: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize each ``list_id``: matched and HIGH-risk counts, score statistics and the highest-risk company."""
    # Wrap the join key in a struct so that entries with a null name match and their lists stay in the result.
    entries = watchlists.selectExpr(
        "list_id", "struct(lower(company_name) AS name_key) AS entry"
    ).distinct()
    entry_scores = (
        entries.groupBy("entry")
        .agg(expr("count(*) AS lists"))
        .selectExpr("*", "entry.name_key")
        .join(_profile_per_name_key(scores), "name_key", "left")
    )
    return (
        salted_join(
            entries,
            materialize(entry_scores, "watched"),
            "entry",
            size="lists",
            spread_by="list_id",
        )
        .groupBy("list_id")
        .agg(
            expr("count(name_key) AS names"),
            expr("count(company_name) AS matched"),
            expr("count_if(risk_level = 'HIGH') AS high_risk"),
            expr("avg(rint(risk_score * 100)) / 100 AS mean_score"),
            expr("max(risk_score) AS max_score"),
            expr(
                "min_by(company_name, struct(-risk_score, company_name)) FILTER (WHERE company_name IS NOT NULL)"
            ).alias("riskiest_company"),
        )
    )


def where_equal_ignore_case(
    df: DataFrame, filters: Mapping[str, str | None]
) -> DataFrame:
    """Filter rows by case-insensitive equality, skipping ``None`` filters and treating nulls as empty strings."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(expr(f"lower(coalesce({name}, ''))") == lower(lit(value)))
    return df


def _profile_per_name_key(profiles: DataFrame) -> DataFrame:
    return top_n_per_group(
        profiles.selectExpr("*", "lower(company_name) AS name_key"),
        ["name_key"],
        risk_sort_order(),
    )


def _where_at_least(
    df: DataFrame, score_col: str, min_score: float | None
) -> DataFrame:
    if min_score is None:
        return df
    if not 0 <= min_score <= MAX_SCORE:
        raise ValueError(f"min_score must be from 0 to {MAX_SCORE}")
    return df.filter(col(score_col) >= min_score)
