"""Search and watchlist jobs. Omitted filters are not applied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import search
from riskloom.operators.profiles import company_profiles, company_scores
from riskloom.operators.saved_searches import (
    run_company_searches,
    run_event_searches,
    find_invalid_searches,
)
from riskloom.plans.inputs import AS_OF, resolve_output_dir, load_scored_incidents
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import write_report


def search_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    risk_level: str | None = None,
    country: str | None = None,
    min_score: float | None = None,
    limit: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Search company profiles by risk level, country and minimum score, ordered by descending risk score."""
    profiles = company_profiles(load_scored_incidents(spark, data_dir, as_of))
    return search.search_companies(profiles, risk_level, country, min_score, limit)


def search_events(
    spark: SparkSession,
    data_dir: str,
    *,
    company: str | None = None,
    category: str | None = None,
    min_score: float | None = None,
    country: str | None = None,
    start: date | None = None,
    end: date | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Search the scored incidents by at least two of company, category, minimum score, country and time range."""
    scored_incidents = load_scored_incidents(spark, data_dir, as_of)
    return search.search_events(
        scored_incidents, company, category, min_score, country, start, end
    )


def lookup_company(
    spark: SparkSession, data_dir: str, *, name: str, as_of: date = AS_OF
) -> DataFrame:
    """Look up one company's profile, ignoring case. The company filter is applied when scanning incidents."""
    incidents = search.where_equal_ignore_case(
        load_scored_incidents(spark, data_dir, as_of), {"company_name": name}
    )
    return search.find_company(company_profiles(incidents), name)


def lookup_companies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Look up the profile of every name on a watchlist, ignoring case, and flag unmatched names."""
    profiles = company_profiles(load_scored_incidents(spark, data_dir, as_of))
    return search.find_companies(read_table(spark, data_dir, "watchlists"), profiles)


def watchlist_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise the risk of the companies on each watchlist."""
    scores = company_scores(load_scored_incidents(spark, data_dir, as_of))
    return search.watchlist_exposure(read_table(spark, data_dir, "watchlists"), scores)


def saved_company_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all saved company searches in one batch and report the invalid ones."""
    searches = _load_validated_searches(spark, data_dir, "companies", output_dir)
    return run_company_searches(
        searches, company_profiles(load_scored_incidents(spark, data_dir, as_of))
    )


def saved_event_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all saved event searches in one batch and report the invalid ones."""
    searches = _load_validated_searches(spark, data_dir, "events", output_dir)
    results = run_event_searches(
        searches, load_scored_incidents(spark, data_dir, as_of)
    )
    return results.selectExpr(
        "search_id", "incident_no", "company_name", "published_at", "event_risk_score"
    )


def _load_validated_searches(
    spark: SparkSession, data_dir: str, route: str, output_dir: str | None
) -> DataFrame:
    searches = read_table(spark, data_dir, "saved_searches")
    path = f"{resolve_output_dir(spark, output_dir)}/refused_searches_{route}"
    write_report(
        find_invalid_searches(searches, route),
        path,
        f"saved searches for {route} were refused",
    )
    return searches
