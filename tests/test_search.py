"""Tests for company and event search."""

import math
from datetime import datetime, timedelta, timezone

import pytest

from riskloom.operators.profiles import company_profiles
from riskloom.operators.saved_searches import find_invalid_searches
from riskloom.operators.scoring import score_events
from riskloom.operators.search import (
    MAX_LEADERBOARD,
    find_company,
    search_companies,
    search_events,
)
from tests.building import TODAY, days_ago, make_dataframe, incident
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    incidents = [
        incident(
            company_name="Alder", severity=5, confidence=0.9, country="United States"
        ),
        incident(
            company_name="ALDER", severity=5, confidence=0.7, published_at=days_ago(2)
        ),
        incident(
            company_name="Birch",
            severity=5,
            confidence=0.7,
            country=None,
            published_at=days_ago(3),
        ),
        incident(company_name="O'Cedar"),
    ]
    return score_events(make_dataframe(spark, "incidents", incidents), TODAY)


@pytest.mark.parametrize(
    ("filters", "names"),
    [
        ({}, ["Alder", "ALDER", "Birch", "O'Cedar"]),
        ({"limit": MAX_LEADERBOARD + 1, "min_score": 70}, ["Alder", "ALDER", "Birch"]),
        ({"risk_level": "hIGH", "limit": 2}, ["Alder", "ALDER"]),
        ({"country": "UNITED STATES", "limit": 9}, ["Alder"]),
        ({"country": "", "limit": 9}, ["Birch"]),
        ({"country": "usa", "limit": 9}, []),
    ],
)
def test_company_search_filters_and_ranks_results(events, filters, names):
    results = search_companies(company_profiles(events), **filters).collect()
    assert [(row.place, row.company_name) for row in results] == list(
        enumerate(names, 1)
    )


@pytest.mark.parametrize(
    "filters",
    [
        {"risk_level": "severe"},
        {"min_score": 101},
        {"min_score": math.nan},
        {"limit": 0},
    ],
)
def test_company_search_rejects_invalid_filters(events, filters):
    with pytest.raises(ValueError):
        search_companies(company_profiles(events), **filters)


@pytest.mark.parametrize(
    ("filters", "numbers"),
    [
        ({"company": "alder", "min_score": 0}, [1, 2]),
        ({"company": "o'cedar", "category": "FINANCIAL"}, [4]),
        ({"min_score": 70, "start": days_ago(3), "end": days_ago(2).date()}, [2, 3]),
        (
            {
                "min_score": 70,
                "end": datetime(2025, 6, 29, 1, tzinfo=timezone(timedelta(hours=2))),
            },
            [3],
        ),
    ],
)
def test_event_search_applies_all_filters(events, filters, numbers):
    assert [
        incident_no
        for (incident_no,) in collect_sorted_rows(
            search_events(events, **filters), "incident_no"
        )
    ] == numbers


@pytest.mark.parametrize(
    "filters",
    [
        {"company": "alder"},
        {"start": TODAY, "end": TODAY},
        {"country": "", "min_score": -1},
    ],
)
def test_event_search_rejects_invalid_filters(events, filters):
    with pytest.raises(ValueError):
        search_events(events, **filters)


def test_find_company_uses_case_insensitive_exact_match(events):
    profiles = company_profiles(events)
    assert collect_sorted_rows(
        find_company(profiles, "aLdEr"), "company_name", "risk_score"
    ) == [("Alder", 90.0)]
    assert find_company(profiles, "Alder ").isEmpty()


def test_invalid_saved_searches_include_rejection_reason(spark):
    searches = [
        {"route": "companies", "risk_level": ""},
        {"route": "companies", "row_limit": 0},
        {"route": "companies"},
        {
            "route": "events",
            "start_at": days_ago(9),
            "end_at": days_ago(1),
            "risk_level": "LOW",
        },
        {"route": "events", "company": "", "min_score": math.nan},
        {"route": "events", "company": "", "min_score": 0.0, "row_limit": 0},
    ]
    saved_searches = make_dataframe(spark, "saved_searches", searches)
    assert collect_sorted_rows(find_invalid_searches(saved_searches, "companies")) == [
        (1, "unknown risk_level"),
        (2, "row_limit must be at least 1"),
    ]
    assert collect_sorted_rows(find_invalid_searches(saved_searches, "events")) == [
        (4, "fewer than two filters"),
        (5, "min_score must be from 0 to 100"),
    ]
