"""Tests for audit, trend and saved search jobs, using small synthetic inputs and hand-calculated results.

By default, reports and incidents score 30, and reports are received eight hours after publication.
"""

from datetime import date, datetime

import pytest

from riskloom.plans.catalog import get_all_jobs
from riskloom.schemas import FIELDS
from tests.building import days_ago, incident, make_report, store
from tests.comparing import collect_sorted_rows

OUTAGE_DEDUP_KEY = "alder works|cybersecurity|servers went down"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job_name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            get_all_jobs()[job_name](
                spark, store(tmp_path, **tables), **(options or {})
            )
        )

    return run_job


def make_incident_with_score(score: float, company: str = "Alder", **overrides) -> dict:
    """Build an incident that has the given score before recency decay."""
    return (
        incident(company_name=company, severity=5, confidence=score / 100) | overrides
    )


def test_source_trust(run):
    claims = [("A", "3"), ("B", "3"), ("C", "5"), ("C", "3"), (None, "5")]
    reports = [
        make_report(source=source, severity=severity) for source, severity in claims
    ]
    reports += [make_report(source=source, description=None) for source in "AD"]
    trust_scores = run("source_trust", {"iterations": 2}, raw_reports=reports)
    assert trust_scores == [
        ("A", 1, pytest.approx(0.8)),
        ("B", 1, pytest.approx(0.8)),
        ("C", 1, pytest.approx(0.2)),
    ]


def test_source_overlap(run):
    report_specs = [
        ("x", "A", 2),
        ("x", "A", 0),
        ("x", "B", 1),
        ("x", None, 9),
        ("y", "A", 1),
        ("y", "B", 1),
        ("z", "B", 1),
    ]
    reports = [
        make_report(description=text, source=source, received_at=days_ago(age))
        for text, source, age in report_specs
    ]
    assert run("source_overlap", raw_reports=reports) == [("A", "B", 2, 1, 0, 2 / 3)]


def test_source_scorecard(run):
    reports = [
        make_report(),
        make_report(confidence="1"),
        make_report(category="?"),
        make_report(severity="6"),
        make_report(source="wire"),
    ]
    assert run(
        "source_scorecard",
        raw_reports=[*reports, make_report(source="N/A", company_name=" ")],
    ) == [
        ("", 1, 1, 0, 0, 1.0, "missing_company", None),
        ("Wire", 4, 2, 1, 1, 0.5, "invalid_severity", 0.75),
        ("wire", 1, 0, 1, 0, 0.0, None, 0.5),
    ]


def test_reporting_lag(run):
    days = (19, 20, 20, 27, 28, 28)
    reports = [
        make_report(published_at="20-06-2025", received_at=datetime(2025, 6, day))
        for day in days
    ]
    assert run("reporting_lag", raw_reports=[*reports, make_report(source=None)]) == [
        ("", 1, 28_800.0, 28_800.0, 0, 0),
        ("Wire", 6, 3.5 * 86_400, 8.0 * 86_400, 2, 1),
    ]


def test_company_key_collisions(run):
    names = ["Альфа", "Бета", "Alder Ltd", "ALDER", None]
    assert run(
        "company_key_collisions",
        raw_reports=[make_report(company_name=name) for name in names],
    ) == [("Бета", "", "Альфа", 1, 0.5)]


def test_risk_level_transitions(run):
    two_weeks_old = {"published_at": days_ago(14), "stored_at": days_ago(14)}
    incidents = [
        make_incident_with_score(70, **two_weeks_old),
        make_incident_with_score(100, "Birch", **two_weeks_old),
        make_incident_with_score(100, "New", country=None),
    ]
    assert run("risk_level_transitions", {"weeks": 3}, incidents=incidents) == [
        ("HIGH", "HIGH", 3, 0.75),
        ("HIGH", "MEDIUM", 1, 0.25),
    ]


def test_risk_level_backtest(run):
    two_weeks_old = {"published_at": days_ago(14), "stored_at": days_ago(14)}
    incidents = [
        make_incident_with_score(70, **two_weeks_old),
        make_incident_with_score(70, "Birch", **two_weeks_old),
        make_incident_with_score(10, "Cedar", **two_weeks_old),
    ]
    incidents += [
        make_incident_with_score(10, "Elm", **two_weeks_old),
        make_incident_with_score(10, severity=4),
        make_incident_with_score(10, "Cedar", severity=3),
    ]
    assert run(
        "risk_level_backtest", {"weeks": 2, "weeks_ahead": 1}, incidents=incidents
    ) == [
        (date(2025, 6, 17), "HIGH", 2, 0, 0.0, None),
        (date(2025, 6, 17), "LOW", 2, 0, 0.0, None),
        (date(2025, 6, 24), "HIGH", 2, 1, 0.5, 2.0),
        (date(2025, 6, 24), "LOW", 2, 0, 0.0, 0.0),
    ]


def test_single_source_risks(run):
    incidents = [
        *[
            make_incident_with_score(90, source="B"),
            make_incident_with_score(90, source="A"),
            make_incident_with_score(30, source=None),
        ],
        *[
            make_incident_with_score(100, "Unsourced", source=None),
            make_incident_with_score(40, "Unsourced"),
        ],
        *[
            make_incident_with_score(90, "Safe", source="A"),
            make_incident_with_score(70, "Safe", source="B"),
        ],
        make_incident_with_score(40, "Lone"),
    ]
    assert run("single_source_risks", incidents=incidents) == [
        ("Alder", 70.0, "HIGH", "A", 60.0, "MEDIUM"),
        ("Lone", 40.0, "MEDIUM", "Wire", None, None),
    ]


def test_compare_runs(run):
    just_before_cutoff = {
        "published_at": days_ago(8),
        "stored_at": datetime(2025, 6, 24, 23, 59, 59),
    }
    incidents = [
        make_incident_with_score(80, **just_before_cutoff),
        make_incident_with_score(20, stored_at=datetime(2025, 6, 25)),
        make_incident_with_score(40, "New"),
    ]
    incidents += [
        make_incident_with_score(50, "Even", **just_before_cutoff),
        make_incident_with_score(60, "Even"),
    ]
    assert run("compare_runs", incidents=incidents) == [
        ("Alder", 80.0, "HIGH", 42.0, "MEDIUM", 1, -16.0, -22.0),
        ("New", None, None, 40.0, "MEDIUM", 1, None, None),
    ]


def test_confidence_floor_impact(run):
    incidents = [
        make_incident_with_score(24),
        make_incident_with_score(24),
        make_incident_with_score(25),
        make_incident_with_score(55),
        make_incident_with_score(0, "Faint"),
        make_incident_with_score(25, "Firm"),
    ]
    assert run("confidence_floor_impact", incidents=incidents) == [
        ("Alder", 4, 2, 32.0, "LOW", 40.0, "MEDIUM"),
        ("Faint", 1, 1, 0.0, "LOW", None, None),
    ]


def test_incident_spikes(run):
    ages = [0] * 5 + [6] + [7, 15, 15, 25, 25, 34, 34, 34] + [35]
    incidents = [
        incident(
            company_name=company,
            published_at=days_ago(age),
            severity={6: 4, 7: 5}.get(age, 1),
            country=None,
        )
        for company, incident_ages in (("Alder", ages), ("Busier", [*ages, 20]))
        for age in incident_ages
    ]
    assert run("incident_spikes", incidents=incidents) == [
        ("Alder", date(2025, 7, 1), 6, 8, 4)
    ]


def test_watchlist_exposure(run):
    incidents = [
        make_incident_with_score(70),
        make_incident_with_score(70, "ALDER"),
        make_incident_with_score(70, "Birch"),
        make_incident_with_score(10, "Cedar"),
    ]
    entries = [
        (1, "alder"),
        (1, "Alder"),
        (1, "birch"),
        (1, "cedar"),
        (1, "cedar "),
        (1, None),
        (2, None),
    ]
    watchlists = [
        {"list_id": list_id, "company_name": name} for list_id, name in entries
    ]
    assert run("watchlist_exposure", incidents=incidents, watchlists=watchlists) == [
        (1, 4, 3, 2, 50.0, 70.0, "ALDER"),
        (2, 0, 0, 0, None, None, None),
    ]


def test_fuzzy_value_matches(run):
    values = [
        ("Finanse", "Austria"),
        ("FINANSE", "usb"),
        ("fraudxyz", "N/A"),
        (None, None),
        ("financil", "uk"),
    ]
    assert run(
        "fuzzy_value_matches",
        raw_reports=[
            make_report(category=category, country=country)
            for category, country in values
        ],
    ) == [
        ("category", "financil", 1, "financial", 1),
        ("category", "finanse", 2, "financial", 1),
        ("category", "fraudxyz", 1, None, None),
        ("country", "austria", 1, "Australia", 2),
        ("country", "usb", 1, None, None),
    ]


def test_apply_country_aliases(run):
    aliases = [
        ("U.S.A.", "First"),
        ("us a", "America"),
        ("usa", None),
        ("America", "Chained"),
        ("n/a", "Nowhere"),
    ]
    rules = [
        {"field_name": "country", "spelling": spelling, "canonical": name}
        for spelling, name in aliases
    ]
    reports = [make_report(country=country) for country in ("usa", "peru", "N/A", None)]
    assert run("apply_country_aliases", raw_reports=reports, alias_rules=rules) == [
        (1, "United States", "America", 2),
        (2, "Peru", "Peru", None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_field_defect_profile(run):
    reports = [
        make_report(severity=value, source=value)
        for value in (None, " ", "N/A", "5", "5", "6")
    ]
    profile = run(
        "field_defect_profile",
        raw_reports=[*reports, make_report(received_at=days_ago(0))],
    )
    assert len(profile) == 18
    assert [row[1:] for row in profile if row[2] in ("severity", "source")] == [
        (date(2025, 6, 1), "severity", 2, 2, 2),
        (date(2025, 6, 1), "source", 2, 1, 3),
        (date(2025, 7, 1), "severity", 0, 0, 1),
        (date(2025, 7, 1), "source", 0, 0, 1),
    ]


def test_duplicate_conflicts(run):
    conflicting_reports = [
        make_report(severity="5", country=None),
        make_report(published_at="23-06-2025"),
        make_report(severity="1"),
    ]
    consistent_reports = [
        make_report(description="x"),
        make_report(description="x", published_at="24-06-2025"),
    ]
    assert run(
        "duplicate_conflicts", raw_reports=conflicting_reports + consistent_reports
    ) == [(OUTAGE_DEDUP_KEY, 3, 2, 24.0, 10.0, 50.0, 1, 5, 7)]


def test_event_id_reuse(run):
    reports = [make_report(event_id=" 0 "), make_report(event_id="0")]
    reports += [make_report(event_id="0", description="x", received_at=days_ago(3))]
    reports += [
        make_report(event_id=event_id, description=str(n))
        for n, event_id in enumerate([None, None, "a", "A"])
    ]
    assert run("event_id_reuse", raw_reports=reports) == [
        ("0", 3, 2, 1, days_ago(3), days_ago(0.25))
    ]


def test_country_category_rollup(run):
    incidents = [
        make_incident_with_score(70),
        make_incident_with_score(70),
        make_incident_with_score(40, "Birch", country=None),
    ]
    assert run("country_category_rollup", incidents=incidents) == [
        ("category", "ALL", "financial", 3, 2, 2, 60.0, 70.0),
        ("country", "", "ALL", 1, 1, 0, 40.0, 40.0),
        ("country", "Japan", "ALL", 2, 1, 2, 70.0, 70.0),
        ("country_category", "", "financial", 1, 1, 0, 40.0, 40.0),
        ("country_category", "Japan", "financial", 2, 1, 2, 70.0, 70.0),
        ("total", "ALL", "ALL", 3, 2, 2, 60.0, 70.0),
    ]


def test_csv_delivery_audit(run):
    schema_drift_csv = (
        f"""z,{",".join(FIELDS[1:])},a,z\n"two\nlines"{"," * 10}\n\nshort\n"""
    )
    files = [
        {"content": content}
        for content in (
            schema_drift_csv,
            schema_drift_csv,
            schema_drift_csv,
            "",
            "",
            None,
        )
    ]
    assert run("csv_delivery_audit", csv_files=files) == [
        (1, ["event_id"], ["a", "z"], 2, 1, None),
        (2, ["event_id"], ["a", "z"], 2, 1, 1),
        (3, ["event_id"], ["a", "z"], 2, 1, 1),
        *[(file_id, sorted(FIELDS), [], 0, 0, None) for file_id in (4, 5, 6)],
    ]


def test_incident_story_clusters(run):
    report_specs = [
        ("A", "x"),
        ("A", "y"),
        ("B", "y"),
        ("B", "z"),
        ("TBD", "p"),
        ("TBD", "q"),
        (None, "r"),
        (None, "r"),
    ]
    reports = [
        make_report(event_id=event_id, description=text)
        for event_id, text in report_specs
    ]
    assert run(
        "incident_story_clusters",
        raw_reports=[*reports, make_report(event_id="A", company_name="Birch")],
    ) == [
        *[(report_id, 1, 4, 3) for report_id in (1, 2, 3, 4)],
        *[(5, 5, 1, 1), (6, 6, 1, 1), (7, 7, 2, 1), (8, 7, 2, 1), (9, 9, 1, 1)],
    ]


def test_saved_company_searches(run):
    incidents = [
        make_incident_with_score(70, "Birch"),
        make_incident_with_score(70),
        make_incident_with_score(69, "Cedar", country=None),
    ]
    filters = [
        {"min_score": 70},
        {"risk_level": "high", "row_limit": 1},
        {"country": ""},
        {"row_limit": 0},
    ]
    searches = [{"route": "companies"} | params for params in filters]
    assert run(
        "saved_company_searches", incidents=incidents, saved_searches=searches
    ) == [
        (1, 1, "Alder", 70.0, "HIGH"),
        (1, 2, "Birch", 70.0, "HIGH"),
        (2, 1, "Alder", 70.0, "HIGH"),
        (3, 1, "Cedar", 69.0, "MEDIUM"),
    ]


def test_saved_event_searches(run):
    incidents = [
        make_incident_with_score(50),
        make_incident_with_score(50),
        make_incident_with_score(49, country=None, published_at=days_ago(2)),
    ]
    filters = [
        {"company": "ALDER", "min_score": 50},
        {"country": "", "end_at": days_ago(2)},
        {"start_at": days_ago(9), "end_at": days_ago(0)},
    ]
    searches = [{"route": "events"} | params for params in filters]
    assert run(
        "saved_event_searches", incidents=incidents, saved_searches=searches
    ) == [
        (1, 1, "Alder", days_ago(1), 50.0),
        (1, 2, "Alder", days_ago(1), 50.0),
        (2, 3, "Alder", days_ago(2), 49.0),
    ]


def test_ingest_summary(run):
    reports = [
        make_report(),
        make_report(company_name="ALDER WORKS Ltd"),
        make_report(company_name="Birch", severity="5"),
    ]
    reports += [
        make_report(company_name="Cedar", severity="6"),
        make_report(company_name=None),
    ]
    assert run("ingest_summary", raw_reports=reports) == [("completed", 5, 2, 2, 1, 2)]


def test_search_jobs_apply_only_provided_filters(run):
    incidents = [
        make_incident_with_score(10),
        make_incident_with_score(9),
        make_incident_with_score(50, "Birch", category="leadership"),
    ]
    results = run(
        "search_events", {"category": "financial", "min_score": 10}, incidents=incidents
    )
    assert [row[0] for row in results] == [1]
    assert [row[:2] for row in run("search_companies")] == [(1, "Birch"), (2, "Alder")]
    with pytest.raises(ValueError, match="two"):
        run("search_events", {"category": "financial"})
