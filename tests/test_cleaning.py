"""Tests for validation, canonical company names and deduplication."""

from datetime import datetime
from functools import partial

from riskloom.functions.fields import category
from riskloom.operators.dedup import (
    get_dropped_duplicates,
    deduplicate_events,
    deduplicate_by_episode,
)
from riskloom.operators.names import canonical_names
from riskloom.operators.validation import accepted, rejected, validate
from riskloom.schemas import FIELDS
from tests.building import make_dataframe, make_report
from tests.comparing import collect_sorted_rows


def make_accepted_events(spark, *reports):
    return accepted(validate(make_dataframe(spark, "raw_reports", list(reports))))


def test_normalizes_report_and_adds_dedup_key(spark):
    raw_report = make_report(
        company_name=" Alder  Works Ltd,",
        category="CYBER_SECURITY",
        source="N/A",
        description=" Down,  again!",
    )
    assert collect_sorted_rows(
        make_accepted_events(spark, raw_report), *FIELDS, "dedup_key", "completeness"
    ) == [
        (
            *(
                "E-1",
                "Alder Works Ltd",
                "cybersecurity",
                3,
                0.5,
                datetime(2025, 6, 30, 10),
                "United States",
                None,
            ),
            *("Down, again!", "alder works|cybersecurity|down again", 2),
        )
    ]


def test_rejected_rows_report_first_failure_and_keep_raw_values(spark):
    invalid_fields = [
        ("company_name", " "),
        ("category", " ? "),
        ("severity", "7"),
        ("confidence", None),
        ("published_at", "soon"),
    ]
    validated = validate(
        make_dataframe(
            spark,
            "raw_reports",
            [make_report(**dict(invalid_fields[start:])) for start in range(6)],
        )
    )
    assert collect_sorted_rows(
        rejected(validated), "report_id", "reason_code", "reason", "category"
    ) == [
        (1, "missing_company", "missing or blank company_name", " ? "),
        (2, "unknown_category", 'unrecognized category: " ? "', " ? "),
        (3, "invalid_severity", 'invalid severity: "7"', "cyber"),
        (4, "invalid_confidence", "invalid confidence: null", "cyber"),
        (5, "invalid_timestamp", 'unparseable published_at: "soon"', "cyber"),
    ]
    assert collect_sorted_rows(accepted(validated), "report_id") == [(6,)]


def test_cleaning_rule_can_be_overridden(spark):
    reports = make_dataframe(
        spark,
        "raw_reports",
        [make_report(category="Hack"), make_report(category="cyber")],
    )
    validated = validate(
        reports, {"category": partial(category, spellings={"hack": "cybersecurity"})}
    )
    assert collect_sorted_rows(
        accepted(validated), "report_id", "category", "country"
    ) == [(1, "cybersecurity", "United States")]


def test_malformed_records_have_dedicated_reason_code(spark):
    records = make_dataframe(spark, "raw_reports", [{}, {}]).selectExpr(
        "*", "report_id = 1 AS malformed"
    )
    assert collect_sorted_rows(
        rejected(validate(records)), "report_id", "reason_code"
    ) == [
        (1, "malformed_record"),
        (2, "missing_company"),
    ]


def test_canonical_names_count_duplicates_ignore_rejects_and_break_ties_by_first_seen(
    spark,
):
    names = ["birch", "Birch", "Alder", "ALDER Inc", "ALDER Inc"]
    invalid = [make_report(company_name="Birch", severity="0")] * 2
    events = make_accepted_events(
        spark, *[make_report(company_name=name) for name in names], *invalid
    )
    assert collect_sorted_rows(canonical_names(events)) == [
        ("alder", "ALDER Inc", 2, 3, 2),
        ("birch", "birch", 1, 2, 2),
    ]


def test_dedup_keeps_most_complete_record_unchanged_and_reports_drop_reasons(spark):
    events = make_accepted_events(
        spark,
        make_report(event_id=None, country=None),
        make_report(
            source=None,
            severity="5",
            company_name="ALDER WORKS LLC",
            description="servers went down!",
        ),
        make_report(country=None, published_at="1-1-2020"),
        make_report(category="fraud"),
    )
    deduplicated = deduplicate_events(events)
    assert collect_sorted_rows(
        deduplicated, "report_id", "severity", "source", "copies"
    ) == [(2, 5, None, 3), (4, 3, "Wire", 1)]
    assert collect_sorted_rows(
        get_dropped_duplicates(events, deduplicated),
        "report_id",
        "kept_report_id",
        "lost_on",
    ) == [
        (1, 2, "completeness"),
        (3, 2, "arrival"),
    ]


def test_reports_without_description_deduplicate_to_one_incident(spark):
    events = make_accepted_events(
        spark,
        make_report(description=None),
        make_report(description="none"),
        make_report(description="?!"),
    )
    assert collect_sorted_rows(deduplicate_events(events), "report_id", "copies") == [
        (1, 3)
    ]


def test_new_episode_starts_only_when_gap_exceeds_30_days(spark):
    days = ["1-1-2025", "2025-01-31 23:59:59", "2-3-2025", "2-4-2025"]
    episodes = deduplicate_by_episode(
        make_accepted_events(spark, *[make_report(published_at=day) for day in days])
    )
    assert collect_sorted_rows(episodes, "episode_no", "report_id", "copies") == [
        (1, 1, 3),
        (2, 4, 1),
    ]
