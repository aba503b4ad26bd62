"""Incrementally maintained tables match a full rebuild, even when steps are repeated or interrupted."""

from datetime import date, datetime, timedelta

import pytest

from riskloom.maintenance.archive import add_to_archive, read_archive
from riskloom.maintenance.changes import IncidentTable
from riskloom.maintenance.history import LevelPeriods, write_history
from riskloom.maintenance.incident_store import IncidentStore
from riskloom.maintenance.landing import PageLanding
from riskloom.maintenance.quarantine import ReportTables
from riskloom.maintenance.score_table import ScoreTable
from riskloom.operators.profiles import company_scores
from riskloom.operators.scoring import score_events
from riskloom.plans.updating import (
    advance_as_of_date,
    apply_incident_changes,
    incremental_ingest,
    rescore_changed_companies,
)
from riskloom.plans.updating_sql import INCREMENTAL_INGEST
from riskloom.sources.tables import read_table
from tests.building import (
    TODAY,
    days_ago,
    make_dataframe,
    incident,
    make_report,
    make_response,
    store,
)
from tests.comparing import assert_matches_sql, get_file_mtimes, collect_sorted_rows


def stop(*_arguments, **_options):
    raise InterruptedError


def test_interrupted_monthly_batch_resumes_without_duplicates(spark, tmp_path):
    march_reports = [
        make_report(received_at=datetime(2025, 3, 31, 23), country=None),
        make_report(received_at=datetime(2025, 3, 1), severity=""),
    ]
    complete_report = make_report(
        received_at=datetime(2025, 4, 1), company_name="ALDER WORKS"
    )
    april_reports = [complete_report, complete_report | {"category": "fraud"}]
    IncidentStore(spark, str(tmp_path)).apply_by_month(
        make_dataframe(spark, "raw_reports", march_reports)
    )
    reports = make_dataframe(spark, "raw_reports", march_reports + april_reports)
    failing_store = IncidentStore(spark, str(tmp_path))
    failing_store.spellings.merge = stop
    with pytest.raises(InterruptedError):
        failing_store.apply_by_month(reports)

    incident_store = IncidentStore(spark, str(tmp_path))
    assert incident_store.applied_months() == {202503: 2}
    for _ in range(2):
        incident_store.apply_by_month(reports)
    assert collect_sorted_rows(
        incident_store.read(),
        "report_id",
        "company_name",
        "copies",
        "first_batch",
        "kept_batch",
    ) == [
        (3, "ALDER WORKS", 2, 202503, 202504),
        (4, "ALDER WORKS", 1, 202504, 202504),
    ]
    assert collect_sorted_rows(incident_store.quarantine.read(), "report_id") == [(2,)]


def test_incremental_ingest_processes_months_with_new_rows_and_skips_earlier_months(
    spark, tmp_path, capsys
):
    march_report = make_report(received_at=datetime(2025, 3, 9), country=None)
    april_report = make_report(received_at=datetime(2025, 4, 1))
    initial_reports = [march_report, april_report | {"description": "x"}]
    output_dir = f"{tmp_path}/kept"
    incremental_ingest(
        spark,
        store(tmp_path / "first", raw_reports=initial_reports),
        output_dir=output_dir,
    )
    updated_dir = store(
        tmp_path / "second", raw_reports=[*initial_reports, april_report]
    )
    IncidentStore(spark, output_dir).unseen(
        read_table(spark, updated_dir, "raw_reports")
    ).explain("formatted")
    assert "GreaterThanOrEqual(received_at,2025-0" in capsys.readouterr().out

    for input_dir in (
        updated_dir,
        store(
            tmp_path / "third",
            raw_reports=[
                *initial_reports,
                april_report,
                march_report | {"description": "x"},
            ],
        ),
    ):
        assert_matches_sql(
            incremental_ingest(spark, input_dir, output_dir=output_dir),
            INCREMENTAL_INGEST,
            input_dir,
        )
    assert IncidentStore(spark, output_dir).applied_months() == {202503: 2, 202504: 2}


def test_reassigning_incident_twice_leaves_no_stale_score_after_interruption(
    spark, tmp_path, monkeypatch
):
    def write_daily_input(day: int, company: str) -> str:
        change = incident(
            change_id=day,
            incident_no=1,
            change_type="upsert",
            changed_at=days_ago(-day),
        )
        changes = [change | {"company_name": company, "severity": day}]
        return store(
            tmp_path / str(day),
            incidents=[incident(), incident()],
            incident_changes=changes,
        )

    merged_dir = f"{tmp_path}/merged"
    scored_dir = f"{tmp_path}/scored"
    apply_incident_changes(spark, write_daily_input(1, "Birch"), output_dir=merged_dir)
    current_incidents = apply_incident_changes(
        spark, write_daily_input(2, "Cedar"), output_dir=merged_dir
    )
    assert collect_sorted_rows(current_incidents, "company_name", "severity") == [
        ("Alder Works", 3),
        ("Cedar", 2),
    ]

    rescore_changed_companies(
        spark, write_daily_input(1, "Birch"), output_dir=scored_dir
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ScoreTable, "rescore", stop)
        rescore_changed_companies(
            spark, write_daily_input(2, "Cedar"), output_dir=scored_dir
        )
    score_changes = rescore_changed_companies(
        spark, write_daily_input(2, "Cedar"), output_dir=scored_dir
    )
    assert collect_sorted_rows(score_changes, "company_name", "outcome") == [
        ("Birch", "removed"),
        ("Cedar", "added"),
    ]
    stored_scores = ScoreTable(spark, scored_dir).rows.read().drop("as_of")
    assert collect_sorted_rows(stored_scores) == collect_sorted_rows(
        company_scores(score_events(current_incidents, TODAY))
    )


def test_advance_as_of_date_handles_future_dated_rescore_and_new_incidents(
    spark, tmp_path
):
    rows = [
        incident(published_at=days_ago(7)),
        incident(company_name="Birch", published_at=days_ago(5)),
    ]
    incidents = make_dataframe(spark, "incidents", rows)
    score_table = ScoreTable(spark, str(tmp_path))
    score_table.load(incidents, TODAY)
    score_table.rescore(
        spark.sql("SELECT 'Birch' AS company_name"),
        incidents,
        TODAY + timedelta(days=5),
    )
    updated_dir = store(tmp_path, incidents=[*rows, incident(company_name="New")])
    advance_as_of_date(spark, updated_dir, output_dir=str(tmp_path))
    stored_scores = dict(
        collect_sorted_rows(score_table.rows.read(), "company_name", "risk_score")
    )
    assert stored_scores == {"Alder Works": 24, "Birch": 30, "New": 30}


def test_late_arriving_change_does_not_overwrite_newer_rows_or_undo_deletes(
    spark, tmp_path
):
    def make_change(
        change_id: int,
        incident_no: int,
        change_type: str,
        age_days: int,
        severity: int = 1,
    ) -> dict:
        keys = {"change_id": change_id, "incident_no": incident_no}
        return incident(
            **keys,
            change_type=change_type,
            changed_at=days_ago(age_days),
            severity=severity,
        )

    table = IncidentTable(spark, str(tmp_path))
    table.load(make_dataframe(spark, "incidents", [incident()] * 3))
    first_batch = [
        make_change(1, 1, "upsert", 1, severity=5),
        make_change(2, 2, "delete", 1),
        *[make_change(3, 3, "upsert", 0, severity=9)] * 2,
    ]
    table.apply(make_dataframe(spark, "incident_changes", first_batch))
    table.apply(
        make_dataframe(
            spark,
            "incident_changes",
            [
                make_change(4 + incident_no, incident_no, "upsert", 2)
                for incident_no in (1, 2, 4)
            ],
        )
    )
    assert collect_sorted_rows(
        table.read(), "incident_no", "severity", "change_id"
    ) == [(1, 5, 1), (3, 3, None), (4, 1, 8)]
    assert collect_sorted_rows(table.quarantine.read(), "change_id", "reason_code") == [
        (3, "invalid_severity")
    ]


def test_incremental_rescore_matches_full_recompute(spark, sample_dir, tmp_path):
    rescore_changed_companies(spark, sample_dir, output_dir=str(tmp_path))
    expected_scores = company_scores(
        score_events(IncidentTable(spark, str(tmp_path)).read(), TODAY)
    )
    assert collect_sorted_rows(
        ScoreTable(spark, str(tmp_path)).rows.read().drop("as_of")
    ) == collect_sorted_rows(expected_scores)


def test_advance_as_of_date_matches_full_recompute_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    assert not advance_as_of_date(
        spark, sample_dir, days=12, output_dir=str(tmp_path)
    ).isEmpty()
    incidents = read_table(spark, sample_dir, "incidents")
    new_as_of = TODAY + timedelta(days=12)
    score_table = ScoreTable(spark, str(tmp_path))
    assert score_table.advance(incidents, new_as_of).isEmpty()
    assert collect_sorted_rows(
        score_table.rows.read().drop("as_of")
    ) == collect_sorted_rows(company_scores(score_events(incidents, new_as_of)))
    with pytest.raises(ValueError, match="already"):
        score_table.advance(incidents, TODAY)


def test_archive_does_not_rewrite_unaffected_month_partitions(spark, tmp_path):
    rows = [incident(published_at=datetime(2025, month, 30, 23)) for month in (5, 6, 6)]
    add_to_archive(make_dataframe(spark, "incidents", rows[:2]), f"{tmp_path}/archive")
    may_mtimes = get_file_mtimes(f"{tmp_path}/archive/published_month=2025-05-01")
    for _ in range(2):
        add_to_archive(make_dataframe(spark, "incidents", rows), f"{tmp_path}/archive")
    assert collect_sorted_rows(
        read_archive(spark, f"{tmp_path}/archive"), "incident_no"
    ) == [(1,), (2,), (3,)]
    assert (
        get_file_mtimes(f"{tmp_path}/archive/published_month=2025-05-01") == may_mtimes
    )


def test_write_history_overwrites_only_matching_dates(spark, tmp_path):
    previous_date = date(2025, 6, 24)
    schema = "as_of date, risk_score double"
    write_history(
        spark.createDataFrame(
            [(previous_date, 1.0), (TODAY, 2.0), (TODAY, 3.0)], schema
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        write_history(spark.createDataFrame([(TODAY, 4.0)], schema), str(tmp_path))
    ) == [(previous_date, 1.0), (TODAY, 4.0)]


def test_merge_run_opens_periods_only_for_changed_levels_and_is_idempotent(
    spark, tmp_path
):
    previous_date = date(2025, 6, 24)
    schema = "company_name string, risk_score double, risk_level string"
    periods = LevelPeriods(spark, str(tmp_path))
    initial_scores = spark.createDataFrame(
        [("a", 10.0, "LOW"), ("b", 10.0, "LOW")], schema
    )
    periods.load(
        initial_scores.selectExpr("*", f"DATE '{previous_date}' AS as_of"),
        through=previous_date,
    )
    for _ in range(2):
        periods.merge_run(
            spark.createDataFrame(
                [("a", 20.0, "LOW"), ("b", 80.0, "HIGH"), ("c", 5.0, "LOW")], schema
            ),
            TODAY,
        )
    assert collect_sorted_rows(periods.read()) == [
        ("a", previous_date, None, "LOW", None, 10.0),
        ("b", previous_date, TODAY, "LOW", None, 10.0),
        ("b", TODAY, None, "HIGH", "LOW", 80.0),
        ("c", TODAY, None, "LOW", None, 5.0),
    ]


def test_replays_leave_each_report_in_exactly_one_table(spark, tmp_path):
    reports = [
        make_report(),
        make_report(category="Leak"),
        make_report(category="LEAK", confidence="2"),
        make_report(category="other"),
    ]
    rules = make_dataframe(
        spark,
        "alias_rules",
        [{"field_name": "category", "spelling": "leak", "canonical": "financial"}],
    )
    failing_tables = ReportTables(spark, str(tmp_path))
    failing_tables.load(make_dataframe(spark, "raw_reports", reports))
    failing_tables.quarantine.upsert = stop
    with pytest.raises(InterruptedError):
        failing_tables.replay(rules)

    tables = ReportTables(spark, str(tmp_path))
    for _ in range(2):
        tables.replay(rules)
        assert collect_sorted_rows(tables.accepted.read(), "report_id", "category") == [
            (1, "cybersecurity"),
            (2, "financial"),
        ]
        assert collect_sorted_rows(
            tables.quarantine.read(), "report_id", "category", "reason_code"
        ) == [
            (3, "LEAK", "invalid_confidence"),
            (4, "other", "unknown_category"),
        ]


def test_pages_land_exactly_once_when_log_grows_before_restart(spark, tmp_path):
    responses = [
        make_response(1),
        make_response(2),
        make_response(3, attempt=5),
        make_response(4, has_more=False),
        make_response(5),
    ]
    failing_landing = PageLanding(spark, str(tmp_path))
    failing_landing.positions.upsert = stop
    with pytest.raises(InterruptedError):
        failing_landing.land(make_dataframe(spark, "api_responses", responses[:1]))

    landing = PageLanding(spark, str(tmp_path))
    for max_attempts in (3, None, None):
        landing.land(make_dataframe(spark, "api_responses", responses), max_attempts)
    assert collect_sorted_rows(landing.pages.read(), "page", "run_no") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]
    assert collect_sorted_rows(landing.records(), "event_id") == [
        ("P1",),
        ("P2",),
        ("P3",),
        ("P4",),
    ]
    assert collect_sorted_rows(landing.positions.read()) == [(1, 5, True)]
