"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import streams_sql
from riskloom.plans.streams import stream_category_windows, stream_company_scores
from riskloom.sources.tables import read_table
from riskloom.streaming.deliveries import ApiPages, CsvIngest
from riskloom.streaming.incidents import (
    CategoryWindows,
    CompanyEpisodes,
    CompanyScores,
    WatchlistAlerts,
)
from riskloom.streaming.job import read_stream
from riskloom.streaming.replay import replay
from riskloom.streaming.reports import (
    DeduplicateReports,
    FeedCorroboration,
    ValidateReports,
)
from tests.awkward import make_edge_case_tables
from tests.building import MIDNIGHT, TODAY, incident, record, make_response, store
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return store(tmp_path_factory.mktemp("tables"), **make_edge_case_tables(seed=2))


@pytest.fixture
def deliver(spark, tmp_path):
    def write_and_process_batch(job, table: str, rows: list[dict]):
        input_dir = tmp_path / "inbox"
        store(input_dir / str(len(list(input_dir.glob("*")))), **{table: rows})
        job.start(read_stream(spark, str(input_dir), table)).awaitTermination()
        return job

    return write_and_process_batch


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (ValidateReports, "raw_reports", "STREAM_VALIDATE_REPORTS"),
        (DeduplicateReports, "raw_reports", "STREAM_DEDUP_BEST_COPY"),
        (FeedCorroboration, "raw_reports", "STREAM_FEED_CORROBORATION"),
        (CategoryWindows, "incidents", "STREAM_CATEGORY_WINDOWS"),
        (CompanyScores, "incidents", "STREAM_COMPANY_SCORES"),
        (CompanyEpisodes, "incidents", "STREAM_COMPANY_EPISODES"),
        (WatchlistAlerts, "incidents", "STREAM_WATCHLIST_ALERTS"),
        (CsvIngest, "csv_files", "STREAM_CSV_INGEST"),
        (ApiPages, "api_responses", "STREAM_API_PAGES"),
    ],
)
def test_crash_between_write_and_commit_applies_batch_exactly_once(
    spark, data_dir, tmp_path, kind, table, statement
):
    options = (
        {"as_of": TODAY} if kind in (CompanyScores, WatchlistAlerts, CsvIngest) else {}
    )
    if kind is WatchlistAlerts:
        options["watchlists"] = read_table(spark, data_dir, "watchlists")

    stream_filters = (
        ["feed = 'api'", "feed = 'csv'"] if kind is FeedCorroboration else ["true"]
    )

    class CrashingJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replay(
            spark,
            data_dir,
            table,
            CrashingJob(spark, str(tmp_path), **options),
            streams=stream_filters,
        )
    result_df = replay(
        spark,
        data_dir,
        table,
        kind(spark, str(tmp_path), **options),
        streams=stream_filters,
    )
    assert_matches_sql(result_df, getattr(streams_sql, statement), data_dir)


def test_running_query_processes_new_files(spark, tmp_path):
    job = CompanyScores(spark, str(tmp_path), TODAY)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(input_dir), "incidents"), every="100 milliseconds"
    )
    try:
        for severity, expected_score in ((3, 30.0), (5, 40.0)):
            Path(
                store(tmp_path / "staged", incidents=[incident(severity=severity)])
            ).rename(input_dir / str(severity))
            # Call twice: the first call may return based on a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "risk_score") == [
                (expected_score,)
            ]
    finally:
        query.stop()


def test_stateful_aggregation_is_correct_across_table_snapshots(
    spark, tmp_path, deliver
):
    job = CategoryWindows(spark, str(tmp_path))
    job.table.snapshot_every = 1
    for category in ("financial", "leadership", "financial"):
        deliver(job, "incidents", [incident(category=category)])
    assert (
        collect_sorted_rows(job.result(), "category", "event_count")
        == [("financial", 2)] * 7 + [("leadership", 1)] * 7
    )


def test_state_partitions_are_applied_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    input_dir = store(tmp_path, incidents=[incident()])
    stream_category_windows(
        spark, input_dir, state_partitions=3, output_dir=str(tmp_path)
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_repeated_replay_processes_only_new_rows(spark, tmp_path):
    for count in (0, 2, 5, 5):
        input_dir = store(tmp_path / str(count), incidents=[incident()] * count)
        scores_df = stream_company_scores(
            spark, input_dir, output_dir=f"{tmp_path}/kept"
        )
        assert collect_sorted_rows(scores_df, "event_count") == [(count,)] * bool(count)


def test_late_incident_merges_two_episodes(spark, tmp_path, deliver):
    def make_incidents_at(*hours: int) -> list[dict]:
        return [
            incident(published_at=MIDNIGHT + timedelta(hours=hour)) for hour in hours
        ]

    job = CompanyEpisodes(spark, str(tmp_path))
    assert collect_sorted_rows(
        deliver(job, "incidents", make_incidents_at(0, 72, 144)).result(), "event_count"
    ) == [(1,), (1,), (1,)]
    assert collect_sorted_rows(
        deliver(job, "incidents", make_incidents_at(-1, 36)).result(),
        "first_published",
        "event_count",
    ) == [
        (MIDNIGHT - timedelta(hours=1), 4),
        (MIDNIGHT + timedelta(hours=144), 1),
    ]


def test_out_of_order_pages_are_buffered_emitted_and_retracted(
    spark, tmp_path, deliver
):
    job = ApiPages(spark, str(tmp_path))
    assert (
        deliver(job, "api_responses", [make_response(2, response_id=3)])
        .records()
        .isEmpty()
    )
    deliver(job, "api_responses", [make_response(1, response_id=2, attempt=2)])
    assert collect_sorted_rows(job.records(), "page", "event_id") == [
        (1, "P1"),
        (2, "P2"),
    ]
    deliver(
        job,
        "api_responses",
        [
            make_response(
                1, has_more=False, results=[record(event_id="only")], response_id=9
            )
        ],
    )
    assert collect_sorted_rows(job.records(), "page", "event_id") == [(1, "only")]


def test_company_name_change_removes_stale_profile(spark, tmp_path, deliver):
    def make_csv_file(file_id: int, *records: dict) -> dict:
        return {
            "file_id": file_id,
            "content": "\n".join(
                map(",".join, [record(), *[row.values() for row in records]])
            ),
        }

    job = CsvIngest(spark, str(tmp_path), TODAY)
    deliver(job, "csv_files", [make_csv_file(2, record(), record(severity="none"))])
    assert collect_sorted_rows(job.result(), "company_name", "risk_score") == [
        ("Alder Works", 30.0)
    ]
    deliver(
        job,
        "csv_files",
        [make_csv_file(1, record(company_name="ALDER WORKS", severity="5"))],
    )
    assert collect_sorted_rows(
        job.result(), "company_name", "risk_score", "event_count"
    ) == [("ALDER WORKS", 50.0, 1)]
    assert collect_sorted_rows(job.store.quarantine.read(), "reason_code") == [
        ("invalid_severity",)
    ]
