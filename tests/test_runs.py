"""Tests for end-to-end runs, the latest-run pointer and the CLI."""

import json
from pathlib import Path

import pytest

from riskloom import ingest as stages
from riskloom.cli import main
from riskloom.operators.scoring import score_events
from riskloom.storage.runs import NoPublishedRunError, Run
from tests.building import TODAY, make_dataframe, incident, record, make_report
from tests.comparing import get_file_mtimes, collect_sorted_rows


def test_failed_run_is_not_published_and_restart_reuses_scored_events(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_report(),
        make_report(company_name="ALDER WORKS"),
        make_report(severity="9"),
        make_report(company_name="Birch"),
    ]
    reports = make_dataframe(spark, "raw_reports", rows)
    run = Run.new(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stages, "leaderboard", lambda companies: 1 / 0)
        stages.ingest(reports, run, TODAY)
    with pytest.raises(NoPublishedRunError):
        Run.latest(spark, str(tmp_path))

    event_mtimes = get_file_mtimes(run.path("events_scored_parquet"))
    stages.ingest(reports, run, TODAY)
    assert Run.latest(spark, str(tmp_path)) == run
    assert get_file_mtimes(run.path("events_scored_parquet")) == event_mtimes
    assert collect_sorted_rows(run.table("summary")) == [("completed", 4, 2, 1, 1, 2)]
    assert collect_sorted_rows(run.table("rejects"), "report_id", "severity") == [
        (3, "9")
    ]
    assert collect_sorted_rows(
        run.table("duplicates"),
        "report_id",
        "kept_report_id",
        "company_name",
        "dedup_key",
    ) == [(2, 1, "Alder Works", "alder works|cybersecurity|servers went down")]
    assert run.as_of() == TODAY
    assert collect_sorted_rows(run.table("top_companies"), "company_name", "label") == [
        ("Alder Works", "30.00"),
        ("Birch", "30.00"),
    ]
    assert run.has(
        "events_scored_csv",
        "events_scored_json",
        "company_scores_csv",
        "company_scores_json",
        "score_stats",
    )

    published_mtimes = get_file_mtimes(run.folder)
    stages.ingest(reports, run, TODAY)
    assert get_file_mtimes(run.folder) == published_mtimes

    newer_run = Run.new(spark, str(tmp_path))
    newer_run.make_latest()
    stages.ingest(reports, run, TODAY)
    assert Run.latest(spark, str(tmp_path)) == newer_run


def test_latest_pointer_references_last_successful_run(spark, tmp_path):
    def publish_run(company_name_expr: str) -> Run:
        events = make_dataframe(spark, "incidents", [incident()]).selectExpr(
            "* EXCEPT (company_name)", f"{company_name_expr} company_name"
        )
        return stages.publish_scores(
            score_events(events, TODAY), Run.new(spark, str(tmp_path))
        )

    first_run = publish_run("'First'")
    first_run_mtimes = get_file_mtimes(first_run.folder)
    second_run = publish_run("'Second'")
    with pytest.raises(Exception, match="disk full"):
        publish_run("string(raise_error('disk full'))")

    assert first_run.run_id < second_run.run_id
    assert json.loads((tmp_path / "latest_run.json").read_text()) == {
        "run_id": second_run.run_id,
        "run_dir": Path(second_run.folder).name,
    }
    assert get_file_mtimes(first_run.folder) == first_run_mtimes
    Run.latest(spark, str(tmp_path)).create_views()
    joined = spark.sql(
        "SELECT company_name FROM company_scores JOIN events_scored USING (company_name)"
    )
    assert collect_sorted_rows(joined) == [("Second",)]


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> tuple[int, list[dict]]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_cli_ingests_files_and_queries_results(command, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps([record(severity=5, confidence=0.9), "withdrawn"])
    )
    csv_rows = [
        record().keys(),
        record().values(),
        record(company_name="Birch").values(),
    ]
    (tmp_path / "feed.csv").write_text("\n".join(",".join(row) for row in csv_rows))
    output_dir = tmp_path / "out"
    assert command("stats", output_dir) == (2, [])

    source_args = [
        "--snapshots",
        tmp_path / "feed.json",
        "--csv",
        tmp_path / "feed.csv",
    ]
    exit_code, [summary] = command("ingest", output_dir, *source_args, "--as-of", TODAY)
    assert (exit_code, *summary.values()) == (0, "completed", 4, 2, 1, 1, 2)
    assert command("stats", output_dir) == (
        0,
        [{"mean": 60.0, "median": 60.0, "std_dev": 30.0, "p90": 84.0, "count": 2}],
    )
    assert command("top", output_dir, "--size", 1)[1][0]["label"] == "90.00"
    assert command("company", output_dir, "BIRCH")[1][0]["risk_level"] == "LOW"
    assert command("company", output_dir, "Cedar") == (2, [])
    assert [
        row["company_name"]
        for row in command("companies", output_dir, "--risk-level", "high")[1]
    ] == ["Alder Works"]
    assert command("events", output_dir, "--company", "birch") == (2, [])
    _, [event] = command(
        "events", output_dir, "--company", "birch", "--start", "2025-06-30T12:00+02:00"
    )
    assert event["published_at"] == "2025-06-30T10:00:00+00:00"


def test_cli_splits_large_csv_across_partitions(spark, command, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    csv_rows = [
        record().keys(),
        *[
            record(event_id=str(n), description=str(n % 300)).values()
            for n in range(2000)
        ],
    ]
    (tmp_path / "bulk.csv").write_text("\n".join(",".join(row) for row in csv_rows))
    (tmp_path / "more.jsonl").write_text(
        json.dumps(record(event_id="late", description="0")) + "\n[]"
    )
    source_args = [
        "--bulk-csv",
        tmp_path / "bulk.csv",
        "--json-lines",
        tmp_path / "more.jsonl",
        "--page-size",
        10,
    ]
    _, [summary] = command("ingest", tmp_path / "out", *source_args, "--as-of", "today")
    run = Run.latest(spark, f"{tmp_path}/out")
    assert tuple(summary.values()) == ("completed", 2002, 300, 1, 1701, 1)
    assert run.table("raw_records").select("page").distinct().count() >= 4
    assert collect_sorted_rows(run.events(), "int(event_id)") == [
        (n,) for n in range(300)
    ]


def test_cli_runs_named_jobs_with_options(spark, command, sample_dir, tmp_path):
    assert (
        len(
            command(
                "job",
                "top_companies",
                sample_dir,
                "--size",
                7,
                "--as-of",
                "2025-08-01",
                "--show",
                4,
            )[1]
        )
        == 4
    )
    assert command(
        "job", "top_companies", sample_dir, "--size", 7, "--save", tmp_path / "top"
    ) == (0, [])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 7
