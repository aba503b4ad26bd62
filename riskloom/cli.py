"""Command-line interface to ingest live feeds and files, query the latest run, or run a named job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import as_of_date
from riskloom.ingest import ingest
from riskloom.operators import search, statistics
from riskloom.plans.catalog import get_all_jobs
from riskloom.session import build_session
from riskloom.sources.api_pages import IncompletePullError
from riskloom.sources.feeds import with_report_id, collect_from_sources
from riskloom.sources.live_feed import FeedClient
from riskloom.storage.runs import NoPublishedRunError, Run

_CLIENT_OPTIONS = {
    "page_size": "records to ask for in one page",
    "timeout_seconds": "how long to wait for a page",
    "attempts": "how often to try each page",
    "connections": "the most requests to the API at once",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its first rows as JSON Lines or save the full result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("command")
    max_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, NoPublishedRunError, IncompletePullError) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 2
    if save_path:
        result.write.parquet(save_path)
        return 0
    rows = result.limit(max_rows + 1).toArrow().to_pylist()
    for row in rows[:max_rows]:
        print(
            json.dumps(row, default=lambda value: value.isoformat(), ensure_ascii=False)
        )
    if rows[max_rows:]:
        print(
            f"riskloom: showing the first {max_rows} rows; use --show or --save for more",
            file=sys.stderr,
        )
    return 0


def _parse_date(text: str) -> date:
    return as_of_date(None) if text == "today" else date.fromisoformat(text)


def _run_ingest(
    spark: SparkSession,
    output_dir: str,
    as_of: date | None,
    resume: str | None,
    **sources,
) -> DataFrame:
    sources["client"] = FeedClient(
        **{name: sources.pop(name) for name in _CLIENT_OPTIONS}
    )
    run = Run(spark, output_dir, resume) if resume else Run.new(spark, output_dir)
    logging.getLogger("riskloom").info("run %s", run.run_id)
    return ingest(
        with_report_id(collect_from_sources(spark, run.folder, **sources)), run, as_of
    ).table("summary")


def _search_companies(spark: SparkSession, output_dir: str, **filters) -> DataFrame:
    return search.search_companies(Run.latest(spark, output_dir).companies(), **filters)


def _get_company(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    company_df = search.find_company(Run.latest(spark, output_dir).companies(), name)
    if company_df.isEmpty():
        raise ValueError(f"no company is called {name!r}")
    return company_df


def _events(spark: SparkSession, output_dir: str, **filters) -> DataFrame:
    return search.search_events(Run.latest(spark, output_dir).events(), **filters)


def _get_score_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    return Run.latest(spark, output_dir).table("score_stats")


def _get_leaderboard(spark: SparkSession, output_dir: str, size: int) -> DataFrame:
    return statistics.leaderboard(Run.latest(spark, output_dir).companies(), size)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_run_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = _add_command(subparsers, name, handler, help_text)
        subparser.add_argument(
            "output_dir", help="the folder that runs are published in"
        )
        return subparser

    command = add_run_command(
        "ingest",
        _run_ingest,
        "Collect the feeds, clean, deduplicate, score and publish.",
    )
    command.add_argument(
        "--api-url", help="base URL of the paged API; leave it out to run offline"
    )
    command.add_argument(
        "--snapshots", help="JSON arrays, used offline or when the API is unreachable"
    )
    for name, help_text in _CLIENT_OPTIONS.items():
        default = getattr(FeedClient, name)
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=help_text,
        )
    command.add_argument(
        "--csv",
        help="CSV files whose headers may differ; each is read whole by one task",
    )
    command.add_argument(
        "--bulk-csv", help="CSV files of any size that share one header"
    )
    command.add_argument("--json-lines", help="JSON Lines files of any size")
    command.add_argument(
        "--as-of", type=_parse_date, help="the date to score at; by default today"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail unless every page of the API is read",
    )
    command.add_argument("--resume", metavar="RUN_ID", help="finish a run that stopped")

    command = add_run_command(
        "companies",
        _search_companies,
        "Search the latest run's companies, riskiest first.",
    )
    command.add_argument("--risk-level")
    command.add_argument("--country")
    command.add_argument("--min-score", type=float)
    command.add_argument("--limit", type=int)

    command = add_run_command(
        "events", _events, "Search the latest run's events with at least two filters."
    )
    for text_filter in ("--company", "--category", "--country"):
        command.add_argument(text_filter)
    command.add_argument("--min-score", type=float)
    for bound in ("--start", "--end"):
        command.add_argument(
            bound,
            type=datetime.fromisoformat,
            help="an ISO time, in UTC unless it has an offset",
        )

    add_run_command(
        "company", _get_company, "Show one company of the latest run."
    ).add_argument("name")
    add_run_command(
        "stats",
        _get_score_stats,
        "Show the statistics of the latest run's company scores.",
    )
    add_run_command(
        "top", _get_leaderboard, "Show the latest run's leaderboard."
    ).add_argument("--size", type=int, default=10)

    jobs = subparsers.add_parser("job", help="Run a named job over landed tables.")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        _add_job_options(_add_command(jobs, name, job, inspect.getdoc(job)), job)
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, help_text: str
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(name, help=help_text, description=help_text)
    subparser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="how many rows to print"
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet table instead",
    )
    subparser.set_defaults(command=handler)
    return subparser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each keyword-only parameter of a job as a CLI option."""
    parser.add_argument("data_dir", help="the folder of the input tables")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            add_option = partial(
                parser.add_argument,
                f"--{name.replace('_', '-')}",
                default=parameter.default,
            )
            option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
            if option_type is bool:
                add_option(action="store_true")
            elif parameter.default is parameter.empty:
                add_option(type=option_type, required=True)
            else:
                add_option(
                    type=_parse_date if option_type is date else option_type,
                    help="default: %(default)s",
                )
