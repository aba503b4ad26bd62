"""Jobs that run the end-to-end ingestion pipeline and publish its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.ingest import ingest, preview_summary, publish_scores, write_events
from riskloom.operators.profiles import company_profiles
from riskloom.operators.validation import validate
from riskloom.plans.collecting import collect_feeds
from riskloom.plans.inputs import AS_OF, resolve_output_dir, load_scored_incidents
from riskloom.sources.feeds import with_report_id
from riskloom.sources.tables import read_for_parsing
from riskloom.storage.formats import export, read_all_formats
from riskloom.storage.runs import COMPANIES_TABLE, EVENTS_TABLE, Run


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    offline: bool = False,
) -> DataFrame:
    """Collect both feeds, clean, deduplicate, score and publish, then return the run's summary counts."""
    run = Run.new(spark, resolve_output_dir(spark, output_dir))
    reports = with_report_id(
        collect_feeds(spark, data_dir, output_dir=run.folder, offline=offline)
    )
    return ingest(reports, run, as_of).table("summary")


def ingest_run_offline(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the full pipeline using snapshots instead of the API and return the published scored events."""
    output_path = resolve_output_dir(spark, output_dir)
    ingest_run(spark, data_dir, output_dir=output_path, as_of=as_of, offline=True)
    return Run.latest(spark, output_path).events()


def ingest_landed_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the full pipeline on the landed raw reports and return the published company profiles."""
    run = Run.new(spark, resolve_output_dir(spark, output_dir))
    return ingest(
        read_for_parsing(spark, data_dir, "raw_reports"), run, as_of
    ).companies()


def ingest_run_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Simulate failure recovery: stop a run after writing events, restart it, and count each company's events."""
    run = Run.new(spark, resolve_output_dir(spark, output_dir))
    reports = with_report_id(collect_feeds(spark, data_dir, output_dir=run.folder))
    write_events(validate(reports), run, as_of)
    if run.is_latest():
        raise RuntimeError(f"readers can see the unfinished run {run.run_id}")
    ingest(reports, run, as_of)
    latest_run = Run.latest(spark, run.output_dir)
    event_counts = (
        latest_run.events()
        .groupBy("company_name")
        .agg(expr("count(*) AS published_events"))
    )
    return latest_run.companies().join(event_counts, "company_name", "left")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dry-run summary counts for the landed raw reports in a single pass, without publishing."""
    return preview_summary(read_for_parsing(spark, data_dir, "raw_reports"))


def publish_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the typed incidents, publish them as a new run, and return the latest published company profiles."""
    output_path = resolve_output_dir(spark, output_dir)
    publish_scores(
        load_scored_incidents(spark, data_dir, as_of), Run.new(spark, output_path)
    )
    return Run.latest(spark, output_path).companies()


def publish_scored_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the scored incidents as JSON Lines, CSV and Parquet, and read all three copies back."""
    output_path = resolve_output_dir(spark, output_dir)
    events = export(
        load_scored_incidents(spark, data_dir, as_of), output_path, EVENTS_TABLE
    )
    return read_all_formats(spark, output_path, EVENTS_TABLE, events.schema)


def publish_company_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the company profiles as JSON Lines, CSV and Parquet, and read all three copies back."""
    output_path = resolve_output_dir(spark, output_dir)
    companies = export(
        company_profiles(load_scored_incidents(spark, data_dir, as_of)),
        output_path,
        COMPANIES_TABLE,
    )
    return read_all_formats(spark, output_path, COMPANIES_TABLE, companies.schema)
