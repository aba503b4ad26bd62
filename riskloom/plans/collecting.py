"""Jobs that parse source deliveries into raw records and audit the deliveries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.maintenance.landing import PageLanding
from riskloom.plans.inputs import resolve_output_dir
from riskloom.sources.api_pages import ApiPulls
from riskloom.sources.csv_files import audit_deliveries, csv_records
from riskloom.sources.feeds import merge_feeds, records_with_fallback
from riskloom.sources.snapshots import report_unreadable, snapshot_records
from riskloom.sources.tables import read_for_parsing, read_table
from riskloom.storage.scratch import write_table


def read_api_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the recorded API responses into raw records and report incomplete pulls."""
    return ApiPulls(
        read_for_parsing(spark, data_dir, "api_responses"), output_dir
    ).records()


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into raw records, using each file's own header."""
    return csv_records(read_for_parsing(spark, data_dir, "csv_files"))


def read_json_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON array snapshots into raw records and report unreadable snapshots."""
    snapshots = read_for_parsing(spark, data_dir, "json_snapshots")
    report_unreadable(snapshots, resolve_output_dir(spark, output_dir))
    return snapshot_records(snapshots)


def read_api_with_fallback(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read each pull from the API, falling back to its snapshot if the first page could not be read."""
    output_path = resolve_output_dir(spark, output_dir)
    pulls = ApiPulls(read_for_parsing(spark, data_dir, "api_responses"), output_path)
    return records_with_fallback(
        pulls, read_table(spark, data_dir, "json_snapshots"), output_path
    )


def collect_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    offline: bool = False,
) -> DataFrame:
    """Write both feeds to one raw table in arrival order. If ``offline``, read snapshots instead of the API."""
    output_path = resolve_output_dir(spark, output_dir)
    read_api = read_json_snapshots if offline else read_api_pages
    merged = merge_feeds(
        read_api(spark, data_dir, output_dir=output_path),
        read_csv_files(spark, data_dir),
    )
    return write_table(merged, f"{output_path}/raw_records")


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's outcome and missing record count, which the run status does not expose."""
    return ApiPulls(read_for_parsing(spark, data_dir, "api_responses")).audit()


def resume_api_pulls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land the pages fetched within three attempts, then resume incomplete pulls using the later retries."""
    responses = read_for_parsing(spark, data_dir, "api_responses")
    landing = PageLanding(spark, resolve_output_dir(spark, output_dir))
    landing.land(responses)
    landing.land(responses, max_attempts=None)
    return landing.pages.read().selectExpr(
        "pull_id", "page", "response_id", "run_no", "records"
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for schema drift, column count mismatches and duplicate delivery."""
    return audit_deliveries(read_for_parsing(spark, data_dir, "csv_files"))
