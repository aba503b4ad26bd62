"""Merge the feeds into one raw table that preserves ingestion order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.schemas import FIELDS
from riskloom.sources.api_pages import ApiPulls
from riskloom.sources.csv_files import csv_records
from riskloom.sources.folders import (
    read_csv_deliveries,
    read_snapshot_files,
    scan_csv,
    scan_json_lines,
)
from riskloom.sources.live_feed import FeedClient, fetch_feeds
from riskloom.sources.snapshots import report_unreadable, snapshot_records
from riskloom.storage import files
from riskloom.storage.scratch import write_report, write_table

POSITION_COLUMNS = ("feed", "delivery_id", "page", "record_no")


def merge_feeds(api_records_df: DataFrame, csv_records_df: DataFrame) -> DataFrame:
    """Union both feeds. Sorting by ``POSITION_COLUMNS`` gives ingestion order, with API records before CSV records.

    API records may come from pages or from snapshots; snapshot records are assigned page 0.
    """
    page = "page" if "page" in api_records_df.columns else "0 AS page"
    api_df = api_records_df.selectExpr(
        "'api' AS feed",
        "pull_id AS delivery_id",
        page,
        "record_no",
        "malformed",
        *FIELDS,
    )
    csv_df = csv_records_df.selectExpr(
        "'csv' AS feed",
        "file_id AS delivery_id",
        "0 AS page",
        "record_no",
        "false AS malformed",
        *FIELDS,
    )
    return api_df.unionByName(csv_df)


def with_report_id(records_df: DataFrame) -> DataFrame:
    """Pack the position columns into a ``report_id`` struct, which gives downstream steps the ingestion order."""
    return records_df.selectExpr(
        f"struct({', '.join(POSITION_COLUMNS)}) AS report_id", "malformed", *FIELDS
    )


def records_with_fallback(
    pulls: ApiPulls, snapshots: DataFrame, report_dir: str
) -> DataFrame:
    """Return each pull's live records, falling back to its snapshot if unreachable; ``origin`` marks the source.

    Unreachable pulls are written to ``fallback_pulls``, along with their snapshot record counts.
    """
    unreachable_df = pulls.stops.filter("outcome = 'unreachable'").select("pull_id")
    fallback_df = snapshot_records(
        snapshots.join(unreachable_df, "pull_id", "left_semi")
    )
    fallback_counts_df = fallback_df.groupBy("pull_id").agg(expr("count(*) AS records"))
    write_report(
        unreachable_df.join(fallback_counts_df, "pull_id", "left").selectExpr(
            "pull_id",
            "IF(records IS NULL, 'no_data', 'fell_back') AS outcome",
            "coalesce(records, 0) AS records",
        ),
        f"{report_dir}/fallback_pulls",
        "pulls fell back to a snapshot or have no data",
    )
    record_columns = ("record_no", "malformed", *FIELDS)
    live_df = pulls.records().selectExpr(
        "pull_id", "'live' AS origin", "page", *record_columns
    )
    return live_df.unionByName(
        fallback_df.selectExpr(
            "pull_id", "'snapshot' AS origin", "0 AS page", *record_columns
        )
    )


def collect_from_sources(
    spark: SparkSession,
    landing_dir: str,
    api_url: str | None = None,
    snapshots: str | None = None,
    csv: str | None = None,
    client: FeedClient | None = None,
    strict: bool = False,
    bulk_csv: str | None = None,
    json_lines: str | None = None,
) -> DataFrame:
    """Ingest the live API and the file sources into ``raw_records``, using the ``merge_feeds`` schema.

    Snapshots are the fallback if the API has no URL or is unreachable. With ``strict``, an incomplete API pull raises
    an error instead. If the table has already been written, it is returned unchanged: a restarted run must see the
    same input records, and the live feed may have changed since.

    Each ``csv`` file is read whole, using its own header. ``bulk_csv`` and ``json_lines`` files are split across tasks
    and sort after the other sources; their ``page`` is the split offset, and ``record_no`` increases within a split.
    """
    if not (api_url or snapshots or csv or bulk_csv or json_lines):
        raise ValueError(
            "give at least one of an API URL, snapshots, CSV files and JSON Lines files"
        )
    path = f"{landing_dir}/raw_records"
    if files.is_complete(spark, path):
        return spark.read.parquet(path)

    empty_df = spark.createDataFrame(
        [], "pull_id string, file_id string, content string"
    )
    api_records_df = None
    if api_url:
        feed_df = spark.range(1).select(
            lit(api_url).alias("pull_id"), lit(api_url).alias("base_url")
        )
        client = client or FeedClient()
        pulls = ApiPulls(
            fetch_feeds(feed_df, f"{landing_dir}/api_responses", client),
            landing_dir,
            client.attempts,
        )
        if strict:
            pulls.require_complete()
        if pulls.stops.filter("outcome = 'unreachable'").isEmpty():
            api_records_df = pulls.records()
    if api_records_df is None:
        snapshots_df = read_snapshot_files(spark, snapshots) if snapshots else empty_df
        report_unreadable(snapshots_df, landing_dir)
        api_records_df = snapshot_records(snapshots_df)
    records_df = merge_feeds(
        api_records_df,
        csv_records(read_csv_deliveries(spark, csv) if csv else empty_df),
    )
    if bulk_csv:
        records_df = records_df.unionByName(
            _to_feed_schema(scan_csv(spark, bulk_csv), "csv_bulk")
        )
    if json_lines:
        records_df = records_df.unionByName(
            _to_feed_schema(scan_json_lines(spark, json_lines), "json_lines")
        )
    return write_table(records_df, path)


def _to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    position_exprs = (
        "report_id.file AS delivery_id",
        "report_id.block AS page",
        "report_id.line AS record_no",
    )
    malformed_sql = "malformed" if "malformed" in df.columns else "false AS malformed"
    return df.selectExpr(f"'{feed}' AS feed", *position_exprs, malformed_sql, *FIELDS)
