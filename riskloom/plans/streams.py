"""Streaming jobs. Each replays a stored table in several batches, stopping and restarting between them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.inputs import AS_OF, resolve_output_dir
from riskloom.sources.tables import read_table
from riskloom.streaming.deliveries import ApiPages, CsvIngest
from riskloom.streaming.incidents import (
    CategoryWindows,
    CompanyEpisodes,
    CompanyScores,
    WatchlistAlerts,
)
from riskloom.streaming.replay import replay
from riskloom.streaming.reports import (
    DeduplicateReports,
    FeedCorroboration,
    ValidateReports,
)


def stream_validate_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route incoming reports to the accepted or quarantine table, and count them by day, feed and outcome."""
    return replay(
        spark,
        data_dir,
        "raw_reports",
        ValidateReports(spark, resolve_output_dir(spark, output_dir)),
    )


def stream_dedup_best_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming reports, keeping the highest-ranked record for each incident."""
    job = DeduplicateReports(spark, resolve_output_dir(spark, output_dir))
    return replay(
        spark, data_dir, "raw_reports", job, state_partitions=state_partitions
    )


def stream_feed_corroboration(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Find incidents reported by both the API and CSV streams, with the gap between their arrival times."""
    job = FeedCorroboration(spark, resolve_output_dir(spark, output_dir))
    feed_filters = ["feed = 'api'", "feed = 'csv'"]
    return replay(
        spark,
        data_dir,
        "raw_reports",
        job,
        streams=feed_filters,
        state_partitions=state_partitions,
    )


def stream_company_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Update each company's risk score and level as incidents arrive."""
    return replay(
        spark,
        data_dir,
        "incidents",
        CompanyScores(spark, resolve_output_dir(spark, output_dir), as_of),
    )


def stream_category_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Track incident volume and severity per category in seven-day windows that slide daily."""
    job = CategoryWindows(spark, resolve_output_dir(spark, output_dir))
    return replay(spark, data_dir, "incidents", job, state_partitions=state_partitions)


def stream_company_episodes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's incoming incidents into episodes using a three-day inactivity gap."""
    return replay(
        spark,
        data_dir,
        "incidents",
        CompanyEpisodes(spark, resolve_output_dir(spark, output_dir)),
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per watchlist and company for incoming incidents that meet the watchlist's threshold."""
    job = WatchlistAlerts(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "watchlists"),
        as_of,
    )
    return replay(spark, data_dir, "incidents", job)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Stream incoming CSV files through the full ingestion pipeline, from parsing to updated company profiles."""
    return replay(
        spark,
        data_dir,
        "csv_files",
        CsvIngest(spark, resolve_output_dir(spark, output_dir), as_of),
    )


def stream_api_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit API records as responses arrive, buffering each page until all preceding pages have been received."""
    return replay(
        spark,
        data_dir,
        "api_responses",
        ApiPages(spark, resolve_output_dir(spark, output_dir)),
    )
