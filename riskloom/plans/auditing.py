"""Data quality jobs for the raw feed and its sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import feed_quality, sketches, source_quality
from riskloom.operators.names import find_key_collisions
from riskloom.operators.scoring import score_events
from riskloom.plans.inputs import (
    AS_OF,
    load_accepted_reports,
    resolve_output_dir,
    load_validated_reports,
)
from riskloom.sources.tables import read_for_parsing
from riskloom.storage.scratch import write_table


def field_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per feed, month and field, including those masked by an earlier failed check."""
    return feed_quality.profile_field_quality(
        read_for_parsing(spark, data_dir, "raw_reports")
    )


def duplicate_conflicts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find incidents with conflicting duplicates, where the score depends on which record is kept."""
    return feed_quality.find_conflicting_duplicates(
        score_events(load_accepted_reports(spark, data_dir), as_of)
    )


def event_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by distinct incidents, which deduplicating by ID would incorrectly merge."""
    return feed_quality.find_reused_event_ids(load_accepted_reports(spark, data_dir))


def company_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are scored as another company because the match key drops letters outside a-z."""
    return find_key_collisions(load_accepted_reports(spark, data_dir))


def reject_review_sample(
    spark: SparkSession, data_dir: str, *, per_group: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of rejected reports for manual review, stratified by source and reason."""
    return feed_quality.sample_rejects(
        load_validated_reports(spark, data_dir), per_group, seed
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and kept reports per source."""
    return source_quality.source_scorecard(load_validated_reports(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the incident overlap between each pair of sources, and how often each reports first."""
    return source_quality.source_overlap(load_accepted_reports(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's delivery latency, and count reports whose recency weight had decayed by arrival."""
    return source_quality.reporting_lag(load_accepted_reports(spark, data_dir))


def source_trust(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate each source's reliability from how often trusted sources agree with its severities."""
    return source_quality.source_trust(
        load_accepted_reports(spark, data_dir), iterations
    )


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per source, and use them to estimate distinct company and incident counts."""
    monthly = sketches.coverage_sketches(load_accepted_reports(spark, data_dir))
    return sketches.estimate_coverage(
        write_table(
            monthly, f"{resolve_output_dir(spark, output_dir)}/coverage_sketches"
        )
    )


def approx_dominant_companies(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent companies in the feed (heavy hitters) in a single pass with bounded memory."""
    return sketches.find_frequent_companies(
        read_for_parsing(spark, data_dir, "raw_reports"), min_share
    )
