"""Entity resolution jobs that link companies and reports beyond exact key matches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.dedup import deduplicate_events
from riskloom.operators.entities import (
    cluster_company_keys,
    cluster_stories,
    resolve_renames,
)
from riskloom.operators.similarity import find_near_duplicate_pairs
from riskloom.plans.inputs import AS_OF, load_accepted_reports, load_scored_incidents
from riskloom.sources.tables import read_table


def company_name_clusters(
    spark: SparkSession, data_dir: str, *, min_length: int = 10
) -> DataFrame:
    """Cluster misspelt company names by transitively linking keys at an edit distance of one."""
    return cluster_company_keys(load_accepted_reports(spark, data_dir), min_length)


def resolve_company_renames(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Resolve renames and acquisitions so that incidents under former names count toward the current company."""
    return resolve_renames(
        load_scored_incidents(spark, data_dir, as_of),
        read_table(spark, data_dir, "company_renames"),
    )


def incident_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports of the same ongoing story across changes in description or event ID."""
    return cluster_stories(load_accepted_reports(spark, data_dir))


def reworded_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.8,
    max_days: int = 3
) -> DataFrame:
    """Find near-duplicate incidents that remain after exact deduplication and can inflate risk scores."""
    deduplicated = deduplicate_events(
        load_accepted_reports(spark, data_dir),
        columns=["company_key", "category", "published_at"],
    )
    return find_near_duplicate_pairs(deduplicated, min_similarity, max_days)
