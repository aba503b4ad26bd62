"""Model training and inference jobs. Jobs with a holdout set write evaluation metrics to ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.learning import forecast, outliers, repairs
from riskloom.learning.name_matching import predict_name_matches
from riskloom.learning.segments import segment_companies
from riskloom.learning.themes import discover_themes
from riskloom.plans.inputs import (
    TRAINING_CUTOFF,
    load_accepted_reports,
    resolve_output_dir,
    load_validated_reports,
)
from riskloom.sources.tables import read_for_parsing, read_table


def predict_category(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on descriptions and predict a category for each report rejected for an unknown category."""
    return repairs.predict_category(
        load_validated_reports(spark, data_dir),
        cutoff,
        resolve_output_dir(spark, output_dir),
    )


def predict_severity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train a model on the other report fields and predict a severity where the reported value is invalid."""
    return repairs.predict_severity(
        load_validated_reports(spark, data_dir),
        cutoff,
        resolve_output_dir(spark, output_dir),
    )


def predict_severe_incident(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Predict from each company's history whether it will have a severe incident in the next 30 days."""
    incidents = read_table(spark, data_dir, "incidents")
    return forecast.predict_severe_incident(
        incidents, cutoff, resolve_output_dir(spark, output_dir)
    )


def learned_name_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled name pairs and predict whether each unreviewed pair is the same company."""
    return predict_name_matches(
        read_for_parsing(spark, data_dir, "name_reviews"),
        cutoff,
        resolve_output_dir(spark, output_dir),
    )


def company_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster companies into six peer segments by their incident category distribution."""
    return segment_companies(
        read_table(spark, data_dir, "incidents"), resolve_output_dir(spark, output_dir)
    )


def incident_themes(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 96,
    dimensions: int = 1 << 12,
    min_incidents: int = 1
) -> DataFrame:
    """Cluster incident descriptions into recurring themes, with their top terms and affected companies."""
    return discover_themes(
        read_for_parsing(spark, data_dir, "incidents"),
        clusters,
        dimensions,
        min_incidents,
    )


def unusual_reports(
    spark: SparkSession, data_dir: str, *, strictness: float = 1.0
) -> DataFrame:
    """Flag reports whose severity, confidence, wording or timing is an outlier for their source and company."""
    return outliers.detect_outlier_reports(
        load_accepted_reports(spark, data_dir), strictness
    )
