"""Input loaders and defaults shared by the jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scoring import score_events
from riskloom.operators.validation import accepted, validate
from riskloom.sources.tables import read_for_parsing, read_table
from riskloom.storage.scratch import new_scratch_path

# Default reporting date and exclusive cutoff date for model training data.
AS_OF = date(2025, 7, 1)
TRAINING_CUTOFF = date(2025, 6, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def load_validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw reports with their cleaned values and validation results."""
    return validate(read_for_parsing(spark, data_dir, "raw_reports"))


def load_accepted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reports that pass validation, as typed events."""
    return accepted(load_validated_reports(spark, data_dir))


def load_scored_incidents(
    spark: SparkSession, data_dir: str, as_of: date | None
) -> DataFrame:
    """Load all typed incidents and compute their risk scores."""
    return score_events(
        read_table(spark, data_dir, "incidents").drop("stored_at"), as_of
    )
