"""Streaming jobs over raw reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.functions.times import seconds_between, utc_date
from riskloom.operators.dedup import deduplicate_events
from riskloom.operators.validation import accepted, rejected, validate
from riskloom.session import run_concurrently
from riskloom.storage.tables import AppendTable
from riskloom.streaming.job import AggregateJob, StreamJob


class ValidateReports(StreamJob):
    """Validates each report and routes it to the ``accepted`` or ``quarantine`` table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.accepted = AppendTable(spark, f"{folder}/accepted")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.accepted.append(batch_id, accepted(batch_df)),
                lambda: self.quarantine.append(batch_id, rejected(batch_df)),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Count stored reports by received date, feed and outcome."""
        outcomes = self.accepted.read().selectExpr(
            "received_at", "feed", "'accepted' AS outcome"
        )
        return (
            outcomes.union(
                self.quarantine.read().selectExpr("received_at", "feed", "reason_code")
            )
            .groupBy(utc_date("received_at").alias("received_date"), "feed", "outcome")
            .agg(expr("count(*) AS reports"))
        )


class DeduplicateReports(AggregateJob):
    """Keeps the highest-ranked report for each incident, replacing it when a higher-ranked duplicate arrives."""

    keys = ("dedup_key",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(
            accepted(validate(stream)),
            columns=["severity", "confidence", "published_at"],
        )


class FeedCorroboration(AggregateJob):
    """Tracks incidents reported by both the API and CSV feeds, and the time gap between their first reports.

    The streams are unioned and aggregated instead of joined: a stream-stream join would keep every report in state
    and produce a row for every pair of an incident's duplicates.
    """

    keys = ("dedup_key",)

    def __init__(
        self, spark: SparkSession, folder: str, timely_hours: int = 48
    ) -> None:
        super().__init__(spark, folder)
        self.timely_hours = timely_hours

    def prepare(self, api_stream: DataFrame, csv_stream: DataFrame) -> DataFrame:
        reports = api_stream.withColumn("feed", lit("api")).unionByName(
            csv_stream.withColumn("feed", lit("csv"))
        )
        return (
            accepted(validate(reports))
            .groupBy("dedup_key")
            .agg(
                expr("min(IF(feed = 'api', received_at, NULL)) AS api_received"),
                expr("min(IF(feed = 'csv', received_at, NULL)) AS csv_received"),
                expr("count_if(feed = 'api') AS api_reports"),
                expr("count_if(feed = 'csv') AS csv_reports"),
            )
            .filter("api_reports > 0 AND csv_reports > 0")
            .withColumn("gap_seconds", seconds_between("api_received", "csv_received"))
            .selectExpr(
                "*", f"abs(gap_seconds) <= {self.timely_hours * 3600} AS timely"
            )
        )
