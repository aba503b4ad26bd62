"""Store accepted and quarantined reports, and reprocess the quarantined ones when alias rules change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.aliases import match_category_rules
from riskloom.operators.validation import accepted, rejected, validate
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize, temporary_tables
from riskloom.storage.tables import KeyedTable


class ReportTables:
    """The ``accepted`` and ``quarantine`` tables, keyed by ``report_id``. Each report is in exactly one of them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.accepted = KeyedTable(spark, f"{folder}/accepted", ["report_id"])
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["report_id"])

    def load(self, reports: DataFrame) -> None:
        """Validate raw reports and run the initial load of both tables."""
        with temporary_tables(reports.sparkSession):
            validated = materialize(validate(reports), "validated")
            run_concurrently(
                reports.sparkSession,
                lambda: self.accepted.upsert(0, accepted(validated)),
                lambda: self.quarantine.upsert(0, rejected(validated)),
            )

    def replay(self, rules: DataFrame) -> DataFrame:
        """Revalidate the reports quarantined for an unknown category, using the given alias rules.

        Reports that pass move to ``accepted``. Reports that now fail a later check stay quarantined with their raw
        values and the new reason. Returns each report's ``rule_id``, ``category`` and ``outcome``. Released reports
        are written to ``accepted`` before they are deleted from the quarantine, so a failure between the two writes
        loses no data and the next replay completes the move.
        """
        quarantined = (
            self.quarantine.read()
            .filter("reason_code = 'unknown_category'")
            .drop("reason_code", "reason")
        )
        remapped = match_category_rules(quarantined, rules).withColumnsRenamed(
            {"category": "as_received"}
        )
        retried = materialize(
            validate(remapped.withColumnRenamed("canonical", "category")), "retried"
        )
        matched = retried.filter("rule_id IS NOT NULL").drop("rule_id")

        released = accepted(matched).drop("as_received")
        self.accepted.upsert(self.accepted.next_batch(), released)
        still_invalid = (
            rejected(matched)
            .withColumn("category", col("as_received"))
            .drop("as_received")
        )
        changes = still_invalid.unionByName(
            released.select("report_id"), allowMissingColumns=True
        )
        self.quarantine.upsert(
            self.quarantine.next_batch(), changes, delete_when="reason_code IS NULL"
        )
        return retried.selectExpr(
            "report_id",
            "rule_id",
            "category",
            "coalesce(reason_code, 'released') AS outcome",
        )
