"""Change data capture (CDC) for incidents: apply upserts and deletes delivered at least once and in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.scoring import conform_events
from riskloom.schemas import FIELDS
from riskloom.session import run_concurrently
from riskloom.storage.tables import KeyedTable

_REJECT_REASON_EXPR = """
    CASE
        WHEN change_type = 'delete' THEN NULL
        WHEN change_type IS DISTINCT FROM 'upsert' THEN 'unknown_change_type'
        WHEN company_name IS NULL THEN 'missing_company'
        WHEN category IS NULL THEN 'missing_category'
        WHEN (severity BETWEEN 1 AND 5) IS NOT TRUE THEN 'invalid_severity'
        WHEN (confidence BETWEEN 0 AND 1) IS NOT TRUE THEN 'invalid_confidence'
        WHEN published_at IS NULL THEN 'invalid_timestamp'
    END
"""
_VERSIONED_COLUMNS = (*FIELDS, "change_id", "changed_at")
_IS_NEWER = "old.change_id IS NULL OR (new.changed_at, new.change_id) > (old.changed_at, old.change_id)"


class IncidentTable:
    """Incidents keyed by ``incident_no``, with a quarantine table for invalid changes.

    Each row records the last change applied to it, and deleted rows are kept as tombstones, so a late-arriving
    older change cannot overwrite newer data or restore a deleted incident.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = KeyedTable(spark, f"{folder}/incidents", ["incident_no"])
        self.quarantine = KeyedTable(spark, f"{folder}/invalid_changes", ["change_id"])

    def load(self, incidents: DataFrame) -> None:
        """Run the initial load."""
        cdc_defaults = (
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS changed_at",
            "false AS retracted",
        )
        self.rows.upsert(
            0,
            conform_events(incidents).selectExpr("incident_no", *FIELDS, *cdc_defaults),
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge the latest valid change for each incident and quarantine invalid changes. This is idempotent."""
        invalid = (
            changes.selectExpr("*", f"{_REJECT_REASON_EXPR} AS reason_code")
            .filter("reason_code IS NOT NULL")
            .distinct()
        )
        latest = get_latest_changes(changes).selectExpr(
            "incident_no", *_VERSIONED_COLUMNS, "change_type = 'delete' AS retracted"
        )
        run_concurrently(
            changes.sparkSession,
            lambda: self.rows.merge(
                self.rows.next_batch(), latest, replace_when=_IS_NEWER
            ),
            lambda: self.quarantine.upsert(self.quarantine.next_batch(), invalid),
        )

    def read(self) -> DataFrame:
        """Return an immutable snapshot of the current incidents. ``change_id`` is null for those never changed."""
        return (
            self.rows.read()
            .filter("NOT retracted")
            .selectExpr("incident_no", *FIELDS, "change_id")
        )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each incident, breaking ties by highest ``change_id``."""
    valid = changes.filter(f"{_REJECT_REASON_EXPR} IS NULL")
    return top_n_per_group(
        valid, ["incident_no"], [desc("changed_at"), desc("change_id")]
    )


def get_affected_companies(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``company_name`` of every company that loses, gains or changes one of these incidents."""
    latest = get_latest_changes(changes)
    current_companies = incidents.join(latest, "incident_no", "left_semi").select(
        "company_name"
    )
    return current_companies.union(
        latest.filter("change_type = 'upsert'").select("company_name")
    ).distinct()
