"""Data quality checks for the raw feed: missing or invalid fields, conflicting duplicates and reused event ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from riskloom.functions.text import fingerprint, is_blank
from riskloom.functions.times import utc_date, utc_month
from riskloom.operators.dedup import best_record
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.validation import validate
from riskloom.schemas import FIELDS
from riskloom.storage.scratch import materialize


def profile_field_quality(reports: DataFrame) -> DataFrame:
    """Count missing, unusable and usable values per feed, month and field.

    Every field is counted, including those after a report's first validation failure.
    """
    flagged = reports.withColumns({f"{name}_blank": is_blank(name) for name in FIELDS})
    count_exprs = [
        f"struct('{name}', count_if({name}_blank), count_if(NOT {name}_blank AND {name} IS NULL), count({name}))"
        for name in FIELDS
    ]
    return (
        validate(flagged)
        .groupBy("feed", utc_month("received_at").alias("received_month"))
        .agg(expr(f"array({', '.join(count_exprs)}) AS tallies"))
        .selectExpr(
            "feed",
            "received_month",
            "inline(tallies) AS (field_name, missing, unusable, usable)",
        )
    )


def find_conflicting_duplicates(scored: DataFrame) -> DataFrame:
    """Return the incidents whose duplicates have different scores, so the score depends on which record is kept."""
    return (
        scored.withColumn("day", utc_date("published_at"))
        .groupBy("dedup_key")
        .agg(
            expr("count(*) AS copies"),
            best_record("event_risk_score")["report_id"].alias("kept_report_id"),
            best_record("event_risk_score")["event_risk_score"].alias("kept_score"),
            expr("min(event_risk_score) AS min_score"),
            expr("max(event_risk_score) AS max_score"),
            expr("min(severity) AS min_severity"),
            expr("max(severity) AS max_severity"),
            expr("datediff(max(day), min(day)) AS days_apart"),
        )
        .filter("min_score < max_score")
    )


def find_reused_event_ids(events: DataFrame) -> DataFrame:
    """Return the event ids used by more than one incident, with their report, incident and company counts."""
    return (
        events.groupBy("event_id", "company_key", fingerprint("dedup_key"))
        .agg(
            expr("count(*) AS reports"),
            expr("min(received_at) AS first"),
            expr("max(received_at) AS last"),
        )
        .groupBy("event_id")
        .agg(
            expr("sum(reports) AS reports"),
            expr("count(*) AS incident_count"),
            expr("count(DISTINCT company_key) AS company_count"),
            expr("min(first) AS first_received"),
            expr("max(last) AS last_received"),
        )
        .filter("event_id IS NOT NULL AND incident_count > 1")
    )


def sample_rejects(
    validated: DataFrame, per_group: int = 20, seed: int = 1
) -> DataFrame:
    """Return a stratified sample of up to ``per_group`` rejects per source and reason, with a sampling ``weight``.

    Rows with the lowest seeded hashes of ``report_id`` are selected, so the sample is independent of partitioning
    and row order.
    """
    group_keys = ["source", "reason_code"]
    rejects = validated.filter("reason_code IS NOT NULL")
    rejects = materialize(
        rejects.selectExpr(
            "report_id", "coalesce(source, '') AS source", "reason_code"
        ),
        "rejects",
    )
    return (
        top_n_per_group(
            rejects,
            group_keys,
            [xxhash64(lit(seed), "report_id"), "report_id"],
            per_group,
        )
        .join(
            rejects.groupBy(*group_keys).agg(expr("count(*) AS group_rejects")),
            group_keys,
        )
        .selectExpr("report_id", *group_keys, "group_rejects")
        .selectExpr("*", f"group_rejects / least(group_rejects, {per_group}) AS weight")
    )
