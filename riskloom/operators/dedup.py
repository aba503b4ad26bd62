"""Deduplicate events, keeping the most complete record per incident and breaking ties by earliest arrival.

The record is selected with an aggregate rather than a window, so partial aggregation reduces an incident with
millions of duplicates to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.fields import incident_key
from riskloom.functions.times import utc_date
from riskloom.operators.skew import salted_join
from riskloom.schemas import FIELDS


def best_record(*columns: str) -> Column:
    """Build an aggregate returning the best record's ``report_id``, ``completeness`` and ``columns`` as a struct."""
    payload = ", ".join(("report_id", "completeness", *columns))
    return expr(f"min_by(struct({payload}), struct(-completeness, report_id))")


def deduplicate_events(
    events: DataFrame, columns: Sequence[str] = (*FIELDS, "company_key")
) -> DataFrame:
    """Return the best record for each ``dedup_key``, with the key's record count as ``copies``.

    The record is kept as is: its null fields are not filled from duplicates.
    """
    return (
        events.groupBy("dedup_key")
        .agg(best_record(*columns).alias("best"), expr("count(*) AS copies"))
        .selectExpr("dedup_key", "best.*", "copies")
    )


def with_incident_key(events: DataFrame) -> DataFrame:
    """Recompute the full ``dedup_key`` after it has been dropped or replaced by its fingerprint."""
    return events.withColumn(
        "dedup_key", incident_key("company_key", "category", "description")
    )


def get_dropped_duplicates(events: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the dropped duplicates, with ``kept_report_id`` and the reason in ``lost_on`` (completeness or arrival).

    Args:
        events: Accepted events.
        deduped: The materialized result of ``deduplicate_events`` for these events.
    """
    retained = deduped.filter("copies > 1").selectExpr(
        "dedup_key",
        "report_id AS kept_report_id",
        "completeness AS kept_completeness",
        "copies",
    )
    return (
        salted_join(events, retained, "dedup_key", size="copies", spread_by="report_id")
        .filter("report_id != kept_report_id")
        .selectExpr(
            *events.columns,
            "kept_report_id",
            "IF(kept_completeness > completeness, 'completeness', 'arrival') AS lost_on",
        )
    )


def deduplicate_by_episode(events: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each incident's reports into episodes and keep the best record per episode.

    A gap of more than ``max_gap_days`` starts a new episode. Reports are pre-aggregated to one row per incident and
    day, so the window's size depends on the number of days rather than the number of duplicates.
    """
    day_window = "OVER (PARTITION BY dedup_key ORDER BY day)"
    daily = events.groupBy("dedup_key", utc_date("published_at").alias("day")).agg(
        best_record().alias("best"),
        expr("count(*) AS copies"),
        expr("min(published_at) AS first_published"),
        expr("max(published_at) AS last_published"),
    )
    return (
        daily.selectExpr(
            "*",
            "best.*",
            f"datediff(day, lag(day) {day_window}) > {max_gap_days} AS after_pause",
        )
        .selectExpr("*", f"int(1 + count_if(after_pause) {day_window}) AS episode_no")
        .groupBy("dedup_key", "episode_no")
        .agg(
            best_record()["report_id"].alias("report_id"),
            expr("sum(copies) AS copies"),
            expr("min(first_published) AS first_published"),
            expr("max(last_published) AS last_published"),
        )
    )
