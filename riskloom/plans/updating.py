"""Jobs that incrementally update stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from riskloom.functions.times import utc_timestamp_literal
from riskloom.maintenance.archive import add_to_archive, read_archive
from riskloom.maintenance.changes import IncidentTable, get_affected_companies
from riskloom.maintenance.incident_store import IncidentStore
from riskloom.maintenance.quarantine import ReportTables
from riskloom.maintenance.score_table import ScoreTable
from riskloom.plans.inputs import AS_OF, resolve_output_dir
from riskloom.schemas import FIELDS
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_for_parsing, read_table


def incremental_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw reports into a deduplicated table in monthly batches, skipping those already ingested."""
    store = IncidentStore(spark, resolve_output_dir(spark, output_dir))
    store.apply_by_month(read_for_parsing(spark, data_dir, "raw_reports"))
    month_exprs = [
        f"make_date({col} DIV 100, {col} % 100, 1) AS {col}"
        for col in ("first_batch", "kept_batch")
    ]
    return store.read().selectExpr(
        "dedup_key", "report_id", *FIELDS, "copies", *month_exprs
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Revalidate quarantined reports using the category alias rules, and release those that now pass."""
    tables = ReportTables(spark, resolve_output_dir(spark, output_dir))
    if not (tables.accepted.batches() and tables.quarantine.batches()):
        tables.load(read_for_parsing(spark, data_dir, "raw_reports"))
    return tables.replay(read_table(spark, data_dir, "alias_rules"))


def apply_incident_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of upserts and deletes into the incident table."""
    table = IncidentTable(spark, resolve_output_dir(spark, output_dir))
    table.load(read_table(spark, data_dir, "incidents"))
    table.apply(read_table(spark, data_dir, "incident_changes"))
    return table.read()


def rescore_changed_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore only companies affected by incident changes, and return those whose score or event count changed."""
    base_dir = resolve_output_dir(spark, output_dir)
    incidents = read_table(spark, data_dir, "incidents")
    changes = read_table(spark, data_dir, "incident_changes")
    incident_table = IncidentTable(spark, base_dir)
    score_table = ScoreTable(spark, base_dir)
    run_concurrently(
        spark,
        lambda: incident_table.load(incidents),
        lambda: score_table.load(incidents, as_of),
    )
    score_table.mark_stale(get_affected_companies(incident_table.read(), changes))
    if as_of != score_table.as_of():
        score_table.advance(incident_table.read(), as_of)
    incident_table.apply(changes)
    outcome_expr = "CASE WHEN old_events = 0 THEN 'added' WHEN new_events = 0 THEN 'removed' ELSE 'updated' END"
    return (
        score_table.rescore_stale(incident_table.read())
        .filter("old_events != new_events OR old_score != new_score")
        .selectExpr(
            "company_name", f"{outcome_expr} AS outcome", "* EXCEPT (company_name)"
        )
    )


def advance_as_of_date(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Advance the score table's as-of date, rescoring only companies with new incidents or decayed recency weights."""
    incidents = read_table(spark, data_dir, "incidents")
    score_table = ScoreTable(spark, resolve_output_dir(spark, output_dir))
    if score_table.rows.batches():
        score_table.rescore_recounted(incidents)
    else:
        score_table.load(incidents, as_of)
    return score_table.advance(incidents, as_of + timedelta(days=days)).drop(
        "old_events", "new_events"
    )


def late_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = AS_OF - timedelta(weeks=1),
    output_dir: str | None = None,
) -> DataFrame:
    """Archive incidents stored before ``since``, add the later arrivals, and return row counts per month."""
    path = f"{resolve_output_dir(spark, output_dir)}/archive"
    incidents = read_table(spark, data_dir, "incidents")
    is_new = F.col("stored_at") >= utc_timestamp_literal(since)
    # Load the new rows twice to simulate a job retry; the counts show that the write is idempotent.
    for batch_filter in (~is_new, is_new, is_new):
        add_to_archive(incidents.filter(batch_filter), path)
    return (
        read_archive(spark, path)
        .groupBy("published_month")
        .agg(
            count_if(~is_new).alias("rows_before"),
            count_if(is_new).alias("rows_added"),
            expr("count(*) AS rows_after"),
            expr("count(DISTINCT company_name) AS company_count"),
        )
    )
