"""End-to-end ingestion pipeline that publishes scored events and company profiles from raw reports."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.text import fingerprint
from riskloom.functions.times import as_of_date
from riskloom.operators.dedup import (
    get_dropped_duplicates,
    deduplicate_events,
    with_incident_key,
)
from riskloom.operators.names import canonical_names, with_canonical_names
from riskloom.operators.profiles import company_profiles
from riskloom.operators.scoring import score_events
from riskloom.operators.statistics import leaderboard, score_statistics
from riskloom.operators.validation import (
    CLEANERS,
    Cleaner,
    accepted,
    rejected,
    validate,
)
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.schemas import SCORED_COLUMNS
from riskloom.session import run_concurrently
from riskloom.storage.formats import FILE_FORMATS, export, write_text_copies
from riskloom.storage.runs import COMPANIES_TABLE, EVENTS_TABLE, Run
from riskloom.storage.scratch import materialize, temporary_tables, write_table

_EVENT_TABLES = (
    "settings",
    "rejects",
    "duplicates",
    *[f"{EVENTS_TABLE}_{file_format}" for file_format in FILE_FORMATS],
)


def ingest(
    reports: DataFrame,
    run: Run,
    as_of: date | None = None,
    policy: ScoringPolicy = DEFAULT_POLICY,
    cleaners: Mapping[str, Cleaner] = CLEANERS,
) -> Run:
    """Clean, deduplicate, score and publish raw reports, and mark the run as the latest.

    To resume an interrupted run, pass it again with the same input and date. Of the two stages (events and
    companies), completed ones are skipped, so data visible to readers is never rewritten; incomplete ones are rerun.
    Resuming a completed run never supersedes a run that completed after it.

    Args:
        reports: The nine fields as strings, and a unique ``report_id`` that increases in arrival order.
        run: The run to publish to, usually ``Run.new(spark, output_dir)``.
        as_of: The reference date for scoring events. Defaults to today.
        policy: The scoring weights and thresholds.
        cleaners: Cleaning rules that override the built-in ones. See ``validate``.
    """
    if run.has("summary"):
        if not run.is_superseded():
            run.make_latest()
        return run
    if not run.has(*_EVENT_TABLES):
        write_events(validate(reports, cleaners), run, as_of, policy)
    events = run.events()
    companies = write_companies(events, run, policy)
    write_table(
        summarise(events, run.table("rejects"), run.table("duplicates"), companies),
        run.path("summary"),
    )
    run.make_latest()
    return run


def publish_scores(
    scored_df: DataFrame, run: Run, policy: ScoringPolicy = DEFAULT_POLICY
) -> Run:
    """Publish already scored events and their company profiles, and mark the run as the latest."""
    events = write_table(scored_df, run.path(f"{EVENTS_TABLE}_parquet"))
    run_concurrently(
        run.spark,
        partial(write_text_copies, events, run.folder, EVENTS_TABLE),
        partial(write_companies, events, run, policy),
    )
    run.make_latest()
    return run


def write_events(
    validated_df: DataFrame,
    run: Run,
    as_of: date | None,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> None:
    """Write each validated report to the rejects, duplicates or scored events table (first stage of a run)."""
    as_of = as_of_date(as_of)
    with temporary_tables(run.spark):
        # The deduplication key includes the description, so only its hash is stored and shuffled.
        validated_df = materialize(
            validated_df.withColumn("dedup_key", fingerprint("dedup_key")), "validated"
        )
        events = accepted(validated_df)
        names, deduped_df, *_ = run_concurrently(
            run.spark,
            lambda: materialize(canonical_names(events), "names"),
            lambda: materialize(deduplicate_events(events), "kept"),
            lambda: write_table(rejected(validated_df), run.path("rejects")),
            lambda: write_table(
                run.spark.sql(f"SELECT DATE '{as_of}' AS as_of"), run.path("settings")
            ),
        )
        scored_df = score_events(
            with_canonical_names(deduped_df, names), as_of, policy
        ).selectExpr(*SCORED_COLUMNS)
        duplicates = with_incident_key(
            with_canonical_names(get_dropped_duplicates(events, deduped_df), names)
        )
        run_concurrently(
            run.spark,
            lambda: export(scored_df, run.folder, EVENTS_TABLE),
            lambda: write_table(duplicates, run.path("duplicates")),
        )


def write_companies(
    events: DataFrame, run: Run, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write the company profiles, score statistics and leaderboard (second stage of a run)."""
    companies = write_table(
        company_profiles(events, policy), run.path(f"{COMPANIES_TABLE}_parquet")
    )
    run_concurrently(
        run.spark,
        lambda: write_text_copies(companies, run.folder, COMPANIES_TABLE),
        lambda: write_table(score_statistics(companies), run.path("score_stats")),
        lambda: write_table(leaderboard(companies), run.path("top_companies")),
    )
    return companies


def summarise(
    events: DataFrame, rejects: DataFrame, duplicates: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return a one-row summary of a run's record counts. Valid records are those accepted and not deduplicated out."""
    record_types = (
        events.selectExpr("'valid' AS kind")
        .union(rejects.selectExpr("'rejected'"))
        .union(duplicates.selectExpr("'duplicate'"))
        .union(companies.selectExpr("'company'"))
    )
    return record_types.selectExpr(
        "'completed' AS status",
        "count_if(kind != 'company') AS received_records",
        "count_if(kind = 'valid') AS valid_records",
        "count_if(kind = 'rejected') AS rejected_records",
        "count_if(kind = 'duplicate') AS duplicate_records",
        "count_if(kind = 'company') AS companies_processed",
    )


def preview_summary(reports: DataFrame) -> DataFrame:
    """Compute the row that ``summarise`` would return for these raw reports, without publishing a run."""
    incidents = (
        validate(reports)
        .groupBy(
            expr("IF(reason_code IS NULL, company_key, NULL) AS company"),
            fingerprint(expr("IF(reason_code IS NULL, dedup_key, NULL)")),
        )
        .count()
    )
    companies = incidents.groupBy("company").agg(
        expr("sum(count) AS reports"), expr("count(company) AS kept")
    )
    return companies.selectExpr(
        "'completed' AS status",
        "coalesce(sum(reports), 0) AS received_records",
        "coalesce(sum(kept), 0) AS valid_records",
        "coalesce(sum(reports) FILTER (WHERE company IS NULL), 0) AS rejected_records",
        "received_records - valid_records - rejected_records AS duplicate_records",
        "count(company) AS companies_processed",
    )
