"""Jobs that normalise, validate and deduplicate the raw reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import fields
from riskloom.functions.text import fingerprint, optional_text
from riskloom.functions.times import parse_time, detect_time_format
from riskloom.operators.aliases import (
    apply_country_rules,
    count_values,
    suggest_corrections,
)
from riskloom.operators.dedup import (
    get_dropped_duplicates,
    deduplicate_events,
    deduplicate_by_episode,
    with_incident_key,
)
from riskloom.operators.names import canonical_names, with_canonical_names
from riskloom.operators.validation import rejected
from riskloom.plans.inputs import (
    load_accepted_reports,
    resolve_output_dir,
    load_validated_reports,
)
from riskloom.schemas import FIELDS
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_for_parsing, read_table
from riskloom.storage.scratch import materialize, write_table


def normalize_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw company name to its display name and match key."""
    return (
        count_values(
            read_table(spark, data_dir, "raw_reports"), "company_name", "raw_name"
        )
        .withColumn("display_name", fields.display_name("raw_name"))
        .select(
            "raw_name",
            "display_name",
            fields.company_key("display_name").alias("company_key"),
            "reports",
        )
    )


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category value to one of the six categories, or to null if unrecognised."""
    value_counts = count_values(
        read_table(spark, data_dir, "raw_reports"), "category", "raw_category"
    )
    return value_counts.select(
        "raw_category", fields.category("raw_category").alias("category"), "reports"
    )


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country value to its canonical name, falling back to title case."""
    value_counts = count_values(
        read_table(spark, data_dir, "raw_reports"), "country", "raw_country"
    )
    return value_counts.select(
        "raw_country", fields.country("raw_country").alias("country"), "reports"
    )


def normalize_optional_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each report's event ID, source and description. Blanks and placeholders such as N/A become null."""
    normalized_cols = [
        optional_text(name).alias(name)
        for name in ("event_id", "source", "description")
    ]
    return read_for_parsing(spark, data_dir, "raw_reports").select(
        "report_id", *normalized_cols
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each report's severity and confidence to numbers within their valid ranges, or to null."""
    return read_table(spark, data_dir, "raw_reports").select(
        "report_id",
        fields.severity("severity").alias("severity"),
        fields.confidence("confidence").alias("confidence"),
    )


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's publication timestamp as UTC, and identify which of the six formats it matches."""
    return (
        read_for_parsing(spark, data_dir, "raw_reports")
        .withColumns(
            {
                "parsed": parse_time("published_at"),
                "shape": detect_time_format("published_at"),
            }
        )
        .selectExpr(
            "report_id",
            "parsed AS published_at",
            "IF(parsed IS NULL, NULL, shape) AS format_no",
        )
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's cleaned fields and first validation failure, if any, without writing output."""
    return load_validated_reports(spark, data_dir).selectExpr(
        "report_id", *FIELDS, "reason_code"
    )


def clean_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the reports that pass validation as typed events, each with its incident key and completeness score."""
    events = load_accepted_reports(spark, data_dir).drop("feed", "received_at")
    return write_table(events, f"{resolve_output_dir(spark, output_dir)}/clean_events")


def quarantine_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the reports that fail validation, with their raw values and first failed check."""
    rejects = rejected(load_validated_reports(spark, data_dir)).drop(
        "feed", "received_at"
    )
    return write_table(rejects, f"{resolve_output_dir(spark, output_dir)}/rejects")


def canonical_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each company's most frequent name variant as its canonical name, breaking ties by first occurrence."""
    return canonical_names(load_accepted_reports(spark, data_dir))


def canonicalize_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and canonical company names for each accepted report."""
    events = load_accepted_reports(spark, data_dir).selectExpr(
        "report_id", "company_key", "company_name"
    )
    events = materialize(events, "events")
    reported_names = events.selectExpr("*", "company_name AS reported_name")
    return with_canonical_names(
        reported_names, materialize(canonical_names(events), "names")
    )


def dedup_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the most complete report per incident, and apply canonical company names."""
    events = load_accepted_reports(spark, data_dir)
    deduped = deduplicate_events(
        events.withColumn("dedup_key", fingerprint("dedup_key"))
    )
    canonicalized = with_canonical_names(
        deduped, materialize(canonical_names(events), "names")
    )
    return with_incident_key(canonicalized).selectExpr(
        "dedup_key", "report_id", *FIELDS, "copies"
    )


def dedup_dropped(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of dropped duplicates, each with the report that was kept instead and the reason."""
    columns = ("report_id", "dedup_key", "company_name", "completeness", "company_key")
    events = materialize(
        load_accepted_reports(spark, data_dir).selectExpr(*columns), "events"
    )
    names, deduped = run_concurrently(
        spark,
        lambda: materialize(canonical_names(events), "names"),
        lambda: materialize(
            deduplicate_events(events, columns=[]).filter("copies > 1"), "kept"
        ),
    )
    duplicates = with_canonical_names(
        get_dropped_duplicates(events, deduped), names
    ).drop("company_key")
    return write_table(
        duplicates, f"{resolve_output_dir(spark, output_dir)}/duplicates"
    )


def dedup_by_episode(
    spark: SparkSession, data_dir: str, *, quiet_days: int = 30
) -> DataFrame:
    """Deduplicate within session windows (episodes), so an incident that recurs after a long gap counts again."""
    return deduplicate_by_episode(load_accepted_reports(spark, data_dir), quiet_days)


def apply_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each report's country using the manually maintained alias rules, which override the built-in ones."""
    reports = read_for_parsing(spark, data_dir, "raw_reports")
    standardised = apply_country_rules(
        reports, read_table(spark, data_dir, "alias_rules")
    )
    return standardised.selectExpr("report_id", "builtin_country", "country", "rule_id")


def fuzzy_value_matches(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unknown categories and countries to known values, as candidates for new alias rules."""
    return suggest_corrections(read_table(spark, data_dir, "raw_reports"), max_distance)
