"""Clean raw reports and split them into accepted events and rejected records. No step requires a shuffle."""

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame

from riskloom.functions import fields
from riskloom.functions.columns import compute_once
from riskloom.functions.text import optional_text
from riskloom.functions.times import parse_time
from riskloom.schemas import FIELDS

# A cleaner takes the name of a raw string column and returns the field's typed value or null.
Cleaner = Callable[[str], Column]

CLEANERS: Mapping[str, Cleaner] = {
    "event_id": optional_text,
    "company_name": fields.display_name,
    "category": fields.category,
    "severity": fields.severity,
    "confidence": fields.confidence,
    "published_at": parse_time,
    "country": fields.country,
    "source": optional_text,
    "description": optional_text,
}

# Required fields in validation order, each mapped to its reason code and error message.
VALIDATION_RULES = {
    "company_name": ("missing_company", "missing or blank company_name"),
    "category": ("unknown_category", "unrecognized category"),
    "severity": ("invalid_severity", "invalid severity"),
    "confidence": ("invalid_confidence", "invalid confidence"),
    "published_at": ("invalid_timestamp", "unparseable published_at"),
}
MALFORMED_REASON_CODE = "malformed_record"
KEY_COLUMNS = ("company_key", "dedup_key", "completeness")


def validate(
    reports: DataFrame, cleaners: Mapping[str, Cleaner] = CLEANERS
) -> DataFrame:
    """Clean and validate every report. Invalid values never raise an error.

    Args:
        reports: The nine fields as strings, plus an optional ``malformed`` flag for records that couldn't be decoded.
            Other columns are passed through.
        cleaners: Overrides for the built-in cleaners, keyed by field name.

    Returns:
        One row per report with the nine cleaned and typed fields, ``company_key``, ``dedup_key`` and ``completeness``.
        Rejected reports also have a ``reason_code`` and their original values in the ``raw`` struct.
    """
    passthrough_cols = [name for name in reports.columns if name not in FIELDS]
    when_clauses = [
        f"WHEN {field} IS NULL THEN '{code}'"
        for field, (code, _) in VALIDATION_RULES.items()
    ]
    if "malformed" in passthrough_cols:
        when_clauses.insert(0, f"WHEN malformed THEN '{MALFORMED_REASON_CODE}'")
    required, optional, company_key, incident_keys = _build_validation_expressions(
        **{**CLEANERS, **cleaners}
    )
    raw_reports = reports.selectExpr(
        *passthrough_cols, *[f"{name} AS raw_{name}" for name in FIELDS]
    )
    return (
        compute_once(raw_reports, **required)
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS reason_code")
        .select("*", *optional, company_key)
        .select("*", *incident_keys)
        .selectExpr(
            *[name for name in passthrough_cols if name != "malformed"],
            *FIELDS,
            *KEY_COLUMNS,
            "reason_code",
            f"IF(reason_code IS NULL, NULL, struct({', '.join(f'raw_{name} AS {name}' for name in FIELDS)})) AS raw",
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the reports that passed validation, as typed events with their keys."""
    return validated.filter("reason_code IS NULL").drop("reason_code", "raw")


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid reports with their raw values and the reason code and message of the first failed check."""
    passthrough_cols = [
        name
        for name in validated.columns
        if name not in (*FIELDS, *KEY_COLUMNS, "reason_code", "raw")
    ]
    when_clauses = [f"WHEN '{MALFORMED_REASON_CODE}' THEN 'record is not an object'"]
    for field, (code, message) in VALIDATION_RULES.items():
        value_suffix = (
            ""
            if field == "company_name"
            else f""" || ': ' || coalesce('"' || raw.{field} || '"', 'null')"""
        )
        when_clauses.append(f"WHEN '{code}' THEN '{message}'{value_suffix}")
    return validated.filter("reason_code IS NOT NULL").selectExpr(
        *passthrough_cols,
        "raw.*",
        "reason_code",
        f"CASE reason_code {' '.join(when_clauses)} END AS reason",
    )


@lru_cache
def _build_validation_expressions(
    **cleaners: Cleaner,
) -> tuple[dict[str, Column], list[Column], Column, list[Column]]:
    """Build the column expressions for ``validate``. Cached because streaming jobs need them for every micro-batch."""
    cleaned = {name: cleaner(f"raw_{name}") for name, cleaner in cleaners.items()}
    required = {name: cleaned[name] for name in VALIDATION_RULES}
    optional = [
        cleaned[name].alias(name) for name in FIELDS if name not in VALIDATION_RULES
    ]
    incident_keys = [
        fields.incident_key("company_key", "category", "description").alias(
            "dedup_key"
        ),
        fields.completeness("event_id", "country", "source").alias("completeness"),
    ]
    return (
        required,
        optional,
        fields.company_key("company_name").alias("company_key"),
        incident_keys,
    )
