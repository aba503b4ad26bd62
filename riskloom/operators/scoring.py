"""Score typed events."""

from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from riskloom.functions.scores import event_score, recency_weight
from riskloom.functions.times import as_of_date, utc_date
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.schemas import FIELD_TYPES

_OPTIONAL_FIELDS = ("event_id", "country", "source", "description")

# SQL templates for value-preserving casts, keyed by (source type, target type).
_CONVERSIONS = {
    ("byte", "int"): "int({})",
    ("short", "int"): "int({})",
    ("long", "int"): "int({})",
    ("decimal", "double"): "double({})",
    ("float", "double"): "double(string({}))",
    ("void", "string"): "string({})",
    ("timestamp_ntz", "timestamp"): "timestamp(string({}) || 'Z')",
    ("date", "timestamp"): "timestamp_seconds(unix_date({}) * 86400L)",
}


def conform_events(events: DataFrame) -> DataFrame:
    """Validate events against the typed nine-field schema, casting columns where it is safe to do so.

    Compatible numeric types are cast, timestamps without a time zone are treated as UTC, and missing optional
    fields are added as null. Extra columns pass through. Raises ``ValueError`` for a missing required field or an
    incompatible type, including strings in non-string fields, which must be validated first.
    """
    actual_types = {field.name: field.dataType for field in events.schema}
    casts, errors = {}, []
    for name, expected_type in FIELD_TYPES.items():
        if name not in actual_types:
            if name in _OPTIONAL_FIELDS:
                casts[name] = lit(None).cast(expected_type)
            else:
                errors.append(f"{name} is missing")
        elif conversion := _CONVERSIONS.get(
            (actual_types[name].typeName(), expected_type)
        ):
            casts[name] = F.expr(conversion.format(name))
        elif actual_types[name].simpleString() != expected_type:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"not a table of typed events: {'; '.join(errors)}")
    return events.withColumns(casts) if casts else events


def score_events(
    events: DataFrame, as_of: date | None = None, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``days_old``, ``recency_weight`` and ``event_risk_score`` as of a UTC date, by default today."""
    scored_events = conform_events(events)
    for name, expr in _score_columns(as_of_date(as_of), policy).items():
        scored_events = scored_events.withColumn(name, expr)
    return scored_events


def weight_on(as_of: date | Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Return each event's recency weight as of a fixed date or a date column."""
    return recency_weight(datediff(lit(as_of), utc_date("published_at")), policy)


def score_on(as_of: date | Column, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Return each event's risk score as of a fixed date or a date column."""
    return event_score("severity", "confidence", weight_on(as_of, policy), policy)


@lru_cache
def _score_columns(as_of: date, policy: ScoringPolicy) -> dict[str, Column]:
    return {
        "days_old": datediff(lit(as_of), utc_date("published_at")),
        "recency_weight": recency_weight("days_old", policy),
        "event_risk_score": event_score(
            "severity", "confidence", "recency_weight", policy
        ),
    }
