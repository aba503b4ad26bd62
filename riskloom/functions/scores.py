"""Score calculations. Rounding uses integer hundredths, so results match decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    floor,
    lit,
    rint,
    size,
    try_divide,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.policy import DEFAULT_POLICY, MAX_SCORE, ScoringPolicy


def recency_weight(
    days_old: ColumnOrName, policy: ScoringPolicy = DEFAULT_POLICY
) -> Column:
    """Return the recency weight for an event's age in days. Future-dated events are treated as new."""
    age = as_column(days_old)
    weight = when(age > policy.ages[-1], policy.floor_weight)
    for max_age, step_weight in policy.recency_steps:
        weight = weight.when(age <= max_age, step_weight)
    return weight.cast("double")


def event_score(
    severity: ColumnOrName,
    confidence: ColumnOrName,
    weight: ColumnOrName,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> Column:
    """Compute severity points * confidence * weight, capped and rounded half up to two decimals.

    Floating-point error can shift a product just off a rounding midpoint. The rounding direction is therefore chosen
    by comparing the confidence with the value that would yield the midpoint, using one correctly rounded division.
    Weights are rounded to four decimals. A null input returns null, never the cap.
    """
    confidence = as_column(confidence)
    base_hundredths = (
        as_column(severity)
        * policy.points_per_severity
        * rint(as_column(weight) * 10_000)
        / 100
    )
    floored = floor(base_hundredths * confidence)
    rounds_up = confidence >= try_divide(floored + 0.5, base_hundredths)
    return (
        when(floored >= MAX_SCORE * 100, MAX_SCORE * 100)
        .when(rounds_up, floored + 1)
        .otherwise(floored)
        / 100
    )


def collect_top_scores(
    score: str, occurrences: str = "1", policy: ScoringPolicy = DEFAULT_POLICY
) -> Column:
    """Aggregate a company's top ``policy.top_events`` scores into a descending array, ignoring nulls.

    ``score`` and ``occurrences`` are SQL expressions. Pre-aggregate the event count per score and pass it as
    ``occurrences``: there are only 10,001 possible scores, which bounds each group's aggregation state.
    """
    repeated_sql = (
        f"array_repeat({score}, int(least({occurrences}, {policy.top_events})))"
    )
    collected_sql = f"flatten(collect_list(IF({score} IS NULL, NULL, {repeated_sql})))"
    return expr(f"slice(sort_array({collected_sql}, false), 1, {policy.top_events})")


def sum_in_hundredths(scores: ColumnOrName) -> Column:
    """Return the exact sum of an array of scores, in hundredths of a point."""
    return aggregate(scores, lit(0.0), lambda total, score: total + rint(score * 100))


def mean_score(scores: ColumnOrName) -> Column:
    """Return the mean of an array of scores, rounded half up to two decimals, or null for an empty array."""
    return floor(try_divide(sum_in_hundredths(scores), size(scores)) + 0.5) / 100


def risk_level(score: ColumnOrName, policy: ScoringPolicy = DEFAULT_POLICY) -> Column:
    """Classify a score as LOW, MEDIUM or HIGH. A null score returns null."""
    score = as_column(score)
    return (
        when(score >= policy.high_from, "HIGH")
        .when(score >= policy.medium_from, "MEDIUM")
        .when(score.isNotNull(), "LOW")
    )
