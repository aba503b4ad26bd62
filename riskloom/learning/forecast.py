"""Predict which companies will have a severe incident within a forecast horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_timestamp_literal,
)
from riskloom.learning.training import feature_vector, record_metrics, with_probability
from riskloom.operators.ranking import running_total
from riskloom.policy import SEVERE_THRESHOLD
from riskloom.storage.scratch import materialize

_FEATURES = (
    "ln(past_events)",
    "log1p(severe_events)",
    "log1p(recent_events)",
    "log1p(recent_severe_events)",
    "(severity_sum + 6) / (past_events + 2)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
)


def predict_severe_incident(
    incidents: DataFrame,
    cutoff: date,
    report_dir: str,
    horizon_days: int = 30,
    training_cutoffs: int = 3,
) -> DataFrame:
    """Return each known company's ``probability`` of a severe incident within the horizon, and the ``actual`` outcome.

    Trains a logistic regression on point-in-time features taken one or more horizons before the cutoff, labeled with
    the next horizon's outcome. To prevent leakage, training data and features only use data stored before the cutoff.
    """
    is_severe = f"severity >= {SEVERE_THRESHOLD}"
    is_recent = f"days_ago > 0 AND days_ago <= {horizon_days}"
    snapshots = (
        incidents.withColumn(
            "age",
            seconds_between("stored_at", utc_timestamp_literal(cutoff))
            / SECONDS_PER_DAY,
        )
        .selectExpr(
            "company_name",
            "severity",
            "age",
            f"explode(sequence(0, {training_cutoffs})) AS horizons_back",
        )
        .selectExpr("*", f"age - horizons_back * {horizon_days} AS days_ago")
        .groupBy("company_name", "horizons_back")
        .agg(
            expr("count_if(days_ago > 0) AS past_events"),
            expr(f"count_if(days_ago > 0 AND {is_severe}) AS severe_events"),
            expr(f"count_if({is_recent}) AS recent_events"),
            expr(f"count_if({is_recent} AND {is_severe}) AS recent_severe_events"),
            expr("sum(severity) FILTER (WHERE days_ago > 0) AS severity_sum"),
            expr("min(days_ago) FILTER (WHERE days_ago > 0) AS days_since_last"),
            expr("max(days_ago) AS days_since_first"),
            expr(
                f"int(bool_or({is_severe} AND days_ago <= 0 AND days_ago > -{horizon_days})) AS label"
            ),
        )
        .filter("past_events > 0")
    )
    snapshots = materialize(snapshots, "histories").select(
        "*", feature_vector(_FEATURES)
    )
    estimator = LogisticRegression(regParam=0.02, tol=1e-6)
    forecast = with_probability(
        estimator,
        snapshots.filter("horizons_back > 0"),
        snapshots.filter("horizons_back = 0"),
    )
    forecast = forecast.selectExpr(
        "company_name", "past_events", "label = 1 AS actual", "probability"
    )
    record_metrics(area_under_roc(forecast), report_dir, "severe_incident_model")
    return forecast


def area_under_roc(forecast: DataFrame) -> DataFrame:
    """Return the ROC AUC of ``probability`` against ``actual`` as a single row. Ties receive half credit."""
    counts = forecast.groupBy("probability").agg(
        expr("count_if(actual) AS hits"), expr("count_if(NOT actual) AS misses")
    )
    return running_total(
        counts, [], ["probability"], "misses", "misses_so_far"
    ).selectExpr(
        "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS area_under_roc"
    )
