"""Impute the category or severity of reports that were rejected for lacking a valid one.

Both models are trained on accepted reports received before a cutoff. They are evaluated on accepted reports received
on or after the cutoff (``kind`` is ``holdout``) and applied to rejected reports (``repair``). Both are naive Bayes
models, fitted in one pass and stored as a table with one row per term, so rare words and names are never dropped.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count_if,
    element_at,
    expr,
    isnotnull,
    lit,
    log,
    when,
)

from riskloom.functions.text import words
from riskloom.functions.times import utc_timestamp_literal
from riskloom.learning.training import accuracy, record_metrics
from riskloom.operators.skew import salted_join
from riskloom.storage.scratch import materialize

# Smoothing pseudo-count per term, distributed according to the class priors, so that rare terms carry little weight.
PRIOR_REPORTS = 20


def predict_category(validated: DataFrame, cutoff: date, report_dir: str) -> DataFrame:
    """Predict the most likely category and its ``probability`` from the description, for reports that have one."""
    terms = when(isnotnull("description"), words("description"))
    examples = _build_examples(
        validated, "category", "unknown_category", terms, cutoff
    ).filter("terms IS NOT NULL")
    if class_counts := _count_by_class(examples):
        best_index = array_position("chances", array_max("chances")).cast("int")
        scored = _with_class_probabilities(examples, class_counts).withColumns(
            {
                "predicted": element_at(lit(list(class_counts)), best_index),
                "probability": array_max("chances"),
            }
        )
    else:
        scored = examples.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS probability"
        )
    predictions = materialize(
        scored.select("report_id", "kind", "actual", "predicted", "probability"),
        "categories",
    )
    record_metrics(accuracy(predictions), report_dir, "category_model")
    return predictions


def predict_severity(validated: DataFrame, cutoff: date, report_dir: str) -> DataFrame:
    """Predict the expected severity of each report from its description, category, source and company."""
    tags = expr(
        "array('category=' || category, 'source=' || coalesce(source, ''), 'company=' || company_key)"
    )
    examples = _build_examples(
        validated,
        "severity",
        "invalid_severity",
        concat(words("description"), tags),
        cutoff,
    )
    if class_counts := _count_by_class(examples):
        expected = sum(
            severity * col("chances")[index]
            for index, severity in enumerate(class_counts)
        )
        scored = _with_class_probabilities(examples, class_counts).withColumn(
            "predicted", F.round(expected, 6)
        )
    else:
        scored = examples.selectExpr("*", "double(NULL) AS predicted")
    predictions = materialize(
        scored.select("report_id", "kind", "actual", "predicted"), "severities"
    )
    median = (
        examples.filter("kind = 'training'").selectExpr("median(actual)").first()[0]
    )
    metrics = predictions.filter("kind = 'holdout'").select(
        expr("count(*) AS holdout_rows"),
        expr("avg(abs(actual - predicted)) AS mean_absolute_error"),
        avg(F.abs(col("actual") - median)).alias("baseline_error"),
    )
    record_metrics(metrics, report_dir, "severity_model")
    return predictions


def _count_by_class(examples: DataFrame) -> dict:
    """Return the number of training reports per class, sorted by class. There are few enough classes to collect."""
    return dict(
        sorted(examples.filter("kind = 'training'").groupBy("actual").count().collect())
    )


def _with_class_probabilities(examples: DataFrame, class_counts: dict) -> DataFrame:
    """Return the holdout and repair reports with their class probabilities in ``chances``."""
    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }
    # Add an uninformative empty term to every report so that explode doesn't drop reports with no terms.
    exploded = examples.selectExpr(
        "report_id", "kind", "actual", "explode(array_union(terms, array(''))) AS term"
    )
    train = col("kind") == "training"
    lifts = [
        (count_if(train & (col("actual") == label)) / prior + PRIOR_REPORTS)
        / (count_if(train) + PRIOR_REPORTS)
        for label, prior in priors.items()
    ]
    # Cast to decimal so that the sum doesn't depend on row order.
    log_lifts = array([log(lift).cast("decimal(8, 6)") for lift in lifts]).alias(
        "evidence"
    )
    model = materialize(
        exploded.groupBy("term").agg(log_lifts, count_if(~train).alias("targets")),
        "evidence",
    )
    scores = [
        F.sum(col("evidence")[index]) + math.log(prior)
        for index, prior in enumerate(priors.values())
    ]
    return (
        salted_join(
            exploded.filter(~train),
            model,
            "term",
            size="targets",
            spread_by="report_id",
        )
        .groupBy("report_id", "kind", "actual")
        .agg(array(scores).alias("scores"))
        .selectExpr(
            "*",
            "transform(scores, own -> 1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s - own))) chances",
        )
    )


def _build_examples(
    validated: DataFrame, label_col: str, reason_code: str, terms: Column, cutoff: date
) -> DataFrame:
    """Materialize the training, holdout and repair examples, with ``label_col`` aliased to ``actual``."""
    kind = (
        when(isnotnull("reason_code"), "repair")
        .when(col("received_at") < utc_timestamp_literal(cutoff), "training")
        .otherwise("holdout")
    )
    examples = validated.filter(
        f"reason_code IS NULL OR reason_code = '{reason_code}'"
    ).select(
        "report_id",
        kind.alias("kind"),
        col(label_col).alias("actual"),
        terms.alias("terms"),
    )
    return materialize(examples, "examples")
