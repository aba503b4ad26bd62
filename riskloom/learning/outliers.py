"""Flag accepted reports that are outliers relative to their source and company baselines."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p, signum

from riskloom.functions.columns import compute_once
from riskloom.functions.text import words
from riskloom.functions.times import seconds_between
from riskloom.operators.skew import salted_join
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize

# Z-score threshold for each feature. Severity has only five levels, and delays are long-tailed.
FEATURE_THRESHOLDS = {
    "severity": 2.75,
    "confidence": 3.5,
    "wording": 3.5,
    "timing": 4.0,
}
# Pseudo-count that smooths each baseline toward the global one, so small, uniform groups don't cause false positives.
PRIOR_REPORTS = 10
_GROUPS = ("source", "company_key")
_MIN_VARIANCE = 1e-6


def detect_outlier_reports(
    events: DataFrame, threshold_scale: float = 1.0
) -> DataFrame:
    """Return the reports with a feature far from its expected value for their source and company.

    The features are severity, confidence, wording (mean surprisal over all words) and timing (log of the delay in
    hours). The source's other reports and the company's other reports each shift the global mean and scale the global
    variance. ``<feature>_deviation`` is the z-score against that baseline.
    ``unusual_in`` lists the features that reach ``threshold_scale`` times their threshold, and ``unusualness`` is the
    largest ratio of absolute z-score to threshold.
    """
    reports = materialize(_extract_features(events), "traits")
    moments = [
        f"struct(coalesce(avg({feature}), 0), greatest(var_pop({feature}), {_MIN_VARIANCE}))"
        for feature in FEATURE_THRESHOLDS
    ]
    global_stats, *group_stats = run_concurrently(
        events.sparkSession,
        reports.selectExpr(*moments).first,
        *[partial(_aggregate_group_stats, reports, name) for name in _GROUPS],
    )
    for group, stats_df in zip(_GROUPS, group_stats, strict=True):
        reports = salted_join(
            reports, stats_df, group, size=f"{group}_reports", spread_by="report_id"
        )
    for feature, (mean, variance) in zip(FEATURE_THRESHOLDS, global_stats, strict=True):
        reports = compute_once(
            reports, **{f"{feature}_deviation": _deviation(feature, mean, variance)}
        )

    ratios = ", ".join(
        f"abs({feature}_deviation) / {threshold}D"
        for feature, threshold in FEATURE_THRESHOLDS.items()
    )
    return reports.selectExpr(
        "report_id",
        "company_name",
        "source",
        *[f"{feature}_deviation" for feature in FEATURE_THRESHOLDS],
        f"filter(array{tuple(FEATURE_THRESHOLDS)}, (trait, index) -> array({ratios})[index] >= {threshold_scale}) AS unusual_in",
        f"greatest({ratios}) AS unusualness",
    ).filter(f"unusualness >= {threshold_scale}")


def _extract_features(events: DataFrame) -> DataFrame:
    """Return one row per report with its four features."""
    delay_hours = seconds_between("published_at", "received_at") / 3600
    reports = events.select(
        "report_id",
        "company_key",
        "company_name",
        expr("coalesce(source, '') AS source"),
        "severity",
        "confidence",
        (signum(delay_hours) * log1p(F.abs(delay_hours))).alias("timing"),
        words("description").alias("words"),
    )
    reports = materialize(reports, "reports")
    tokens = reports.selectExpr("report_id", "explode(words) AS word")
    word_counts = materialize(
        tokens.groupBy("word").agg(expr("count(*) AS uses")), "word-counts"
    )
    total_tokens = word_counts.selectExpr("sum(uses)").first()[0] or 1
    joined_df = salted_join(
        tokens, word_counts, "word", size="uses", spread_by="report_id"
    )
    surprisal_df = joined_df.groupBy("report_id").agg(
        expr(f"round(avg(ln({total_tokens} / uses)), 9) AS wording")
    )
    return reports.drop("words").join(surprisal_df, "report_id", "left")


def _aggregate_group_stats(reports: DataFrame, group: str) -> DataFrame:
    """Compute the report count and each feature's count, sum and sum of squares per group."""
    agg_exprs = [
        expr(
            f"struct(count({name}) AS n, sum({name}) AS total, sum({name} * {name}) AS squares) AS {group}_{name}"
        )
        for name in FEATURE_THRESHOLDS
    ]
    return materialize(
        reports.groupBy(group).agg(expr(f"count(*) AS {group}_reports"), *agg_exprs),
        "habits",
    )


def _deviation(feature: str, mean: float, variance: float) -> Column:
    """Compute a report's z-score for a feature, using leave-one-out statistics for its source and company."""
    shifts, scales = [], []
    for group in _GROUPS:
        stats = f"{group}_{feature}"
        count = f"({stats}.n + {PRIOR_REPORTS - 1})"
        group_mean = f"({stats}.total - {feature} + {PRIOR_REPORTS * mean}D) / {count}"
        group_mean_sq = f"({stats}.squares - {feature} * {feature} + {PRIOR_REPORTS * (variance + mean**2)}D) / {count}"
        shifts.append(f"({group_mean} - {mean}D)")
        scales.append(f"({group_mean_sq} - pow({group_mean}, 2)) / {variance}D")
    stddev = f"sqrt(greatest({variance}D * {' * '.join(scales)}, {_MIN_VARIANCE}))"
    return expr(f"round(({feature} - {mean}D - {' - '.join(shifts)}) / {stddev}, 2)")
