"""Reliability, latency and overlap metrics for report sources.

Reports are aggregated to one row per source and incident before grouping by incident, so an incident's row count
is bounded by the number of sources that reported it, regardless of how many duplicates they sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, datediff, expr

from riskloom.functions.text import fingerprint
from riskloom.functions.times import seconds_between, utc_date
from riskloom.operators.dedup import deduplicate_events
from riskloom.operators.ranking import exact_percentiles
from riskloom.operators.validation import accepted
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.storage.scratch import materialize, materialize_with_cleanup


def source_scorecard(validated: DataFrame) -> DataFrame:
    """Count rejected, duplicate and kept reports per source. A null source becomes an empty string."""
    reports = validated.withColumn("source", expr("coalesce(source, '')"))
    deduped = deduplicate_events(
        accepted(reports).withColumn("dedup_key", fingerprint("dedup_key")),
        columns=["source"],
    )
    reason_stats = reports.groupBy("source", "reason_code").agg(
        expr("count(*) AS reports"), expr("avg(confidence) AS confidence")
    )
    return (
        reason_stats.unionByName(
            deduped.selectExpr("source", "true AS won"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            expr("sum(reports) AS received"),
            expr("sum(IF(reason_code IS NULL, 0, reports)) AS rejected"),
            expr("count(won) AS kept"),
            expr(
                "min(IF(reason_code IS NULL, NULL, struct(-reports, reason_code))).reason_code AS top_reason"
            ),
            expr("max(IF(reason_code IS NULL, confidence, NULL)) AS mean_confidence"),
        )
        .selectExpr(
            "source",
            "received",
            "rejected",
            "received - rejected - kept AS duplicates",
            "kept",
            "rejected / received AS reject_rate",
            "top_reason",
            "mean_confidence",
        )
    )


def source_overlap(events: DataFrame) -> DataFrame:
    """Compute shared incident counts, first-to-report counts and Jaccard similarity for overlapping source pairs.

    Incidents reported by the same sources in the same order are aggregated first, so pairs are generated once per
    source sequence rather than once per incident. Each source is also paired with itself to obtain its total.
    """
    source_sequences = (
        _aggregate_by_incident_and_source(
            events, expr("min(received_at) AS covered_at")
        )
        .selectExpr(
            "incident",
            "source",
            "rank() OVER (PARTITION BY incident ORDER BY covered_at) AS turn",
        )
        .groupBy("incident")
        .agg(expr("sort_array(collect_list(struct(source, turn))) AS line_up"))
        .groupBy("line_up")
        .agg(expr("count(*) AS incidents"))
    )
    source_total = "max(IF(source_a = source_b, shared, NULL))"
    union_size = f"{source_total} OVER (PARTITION BY source_a) + {source_total} OVER (PARTITION BY source_b) - shared"
    return (
        source_sequences.selectExpr("*", "posexplode(line_up) AS (position, a)")
        .selectExpr(
            "incidents",
            "a",
            "explode(slice(line_up, position + 1, size(line_up))) AS b",
        )
        .groupBy(expr("a.source AS source_a"), expr("b.source AS source_b"))
        .agg(
            expr("sum(incidents) AS shared"),
            expr("sum(IF(a.turn < b.turn, incidents, 0)) AS a_first"),
            expr("sum(IF(b.turn < a.turn, incidents, 0)) AS b_first"),
        )
        .selectExpr("*", f"shared / ({union_size}) AS overlap")
        .filter("source_a != source_b")
    )


def reporting_lag(
    events: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact median and 90th percentile lag from publication to receipt per source, in seconds.

    ``stale`` counts reports whose recency weight had decayed by arrival; ``future_dated`` counts negative lags.
    """
    lag_days = datediff(utc_date("received_at"), utc_date("published_at"))
    lag_counts = events.groupBy(
        expr("coalesce(source, '') AS source"),
        seconds_between("published_at", "received_at").alias("lag"),
    ).agg(
        expr("count(*) AS occurrences"),
        count_if(lag_days > policy.ages[0]).alias("stale"),
    )
    lag_counts = materialize(lag_counts, "lags")
    totals = lag_counts.groupBy("source").agg(
        expr("sum(occurrences) AS reports"),
        expr("sum(stale) AS stale"),
        expr("sum(IF(lag < 0, occurrences, 0)) AS future_dated"),
    )
    percentiles = exact_percentiles(
        lag_counts, "source", "lag", {"median_lag": 0.5, "p90_lag": 0.9}
    )
    return totals.join(percentiles, "source").select(
        "source", "reports", "median_lag", "p90_lag", "stale", "future_dated"
    )


def source_trust(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a trust score from 0 to 1 for each source, based on trust-weighted agreement on severity.

    A source's claim is the severity in its first report of an incident; incidents without a description are skipped.
    In each iteration, a claim's support is the trust-weighted share of the incident's sources that agree with it,
    and a source's trust is updated to its mean support. Incidents with identical claims are grouped into one
    weighted case, so the cost of an iteration depends on the number of distinct cases rather than incidents.
    """
    first_severity = expr(
        "min_by(severity, report_id) FILTER (WHERE NOT endswith(dedup_key, '|')) AS severity"
    )
    cases = (
        _aggregate_by_incident_and_source(events, first_severity)
        .filter("severity IS NOT NULL")
        .groupBy("incident")
        .agg(expr("sort_array(collect_list(struct(source, severity))) AS claims"))
        .filter("size(claims) > 1")
        .groupBy("claims")
        .agg(expr("min(incident) AS case_id"), expr("count(*) AS incidents"))
    )
    return materialize_with_cleanup(
        events.sparkSession, lambda: _iterate_trust_scores(cases, iterations), "trust"
    )


def _iterate_trust_scores(cases: DataFrame, iterations: int) -> DataFrame:
    claims = materialize(
        cases.selectExpr("case_id", "incidents", "inline(claims)"), "claims"
    )
    trust_scores = claims.groupBy("source").agg(
        expr("sum(incidents) AS claims"), expr("1D AS trust")
    )
    support_sql = "sum(trust) OVER (PARTITION BY case_id, severity) / sum(trust) OVER (PARTITION BY case_id)"
    for _ in range(iterations):
        trust_scores = (
            claims.join(materialize(trust_scores, "trust"), "source")
            .repartition("case_id")
            .selectExpr("source", "incidents", f"least({support_sql}, 1) AS support")
            .groupBy("source")
            .agg(
                expr("sum(incidents) AS claims"),
                expr("sum(support * incidents) / sum(incidents) AS trust"),
            )
        )
    return trust_scores


def _aggregate_by_incident_and_source(events: DataFrame, metric: Column) -> DataFrame:
    return (
        events.filter("source IS NOT NULL")
        .groupBy(fingerprint("dedup_key").alias("incident"), "source")
        .agg(metric)
    )
