"""Tests that approximate aggregations and samples stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from riskloom.operators.feed_quality import sample_rejects
from riskloom.operators.sketches import (
    coverage_sketches,
    find_frequent_companies,
    estimate_coverage,
)
from riskloom.plans.auditing import approx_distinct_coverage
from riskloom.plans.inputs_sql import INCIDENT_CTES, REPORT_CTES, query
from riskloom.plans.scoring import approx_score_quantiles
from tests.comparing import collect_sorted_rows, collect_sql_rows


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    exact_sql = "SELECT category, date_trunc('month', published_at)::DATE, list(event_risk_score) FROM scored GROUP BY ALL"
    groups = collect_sql_rows(query(INCIDENT_CTES, exact_sql), sample_dir)
    for row, (*group, scores) in zip(
        collect_sorted_rows(approx_score_quantiles(spark, sample_dir)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*group, len(scores))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.01) * len(scores) + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.01) * len(scores) - 1
            )


def test_coverage_error_is_within_five_percent(spark, sample_dir):
    exact_sql = """
        SELECT coalesce(source, ''), period, count(*), count(DISTINCT company_key), count(DISTINCT dedup_key)
        FROM (SELECT *, unnest([strftime(received_at, '%Y-%m'), 'all']) AS period FROM accepted) GROUP BY ALL"""
    expected_rows = collect_sql_rows(query(REPORT_CTES, exact_sql), sample_dir)
    for row, expected in zip(
        collect_sorted_rows(approx_distinct_coverage(spark, sample_dir)),
        expected_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_monthly_sketches_merge_without_double_counting(spark):
    events = spark.range(400_000).selectExpr(
        "'Wire' AS source",
        "timestamp_seconds(id * 20) AS received_at",
        "'' AS company_key",
        "string(id % 150000) dedup_key",
    )
    [(reports, companies, incidents)] = collect_sorted_rows(
        estimate_coverage(coverage_sketches(events))
        .filter("period = 'all'")
        .drop("source", "period")
    )
    assert (reports, companies, incidents) == (
        400_000,
        1,
        pytest.approx(150_000, rel=0.05),
    )


def test_finds_frequent_companies_when_cardinality_exceeds_sketch_capacity(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    name_expr = """CASE WHEN slot < 3000 THEN IF(slot < 900, 'ALDER Ltd', ' alder') WHEN slot < 3050 THEN 'Co'
        WHEN slot < 3089 THEN 'Just Short' ELSE 'Firm ' || id END"""
    reports = (
        spark.range(300_000)
        .selectExpr("id % 10000 AS slot", f"{name_expr} AS company_name")
        .drop("slot")
    )
    frequent_companies = find_frequent_companies(
        reports.union(spark.sql("VALUES (NULL), (' ')"))
    )
    assert collect_sorted_rows(frequent_companies) == [
        ("", pytest.approx(1500, abs=300), 300_000),
        ("alder", pytest.approx(90_000, abs=300), 300_000),
    ]


def test_stratified_sample_is_uniform_deterministic_and_weighted(spark):
    rejects = spark.range(10_007).selectExpr(
        "id AS report_id",
        "nullif(string(id DIV 200), '0') AS source",
        "'invalid_severity' AS reason_code",
    )
    sample = collect_sorted_rows(sample_rejects(rejects))
    assert collect_sorted_rows(sample_rejects(rejects.repartition(5))) == sample
    assert collect_sorted_rows(sample_rejects(rejects, seed=2)) != sample
    assert Counter(Counter(source for _, source, *_ in sample).values()) == {
        20: 50,
        7: 1,
    }
    weight_totals = defaultdict(float)
    for _, source, _, stratum_size, weight in sample:
        weight_totals[source, stratum_size] += weight
    assert all(
        total == stratum_size for (_, stratum_size), total in weight_totals.items()
    )
    positions = [
        (report_id % 200 + 0.5) / 200 for report_id, *_ in sample if report_id < 10_000
    ]
    assert sum(positions) / len(positions) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(positions))
    )
