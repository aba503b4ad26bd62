"""Approximate aggregations using fixed-size sketches, for queries that don't justify shuffling the whole feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.functions.columns import compute_once
from riskloom.functions.fields import company_key, display_name
from riskloom.functions.times import utc_month

# 2**14 registers: 8 KB per sketch, and a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Bounds the error of each count to 3.5 / 10,000 of the total report count.
_COUNTERS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512


def coverage_sketches(events: DataFrame) -> DataFrame:
    """Count reports and build HyperLogLog sketches of companies and incidents per source and month received."""
    # Hash the keys first because sketches ignore empty strings, and the empty string is a valid company key.
    return events.groupBy(
        expr("coalesce(source, '') AS source"), utc_month("received_at").alias("month")
    ).agg(
        expr("count(*) AS reports"),
        expr(f"hll_sketch_agg(xxhash64(company_key), {_REGISTER_BITS}) AS companies"),
        expr(f"hll_sketch_agg(xxhash64(dedup_key), {_REGISTER_BITS}) AS incidents"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies and incidents per source and ``period`` (each month, plus an ``all`` rollup)."""
    return (
        sketches.selectExpr(
            "*",
            "explode(array(substring_index(string(month), '-', 2), 'all')) AS period",
        )
        .groupBy("source", "period")
        .agg(
            expr("sum(reports) AS reports"),
            expr("hll_sketch_estimate(hll_union_agg(companies)) AS company_count"),
            expr("hll_sketch_estimate(hll_union_agg(incidents)) AS incident_count"),
        )
    )


def find_frequent_companies(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find company keys with at least ``min_share`` of the raw reports, in one pass with a frequent-items sketch.

    There are no false negatives. Keys whose share is less than 0.001 below ``min_share`` may also be returned.
    """
    error_margin = 5 / _COUNTERS
    if not 2 * error_margin <= min_share <= 1:
        raise ValueError(f"min_share must be from {2 * error_margin} to 1")
    top_k = int(1 / (min_share - error_margin)) + 1
    return (
        compute_once(reports, key=company_key(display_name("company_name")))
        .filter("key IS NOT NULL")
        .selectExpr("key", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {_COUNTERS}) AS sketch"),
            expr("count(*) AS reports"),
        )
        # Without a grouping key, approx_top_k_combine fails on an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_COUNTERS}) AS sketch"),
            expr("sum(reports) AS total_reports"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {top_k}) AS leaders", "total_reports"
        )
        .selectExpr(
            "inline(leaders) AS (company_key, estimated_reports)", "total_reports"
        )
        .filter(f"estimated_reports >= {min_share - error_margin}D * total_reports")
    )
