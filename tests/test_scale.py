"""Tests for query plan properties that determine scalability on large, skewed data."""

import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from riskloom.operators import graph, skew
from riskloom.operators.ranking import exact_percentiles, running_total
from riskloom.operators.validation import accepted, validate
from riskloom.plans import (
    auditing,
    cleaning,
    collecting,
    examples,
    scoring,
    searching,
    trends,
)
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import materialize
from riskloom.storage.tables import KeyedTable
from riskloom.streaming.deliveries import CsvIngest
from tests.building import TODAY, make_dataframe, incident
from tests.comparing import collect_sorted_rows

# Simulate a large input by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_partition_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total shuffle bytes written by its stages."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForTag(job_tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, configure, monkeypatch
):
    configure(LARGE_DATA_SETTINGS)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 250) AS key")
    lookup = df.groupBy("key").count()
    joined = skew.salted_join(df, lookup, "key", size="count", spread_by="id")
    assert collect_sorted_rows(joined) == collect_sorted_rows(df.join(lookup, "key"))
    assert (
        largest_partition_share(joined)
        < 0.12
        < 1 / 3
        < largest_partition_share(df.join(lookup, "key"))
    )


@pytest.mark.parametrize(
    ("operator", "columns"),
    [
        (graph.connected_components, ("a", "b")),
        (graph.follow_chains, ("node", "target")),
    ],
)
def test_aqe_splits_skewed_partition_of_high_degree_node(
    spark, configure, monkeypatch, plan_of, operator, columns
):
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(LARGE_DATA_SETTINGS | skew_join_settings)
    plans = []

    def materialize_and_capture_plan(df, label):
        df.collect()
        plans.append(plan_of(df, "simple"))
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_and_capture_plan)
    operator(
        spark.range(1, 20_000, numPartitions=4)
        .selectExpr("id", "99999L")
        .toDF(*columns)
    )
    assert "skew=true" in "".join(plans)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_distributes_matched_unmatched_and_null_keys(
    spark, configure, monkeypatch, how
):
    configure(LARGE_DATA_SETTINGS)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 4)
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 251 END AS key"
    left = spark.range(24_000).selectExpr("id", key_expr)
    right = spark.range(400).selectExpr("id % 200 AS key", "id AS n")
    joined = skew.spread_join(left, right, "key", spread_by="id", how=how)
    assert Counter(joined.collect()) == Counter(left.join(right, "key", how).collect())
    assert (
        largest_partition_share(joined)
        < 0.12
        < 0.24
        < largest_partition_share(left.join(right, "key", how))
    )


@pytest.mark.parametrize(
    "job",
    [
        searching.saved_company_searches,
        searching.saved_event_searches,
        cleaning.apply_country_aliases,
    ],
    ids=lambda job: job.__name__,
)
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, sample_dir, monkeypatch, plan_of, job
):
    broadcast_rows = Counter(job(spark, sample_dir).collect())
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    salted = job(spark, sample_dir)
    assert "_salt" in plan_of(salted)
    assert Counter(salted.collect()) == broadcast_rows


def test_high_degree_node_is_distributed_without_aqe(spark, configure, monkeypatch):
    configure(LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    edges = spark.range(1, 6000).selectExpr("id", "IF(id = 3000, 0L, 3000L)")
    components = graph.connected_components(edges.toDF("a", "b"))
    resolved_chains = graph.follow_chains(edges.toDF("node", "target"))
    assert [size for _, size in components.groupBy("component").count().collect()] == [
        6000
    ]
    assert collect_sorted_rows(
        resolved_chains.groupBy("target", "hops", "ended").count()
    ) == [(0, 1, True, 1), (0, 2, True, 5998)]
    for materialized in (components, resolved_chains):
        assert (
            max(
                size
                for _, size in materialized.groupBy("_metadata.file_name")
                .count()
                .collect()
            )
            < 6000 / 4
        )


def test_partial_key_lookup_distributes_large_group(spark, configure, tmp_path):
    configure(LARGE_DATA_SETTINGS)
    pages = KeyedTable(spark, str(tmp_path), ["pull_id", "page"])
    pages.upsert(
        1, spark.range(9000).selectExpr("least(id % 9, 2) AS pull_id", "id AS page")
    )
    matched = pages.lookup(spark.range(1, 3).toDF("pull_id"))
    assert matched.count() == 8000 and largest_partition_share(matched) < 0.25


def test_partial_key_lookup_does_not_replicate_keys_of_small_groups(
    spark, configure, tmp_path
):
    configure(LARGE_DATA_SETTINGS)
    pages = KeyedTable(spark, str(tmp_path), ["pull_id", "page"])
    lookup_keys = spark.range(9000).selectExpr("sha2(string(id), 256) AS pull_id")
    table_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: pages.upsert(1, lookup_keys.selectExpr("*", "1 AS page"))
    )
    assert (
        measure_shuffle_bytes(spark, pages.lookup(lookup_keys).collect)
        < 7 * table_shuffle_bytes
    )
    assert collect_sorted_rows(
        pages.lookup(lookup_keys), "pull_id"
    ) == collect_sorted_rows(lookup_keys)


def test_merge_and_read_do_not_shuffle_unchanged_rows(spark, configure, tmp_path):
    def make_batch(start: int):
        return spark.range(start, start + 5000).selectExpr(
            "sha2(string(id), 512) AS key", "1 AS total"
        )

    configure(LARGE_DATA_SETTINGS)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batch_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: table.upsert(1, make_batch(0))
    )
    for batch_id in range(2, 7):
        table.upsert(batch_id, make_batch(batch_id * 10_000))
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: table.merge(7, make_batch(4900), total="old.total + new.total"),
        )
        < 2 * batch_shuffle_bytes
    )
    assert measure_shuffle_bytes(spark, table.read().collect) < 2 * batch_shuffle_bytes
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (1, 34_800),
        (2, 100),
    ]


def test_csv_stream_aggregates_large_company_before_join(
    spark, configure, tmp_path, plan_of
):
    configure(LARGE_DATA_SETTINGS)
    job = CsvIngest(spark, str(tmp_path), TODAY)
    copies = make_dataframe(spark, "incidents", [incident()]).selectExpr(
        "*", "explode(sequence(1, 5000)) AS dedup_key"
    )
    job.store.copies.upsert(0, copies.withColumn("company_key", lit("alder")))
    counts = job.facet_counts(
        materialize(spark.sql("SELECT 'alder' AS company_key"), "companies")
    )
    plan = plan_of(counts, "simple")
    assert plan.index("LeftSemi") < plan.index("partial_count")
    assert collect_sorted_rows(counts, "events") == [(5000,)] * 3


def test_only_tables_within_size_limits_are_broadcast(spark, configure, plan_of):
    configure(LARGE_DATA_SETTINGS)
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined = spark.range(99).join(
            skew.broadcast_if_small(spark.range(row_count), max_rows=10), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast
    wide_rows = spark.range(40).selectExpr("id", "repeat('x', 1000000) AS text")
    assert "BroadcastHashJoin" not in plan_of(
        spark.range(99).join(skew.broadcast_if_small(wide_rows), "id")
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_total_matches_window_sum_without_partition_skew(
    spark, configure, group
):
    configure(LARGE_DATA_SETTINGS)
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, NULL) AS team", "id % 2 AS score"
    )
    order_by = [desc("score"), "id"]
    totals = running_total(df, group, order_by, "id", "total")
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        df.withColumn(
            "total", F.sum("id").over(Window.partitionBy(*group).orderBy(*order_by))
        )
    )
    assert largest_partition_share(totals.where("total >= 0")) < 1 / 3


def test_percentiles_match_numpy(spark, configure):
    configure(LARGE_DATA_SETTINGS)
    rng = random.Random(9)
    groups = {
        size: [rng.randint(-50, 400) / 4 for _ in range(size)]
        for size in (1, 2, 11, 3000)
    }
    values = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]],
        "team int, value double",
    )
    counts = values.groupBy("team", "value").agg(expr("count(*) AS occurrences"))
    for size, *percentiles in collect_sorted_rows(
        exact_percentiles(
            counts, "team", "value", {"low": 0, "mid": 0.5, "p90": 0.9, "top": 1}
        )
    ):
        assert percentiles == pytest.approx(np.quantile(groups[size], [0, 0.5, 0.9, 1]))


@pytest.mark.parametrize(
    "job",
    [
        collecting.read_csv_files,
        collecting.read_api_pages,
        cleaning.dedup_keep_best,
        scoring.company_profiles,
        scoring.rank_companies,
        searching.saved_company_searches,
        searching.saved_event_searches,
        auditing.source_overlap,
        trends.score_decay_outlook,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, plan_of, job
):
    assert not re.findall(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(job(spark, sample_dir)),
    )


def test_validation_parses_timestamps_once_and_codegen_stays_under_jit_limit(
    spark, sample_dir, plan_of
):
    events = accepted(validate(read_table(spark, sample_dir, "raw_reports")))
    assert plan_of(events).count("gettimestamp") == 1
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(events, "codegen")))
        )
        < 8000
    )


def test_profiles_scan_once_and_prune_description_column(spark, sample_dir, plan_of):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", plan_of(scoring.company_profiles(spark, sample_dir))
    )
    assert "description" not in read_schema


def test_canonical_company_names_prunes_description_column(spark, sample_dir, plan_of):
    assert "description" not in plan_of(
        cleaning.canonical_company_names(spark, sample_dir)
    )


def test_time_range_filters_are_pushed_down(spark, sample_dir, plan_of):
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", plan_of(examples.search_events(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(published_at" in pushed_filters
    assert "LessThanOrEqual(published_at" in pushed_filters


def test_top_events_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        scoring.score_breakdown(spark, sample_dir)
    )
