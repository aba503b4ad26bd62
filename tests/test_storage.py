"""Tests for export formats, incrementally updated tables, and scratch storage."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.session import run_concurrently
from riskloom.storage import files, key_filter, scratch
from riskloom.storage.formats import FILE_FORMATS, export, read_export
from riskloom.storage.tables import (
    BUCKETS_SETTING,
    AppendTable,
    EmptyTableError,
    KeyedTable,
)
from tests.building import make_dataframe, incident
from tests.comparing import collect_sorted_rows

# Synthetic values that CSV and JSON writers tend to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    'a\\"b',
    "\\N",
    "null",
    "#",
    "\n",
    "\r",
    "a\r\nb",
    "\0",
    "\ufeff",
    "é😀",
]


def test_export_overwrites_and_round_trips_in_every_format(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 30),
    ]
    rows = [
        incident(
            event_id=value,
            description=value,
            confidence=1 / 3,
            published_at=timestamps[i % 3],
        )
        for i, value in enumerate([*EDGE_CASE_STRINGS, "x" * 100_000])
    ]
    df = make_dataframe(spark, "incidents", rows).drop("incident_no", "stored_at")
    export(df.limit(3), str(tmp_path), "events")
    export(df, str(tmp_path), "events")
    for file_format in FILE_FORMATS:
        assert collect_sorted_rows(
            read_export(spark, str(tmp_path), "events", file_format, df.schema)
        ) == collect_sorted_rows(df)


def test_export_converts_arrays_to_strings_for_csv_only(spark, tmp_path):
    df = export(
        spark.sql("SELECT 1 AS id, array('b', 'a') AS tags"), str(tmp_path), "t"
    )
    tags_by_format = {
        fmt: read_export(spark, str(tmp_path), "t", fmt, df.schema).first().tags
        for fmt in FILE_FORMATS
    }
    assert tags_by_format == {"json": ["b", "a"], "csv": "b; a", "parquet": ["b", "a"]}


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(2), {}
    for batch_id in range(1, 12):
        changes = {
            rng.randrange(12): rng.choice([batch_id, batch_id, None])
            for _ in range(rng.randrange(7))
        }
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=4)
        table.upsert(
            batch_id,
            spark.createDataFrame(list(changes.items()), "key int, value int"),
            "value IS NULL",
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(table.lookup(spark.range(5).toDF("key")))) == {
        key: expected[key] for key in expected if key < 5
    }
    versions_per_bucket = Counter(
        folder.name
        for folder in {Path(file).parent for file in table.read().inputFiles()}
    )
    assert (
        max(versions_per_bucket.values()) <= 4
        and len(list(tmp_path.glob("snapshot*"))) > 1
    )


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, configure, tmp_path
):
    configure({BUCKETS_SETTING: "8"})
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=4)
    table.upsert(1, spark.range(200).selectExpr("id", "1 AS total"))
    configure({BUCKETS_SETTING: "3"})
    single_row_df = spark.sql("SELECT 7L AS id, 1 AS total")
    [target_bucket] = {
        Path(file).parent.name
        for file in table.lookup(single_row_df.select("id")).inputFiles()
    }
    other_bucket_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/*/*.parquet")
        if file.parent.name != target_bucket
    }
    # Temporarily corrupt the other buckets so that any attempt to read them fails.
    for file in other_bucket_files:
        file.write_bytes(b"spoilt")
    for batch_id in range(2, 10):
        KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=4).merge(
            batch_id, single_row_df, total="old.total + new.total"
        )
    for file, content in other_bucket_files.items():
        file.write_bytes(content)

    assert len({file.parent for file in other_bucket_files}) == 7
    assert sorted(folder.name for folder in tmp_path.glob("snapshot*")) == [
        "snapshot_1",
        "snapshot_5",
        "snapshot_9",
    ]
    assert {folder.name for folder in tmp_path.glob("*_[2-9]/_bucket*")} == {
        target_bucket
    }
    assert dict(collect_sorted_rows(table.read())) == dict.fromkeys(range(200), 1) | {
        7: 9
    }


def test_merge_is_idempotent_and_preserves_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    schema = "key string, best int, total int"
    table.merge(1, spark.createDataFrame([("a", 5, 1), ("b", 5, 1)], schema))
    before_df = table.read()
    for _ in range(2):
        updates_df = spark.createDataFrame(
            [("a", 9, 2), ("b", 1, 2), ("c", 1, 2)], schema
        )
        table.merge(3, updates_df, "new.best > old.best", total="old.total + new.total")
    assert collect_sorted_rows(table.read()) == [("a", 9, 3), ("b", 5, 3), ("c", 1, 2)]
    assert collect_sorted_rows(before_df) == [("a", 5, 1), ("b", 5, 1)]
    with pytest.raises(ValueError, match="older"):
        table.upsert(2, updates_df)


@pytest.mark.parametrize("words", [1, 16])
def test_merge_is_correct_when_key_filter_is_saturated(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected_totals = Counter()
    for step in (2, 3, 5):
        table.merge(
            step,
            spark.range(0, 900, step).selectExpr("id", "1 AS total"),
            total="old.total + new.total",
        )
        expected_totals.update(range(0, 900, step))
    assert collect_sorted_rows(table.read()) == sorted(expected_totals.items())


def test_partially_written_batch_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/rows_1")
    with pytest.raises(EmptyTableError):
        table.read()
    table.append(1, spark.range(2))
    table.append(1, spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_scratch_path_is_under_shared_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert scratch.new_scratch_path(session, "work").startswith(f"{tmp_path}/")


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    retained_df = scratch.materialize(spark.range(2), "lasting")
    with scratch.temporary_tables(spark):
        [temp_file] = run_concurrently(
            spark, lambda: scratch.materialize(retained_df, "passing").inputFiles()[0]
        )
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert collect_sorted_rows(scratch.materialize(retained_df, "again")) == [
        (0,),
        (1,),
    ]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    class FakeClusterContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=FakeClusterContext()), "work"
        )
