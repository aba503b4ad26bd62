"""Tests for reading API responses, snapshots and files. The malformed documents are synthetic."""

import csv
import io
import json
import random

from riskloom.schemas import FIELDS
from riskloom.sources import folders
from riskloom.sources.api_pages import ApiPulls
from riskloom.sources.csv_files import csv_records
from riskloom.sources.feeds import records_with_fallback
from riskloom.sources.json_records import decode, is_json_object, with_json_object
from riskloom.sources.snapshots import snapshot_records, unreadable_snapshots
from tests.building import make_dataframe, record, make_response
from tests.comparing import collect_sorted_rows


def test_arbitrary_csv_values_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        "",
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é😀",
        "null",
        "\u2028",
    ]
    files, expected = [], []
    for file_id in range(1, 21):
        rows = [
            {name: "".join(rng.choices(fragments, k=3)) for name in FIELDS}
            for _ in range(10)
        ]
        rows[0]["description"] = 'long, "quoted"\n' * 5000
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, rng.sample(FIELDS, 9), lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        writer.writerows(rows)
        files.append({"content": buffer.getvalue()})
        expected += [
            (file_id, record_no, *[value or None for value in row.values()])
            for record_no, row in enumerate(rows, 1)
        ]
    assert (
        collect_sorted_rows(csv_records(make_dataframe(spark, "csv_files", files)))
        == expected
    )


def test_csv_columns_are_mapped_by_header_per_file(spark):
    contents = [
        'source,x,"source",event_id\n\na,b,c\r\n\r\n,,,e,surplus\n""',
        "severity\n4,5",
        "source\n",
        "",
        None,
    ]
    records = csv_records(
        make_dataframe(
            spark, "csv_files", [{"content": content} for content in contents]
        )
    )
    assert collect_sorted_rows(
        records, "file_id", "record_no", "source", "event_id", "severity"
    ) == [
        (1, 1, "c", None, None),
        (1, 2, None, "e", None),
        (1, 3, None, None, None),
        (2, 1, None, None, "4"),
    ]


def test_malformed_csv_quoting_does_not_affect_other_files(spark):
    files = make_dataframe(
        spark,
        "csv_files",
        [{"content": 'source\n"open\nx"y"z,"'}, {"content": 'source\n5" pipe\nnext'}],
    )
    assert collect_sorted_rows(csv_records(files), "file_id", "source")[-2:] == [
        (2, '5" pipe'),
        (2, "next"),
    ]


def test_json_values_preserve_original_formatting(spark):
    values = [
        "4",
        '"4"',
        "4.0",
        "0.50",
        "5e-1",
        "12345678901.5",
        "true",
        '""',
        "null",
        "[1,2]",
        r'"\"severity\": 1"',
    ]
    content = (
        "["
        + ", ".join(
            f'{{"meta": {{"severity": 9}}, "severity" :\n{value}}}' for value in values
        )
        + "]"
    )
    records = snapshot_records(
        make_dataframe(spark, "json_snapshots", [{"content": content}])
    )
    severities = [
        severity
        for _, severity in collect_sorted_rows(records, "record_no", "severity")
    ]
    assert severities == [
        "4",
        "4",
        "4.0",
        "0.50",
        "5e-1",
        "12345678901.5",
        "true",
        "",
        None,
        "[1,2]",
        '"severity": 1',
    ]


def test_nested_json_values_are_preserved_verbatim(spark):
    values = [
        '{"severity":4,"x":1.50}',
        "[0.50, 1e2]",
        '[ "{", "\\"]", {"source": [\n-0.0]} ]',
        "{}",
    ]
    content = (
        "["
        + ", ".join(f'{{"description": {value}, "severity": 1.0}}' for value in values)
        + ', "{}"]'
    )
    records = snapshot_records(
        make_dataframe(spark, "json_snapshots", [{"content": content}])
    )
    assert collect_sorted_rows(records, "record_no", "description", "severity") == [
        *[(record_no, value, "1.0") for record_no, value in enumerate(values, 1)],
        (5, None, None),
    ]


def test_snapshot_with_trailing_content_is_rejected(spark):
    contents = ['[{"event_id":"a"}],"x":[2]', "[{}],[{}]", "[{}]},{}]", "[{}],0] junk"]
    assert snapshot_records(
        make_dataframe(
            spark, "json_snapshots", [{"content": content} for content in contents]
        )
    ).isEmpty()


def test_only_non_object_elements_are_flagged_malformed(spark):
    elements = [
        {},
        None,
        7,
        [{"source": "x"}],
        '{"source": "x"}',
        {"source": "{x}", "Source": "y"},
    ]
    records = snapshot_records(
        make_dataframe(spark, "json_snapshots", [{"content": json.dumps(elements)}])
    )
    assert collect_sorted_rows(records, "record_no", "malformed", "source") == [
        (1, False, None),
        *[(record_no, True, None) for record_no in (2, 3, 4, 5)],
        (6, False, "{x}"),
    ]


def test_unreadable_snapshots_are_reported_and_yield_no_rows(spark):
    contents = [None, '[{"source": "x"}, {', "[{}] trailing", '{"source": "x"}', " []"]
    snapshots = make_dataframe(
        spark, "json_snapshots", [{"content": content} for content in contents]
    )
    assert snapshot_records(snapshots).isEmpty()
    assert collect_sorted_rows(unreadable_snapshots(snapshots)) == [
        (1, "no content"),
        (2, "broken JSON"),
        (3, "broken JSON"),
        (4, "not an array"),
    ]


def test_api_pull_keeps_pages_before_first_failed_page(spark, tmp_path, caplog):
    responses = [
        make_response(1, http_status=503),
        make_response(1, attempt=2, body='{"has_more": false, "results": [{}'),
        make_response(1, attempt=3),
        make_response(2),
        make_response(2, results=[]),
        make_response(3, attempt=4),
        make_response(4),
        make_response(1, has_more=False, pull_id=2),
        make_response(2, pull_id=2),
        make_response(2, pull_id=3),
    ]
    pulls = ApiPulls(make_dataframe(spark, "api_responses", responses), str(tmp_path))
    assert collect_sorted_rows(pulls.records(), "pull_id", "event_id") == [
        (1, "P1"),
        (1, "P2"),
        (2, "P1"),
    ]
    outcomes = spark.read.parquet(f"{tmp_path}/pull_outcomes")
    assert collect_sorted_rows(outcomes) == [
        (1, 2, "truncated", 4),
        (2, 1, "complete", 2),
        (3, 0, "unreachable", 1),
    ]
    assert "2 pulls ended early" in caplog.text


def test_only_unreachable_pulls_fall_back_to_snapshots(spark, tmp_path):
    responses = [
        make_response(1, results=[]),
        *[make_response(1, pull_id=pull_id, body=None) for pull_id in (2, 9)],
    ]
    snapshots = make_dataframe(
        spark, "json_snapshots", [{"content": json.dumps([record()])}] * 3
    )
    records = records_with_fallback(
        ApiPulls(make_dataframe(spark, "api_responses", responses)),
        snapshots,
        str(tmp_path),
    )
    assert collect_sorted_rows(records, "pull_id", "origin", "page") == [
        (2, "snapshot", 0)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fallback_pulls")) == [
        (2, "fell_back", 1),
        (9, "no_data", 0),
    ]


def test_split_csv_files_preserve_line_order(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for file_name, event_ids in (("b.csv", range(300, 900)), ("a.csv", range(300))):
        (tmp_path / file_name).write_text(
            "source,event_id\n"
            + "".join(f'"say ""hi""",{event_id}\n' for event_id in event_ids)
        )
    reports = (
        folders.scan_csv(spark, str(tmp_path), multi_line=False)
        .orderBy("report_id")
        .collect()
    )
    assert [(row.event_id, row.source, row.country) for row in reports] == [
        (str(n), 'say "hi"', None) for n in range(900)
    ]


def test_csv_file_with_quoted_newline_is_not_split(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "a.csv").write_text(
        "event_id,source\n" + '5" pipe,"say ""two\nlines"""\n' * 50
    )
    reports = folders.scan_csv(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reports, "event_id", "source")
        == [('5" pipe', 'say "two\nlines"')] * 50
    )


def test_non_object_json_lines_are_flagged_malformed(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        ' {"confidence": 0.50}\n\n{"confidence": 1\n[1]\n{"confidence": "1"}\r\n'
    )
    reports = (
        folders.scan_json_lines(spark, str(tmp_path)).orderBy("report_id").collect()
    )
    assert [(row.malformed, row.confidence) for row in reports] == [
        (False, "0.50"),
        (True, None),
        (True, None),
        (False, "1"),
    ]


def test_single_pass_json_parse_matches_separate_validation_and_decoding(spark):
    rng = random.Random(3)
    valid_json = json.dumps(
        {
            "has_more": True,
            "total": 7,
            "results": [{"a": [1, "]"]}, 2, None],
            "more": {"total": 1},
        }
    )
    texts = [
        valid_json,
        None,
        "",
        "null",
        "{}",
        "[]",
        "4",
        "{},{}",
        '{}],"x":[{}',
        '{"total": "7", "has_more": true}',
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *'{}[],:"x1 '])
            + valid_json[offset + rng.choice([0, 1, 5, 99]) :]
        )
    schema = "has_more boolean, total bigint, results array<string>"
    decoded = with_json_object(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        schema,
        "found",
    )
    rows = decoded.select(
        "text", "found", is_json_object("text"), decode("text", schema)
    ).collect()
    assert 300 < sum(is_object for _, _, is_object, _ in rows) < 2700
    for text, actual, is_object, expected in rows:
        assert actual == (expected if is_object else None), text


def test_small_files_are_packed_into_few_partitions_and_preserve_caller_session(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": "2"})
    for file_no in range(640):
        (tmp_path / f"{file_no}.json").write_text(
            json.dumps([record(event_id=f"{file_no:03}")] * 2)
        )
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    snapshots = folders.read_snapshot_files(spark, str(tmp_path))
    assert snapshots.rdd.getNumPartitions() <= 3
    assert (
        snapshots.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes") == open_cost
    )
    assert collect_sorted_rows(
        snapshot_records(snapshots), "event_id", "record_no"
    ) == [
        (f"{file_no:03}", record_no) for file_no in range(640) for record_no in (1, 2)
    ]
