"""Read feeds directly from files. Ingestion order follows the sort order of the file paths."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.functions.columns import compute_once
from riskloom.schemas import FIELDS
from riskloom.session import clone_session
from riskloom.sources.json_records import (
    decode_record,
    is_json_object,
    preserve_json_literals,
)

logger = logging.getLogger(__name__)

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
# IDs increase within a split and splits are ordered by offset, so sorting by this struct gives file line order.
_LINE_POSITION = "struct(_metadata.file_path AS file, _metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
# By default Spark adds a 4 MB open cost to every file, so it starts one task per 32 small files.
# These settings give each task about 500 small files, or a few seconds of parsing for large ones.
_WHOLE_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def read_csv_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``file_id`` and ``content`` for ``csv_records``. Use for many files with varying headers."""
    return _read_whole_files(spark, path, "file_id")


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files containing one JSON array each as ``pull_id`` and ``content`` for ``snapshot_records``."""
    return _read_whole_files(spark, path, "pull_id")


def scan_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read raw reports from bulk CSV files of any size that share a header, adding a ``report_id`` in file order.

    Files are split across tasks unless a value contains a line break, in which case each file is read by a single
    task. A quick extra scan detects this; pass ``multi_line`` to skip it. A file with a mismatched header fails the
    read instead of having its values mapped to the wrong columns.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter(col("value").rlike(_ENDS_INSIDE_QUOTES))
            .isEmpty()
        )
        if multi_line:
            logger.warning(
                "values in %s hold line breaks, so its files can't be split", path
            )
    df = spark.read.options(
        header=True, escape='"', enforceSchema=False, multiLine=multi_line
    ).csv(path)
    columns = [
        name if name in df.columns else f"string(NULL) AS {name}" for name in FIELDS
    ]
    return df.selectExpr(f"{_LINE_POSITION} AS report_id", *columns)


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reports from JSON Lines files of any size, adding a ``report_id`` in file order.

    A line that isn't one complete object is marked ``malformed``; blank lines are skipped.
    """
    lines_df = spark.read.text(path).selectExpr(
        f"{_LINE_POSITION} AS report_id", r"btrim(value, ' \t') AS line"
    )
    element = when(is_json_object("line"), preserve_json_literals("line"))
    return (
        lines_df.filter("line != ''")
        .select("report_id", element.alias("element"))
        .transform(compute_once, record=decode_record(col("element")))
        .selectExpr("report_id", "record.malformed", "record.fields.*")
    )


def _read_whole_files(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    text_df = clone_session(spark, _WHOLE_FILE_SPLIT_SETTINGS).read.text(
        path, wholetext=True
    )
    files_df = text_df.selectExpr(
        f"_metadata.file_path AS {id_column}", "value AS content"
    )
    # A union uses the session of its left side, so the result is in the caller's session; the scan keeps its own config.
    return (
        spark.range(0)
        .selectExpr(f"'' AS {id_column}", "'' AS content")
        .limit(0)
        .union(files_df)
    )
