"""Read snapshots of the API feed: one JSON array of reports per ``pull_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskloom.sources.json_records import decode_results, explode_records, is_json_value
from riskloom.storage.scratch import write_report


def snapshot_records(snapshots_df: DataFrame) -> DataFrame:
    """Return the records from all readable snapshots, keyed by ``pull_id`` and ``record_no``."""
    results = when(col("readable"), decode_results("page"))
    return explode_records(_wrap_as_pages(snapshots_df), results, keep=["pull_id"])


def unreadable_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the ``pull_id`` and ``problem`` of each snapshot that isn't one complete JSON array."""
    problem_sql = "CASE WHEN content IS NULL THEN 'no content' WHEN is_array THEN 'broken JSON' ELSE 'not an array' END"
    return (
        _wrap_as_pages(snapshots_df)
        .filter("NOT readable")
        .selectExpr("pull_id", f"{problem_sql} AS problem")
    )


def report_unreadable(snapshots_df: DataFrame, report_dir: str) -> DataFrame:
    """Write the ``unreadable_snapshots`` report to ``report_dir`` and log the count if there are any."""
    return write_report(
        unreadable_snapshots(snapshots_df),
        f"{report_dir}/unreadable_snapshots",
        "snapshots can't be read",
    )


def _wrap_as_pages(snapshots_df: DataFrame) -> DataFrame:
    """Wrap each array in an API page envelope so that snapshots and pages can share a decoder."""
    pages_df = snapshots_df.selectExpr(
        "pull_id",
        "content",
        """'{"results":' || content || '}' AS page""",
        r"(content RLIKE r'\A\s*\[') IS TRUE AS is_array",
    )
    return pages_df.withColumn("readable", col("is_array") & is_json_value("content"))
