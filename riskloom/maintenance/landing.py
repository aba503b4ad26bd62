"""Ingest paginated API responses with checkpoints, so that an interrupted pull resumes instead of restarting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.operators.skew import salted_join
from riskloom.sources.api_pages import (
    MAX_ATTEMPTS,
    select_first_valid_responses,
    find_pagination_stops,
    parse_responses,
    filter_reachable_pages,
)
from riskloom.sources.json_records import decode_results, explode_records
from riskloom.storage.scratch import materialize, temporary_tables
from riskloom.storage.tables import AppendTable, KeyedTable


class PageLanding:
    """Landing tables: ``pages`` holds pages and their records, ``positions`` each pull's next page and done flag."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.pages = AppendTable(spark, f"{folder}/pages")
        self.positions = KeyedTable(spark, f"{folder}/positions", ["pull_id"])

    def land(
        self, responses: DataFrame, max_attempts: int | None = MAX_ATTEMPTS
    ) -> None:
        """Append the reachable pages, starting new pulls at page 1 and resuming interrupted ones from their checkpoint.

        Responses for pages that have already landed are not decoded again. Checkpoints are derived from the pages
        actually written, so a failure between the two writes cannot leave a gap.
        """
        run_no = self.positions.next_batch()
        with temporary_tables(responses.sparkSession):
            checkpoints = materialize(self._starts(responses), "starts")
            self.pages.append(
                run_no,
                _follow_pagination(responses, checkpoints, max_attempts).withColumn(
                    "run_no", lit(run_no)
                ),
            )
            progress = self.pages.read(since_batch=run_no).selectExpr(
                "pull_id", "page + 1L AS next_page", "has_more"
            )
            updated_checkpoints = (
                progress.union(
                    checkpoints.filter("NOT done").selectExpr(
                        "pull_id", "next_page", "true"
                    )
                )
                .groupBy("pull_id")
                .agg(
                    expr("max(next_page) AS next_page"),
                    expr("NOT bool_and(has_more) AS done"),
                )
            )
            self.positions.upsert(run_no, updated_checkpoints)

    def records(self) -> DataFrame:
        """Return the records from all landed pages."""
        return explode_records(self.pages.read(), "results", keep=["pull_id", "page"])

    def _starts(self, responses: DataFrame) -> DataFrame:
        """Return each pull's ``requests`` count and its checkpoint (``next_page`` and ``done``)."""
        pulls = responses.groupBy("pull_id").agg(expr("count(*) AS requests"))
        if not self.positions.batches():
            return pulls.selectExpr("*", "1L AS next_page", "false AS done")
        return pulls.join(self.positions.read(), "pull_id", "left").fillna(
            {"next_page": 1, "done": False}
        )


def _follow_pagination(
    responses: DataFrame, checkpoints: DataFrame, max_attempts: int | None
) -> DataFrame:
    """Return the pages reachable from each pull's checkpoint, with their decoded ``results``."""
    joined = salted_join(
        responses, checkpoints, "pull_id", size="requests", spread_by="response_id"
    )
    parsed = parse_responses(joined.filter("NOT done AND page >= next_page"))
    pages = materialize(select_first_valid_responses(parsed, max_attempts), "pages")
    stops = materialize(
        find_pagination_stops(
            pages,
            checkpoints.filter("NOT done").selectExpr("pull_id", "next_page AS page"),
        ),
        "stops",
    )
    reachable_responses = responses.join(
        filter_reachable_pages(pages, stops), "response_id", "left_semi"
    )
    return parse_responses(reachable_responses).select(
        "pull_id",
        "page",
        "response_id",
        "records",
        "has_more",
        decode_results("body").alias("results"),
    )
