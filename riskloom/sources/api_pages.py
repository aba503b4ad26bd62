"""Extract records from the paginated API's request log.

A pull is one pagination run: it starts at page 1 and continues while ``has_more`` is true and the next page was
fetched successfully. Each pull's last page is found by aggregation rather than iteration, so a pull of any length
is distributed across the cluster, and response bodies are never grouped. They are shuffled at most once, to join
with the selected response IDs when those are too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.skew import salted_join
from riskloom.sources.json_records import (
    decode_results,
    explode_records,
    with_json_object,
)
from riskloom.storage.scratch import materialize, new_scratch_path, write_report

MAX_ATTEMPTS = 3


class IncompletePullError(RuntimeError):
    """Raised when a pull ends before its final page."""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``good`` (HTTP 200 with one complete JSON object), ``has_more``, ``total`` and ``records`` columns."""
    envelope_schema = "has_more boolean, total bigint, results array<string>"
    return with_json_object(responses, "body", envelope_schema, "envelope").selectExpr(
        *responses.columns,
        "http_status <=> 200 AND envelope IS NOT NULL AS good",
        "envelope.has_more IS TRUE AS has_more",
        "envelope.total",
        "bigint(coalesce(array_size(envelope.results), 0)) AS records",
    )


def select_first_valid_responses(
    parsed_responses: DataFrame, max_attempts: int | None = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per requested page with its first valid response; ``response_id`` is null if there is none.

    Args:
        parsed_responses: The result of ``parse_responses``.
        max_attempts: Attempts beyond this limit are counted but never selected. ``None`` disables the limit.
    """
    is_eligible = (
        "good" if max_attempts is None else f"good AND attempt <= {max_attempts}"
    )
    return (
        parsed_responses.groupBy("pull_id", "page")
        .agg(
            expr(
                f"min(IF({is_eligible}, struct(attempt, response_id, has_more, total, records), NULL)) AS chosen"
            ),
            expr("count(*) AS responses"),
            expr("count_if(NOT good) AS failed_responses"),
        )
        .selectExpr("pull_id", "page", "chosen.*", "responses", "failed_responses")
    )


def find_pagination_stops(
    pages: DataFrame, start_pages: DataFrame | None = None
) -> DataFrame:
    """Return one row per pull with its ``last_page`` reached, ``outcome`` and ``pages_requested``.

    The outcome is ``complete`` if that page is the final one, ``truncated`` if the next page couldn't be read, and
    ``unreachable`` if page 1 couldn't be read. Each page marks the next one as expected; pagination stops at the
    lowest page that is either expected but unread, or read and final.

    Args:
        pages: The result of ``select_first_valid_responses``, excluding pages before each pull's start page.
        start_pages: The starting ``page`` for each ``pull_id``. By default all pulls start at page 1.
    """
    expected, failed, final, has_more = range(4)
    state_expr = f"CASE WHEN response_id IS NULL THEN {failed} WHEN has_more THEN {has_more} ELSE {final} END"
    stack_rows = [f"bigint(page), {state_expr}", f"page + 1L, {expected}"] + (
        [f"1L, {expected}"] if start_pages is None else []
    )
    states = pages.selectExpr(
        "pull_id", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (page, state)"
    )
    if start_pages is not None:
        states = states.unionByName(
            start_pages.selectExpr("pull_id", "page", f"{expected} AS state")
        )
    return (
        states.filter("page >= 1")
        .groupBy("pull_id", "page")
        .agg(expr("max(state) AS state"))
        .selectExpr("pull_id", "state", f"IF(state = {has_more}, NULL, page) AS stop")
        .groupBy("pull_id")
        .agg(
            expr("min(stop) AS page"),
            expr(f"min_by(state, stop) = {final} AS finished"),
            expr(f"count_if(state != {expected}) AS pages_requested"),
        )
        .selectExpr(
            "pull_id",
            "IF(finished, page, page - 1) AS last_page",
            "CASE WHEN finished THEN 'complete' WHEN page = 1 THEN 'unreachable' ELSE 'truncated' END AS outcome",
            "pages_requested",
        )
    )


def filter_reachable_pages(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep pages 1 to ``last_page`` of each pull, given the materialized result of ``find_pagination_stops``."""
    joined = salted_join(
        pages, stops, "pull_id", size="pages_requested", spread_by="page"
    )
    return joined.filter("page BETWEEN 1 AND last_page").selectExpr(*pages.columns)


def extract_page_records(responses: DataFrame) -> DataFrame:
    """Explode response bodies into records keyed by ``pull_id``, ``page`` and ``record_no``."""
    return explode_records(responses, decode_results("body"), keep=["pull_id", "page"])


class ApiPulls:
    """All pulls in a response log. The constructor eagerly parses the envelopes and reports incomplete pulls.

    Args:
        responses: The response log, with one row per request.
        report_dir: Output directory for the ``pull_outcomes`` table. Defaults to a scratch directory.
    """

    def __init__(
        self,
        responses: DataFrame,
        report_dir: str | None = None,
        max_attempts: int = MAX_ATTEMPTS,
    ) -> None:
        report_dir = report_dir or new_scratch_path(responses.sparkSession, "pulls")
        self.candidates = responses.filter(
            f"http_status = 200 AND attempt <= {max_attempts}"
        )
        self.pages = materialize(
            select_first_valid_responses(parse_responses(responses), max_attempts),
            "pages",
        )
        self.stops = write_report(
            find_pagination_stops(self.pages),
            f"{report_dir}/pull_outcomes",
            "pulls ended early",
            "outcome != 'complete'",
        )

    def require_complete(self) -> None:
        """Raise ``IncompletePullError`` if any pull ended early, for runs that cannot tolerate missing records."""
        if incomplete := self.stops.filter("outcome != 'complete'").first():
            raise IncompletePullError(
                f"page {incomplete.last_page + 1} of pull {incomplete.pull_id} could not be read"
            )

    def records(self) -> DataFrame:
        """Return the records from all reachable pages. Incomplete pulls keep the pages before the failure."""
        selected_ids = filter_reachable_pages(self.pages, self.stops).select(
            "response_id"
        )
        return extract_page_records(
            self.candidates.join(selected_ids, "response_id", "left_semi")
        )

    def audit(self) -> DataFrame:
        """Summarise each pull: outcome, pages and records read, total declared on page 1, and failed request count."""
        is_reachable = "page BETWEEN 1 AND last_page"
        return (
            salted_join(
                self.pages,
                self.stops,
                "pull_id",
                size="pages_requested",
                spread_by="page",
            )
            .groupBy("pull_id", "outcome")
            .agg(
                expr("max(last_page) AS pages_read"),
                expr(f"sum(IF({is_reachable}, records, 0)) AS records_read"),
                expr("max(IF(page = 1, total, NULL)) AS declared_total"),
                expr("try_subtract(declared_total, records_read) AS missing_records"),
                expr("sum(responses) AS responses"),
                expr("sum(failed_responses) AS failed_responses"),
            )
        )
