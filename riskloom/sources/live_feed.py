"""Fetch paginated feeds on the executors and record every request in a response log.

A feed is fetched in waves of increasing size, each split into a few page ranges that are read in parallel, until a page
fails or reports no more pages. A live feed can change between reads, so each response is persisted before downstream
processing. The stored log is then read like any other response log, with ``riskloom.sources.api_pages.ApiPulls``.
"""

import http.client
import itertools
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.api_pages import MAX_ATTEMPTS, parse_responses
from riskloom.storage.scratch import materialize, write_table
from riskloom.storage.shipping import ship_library

# Path of the paginated endpoint, relative to a feed's base URL.
EVENTS_PATH = "/api/v1/events"
_RESPONSE_DDL = (
    "page int, attempt int, requested_at timestamp, http_status int, body string"
)
_RESPONSES_PER_BATCH = 256
_WAVE_GROWTH_FACTOR = 4
_MAX_WAIT_SECONDS = 300


class HttpTransport:
    """Plain HTTP transport. Subclass it to add authentication or to serve responses from another source."""

    # Delay in seconds requested by the last response's Retry-After header.
    retry_after = 0.0

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None]:
        """Send a GET request and return its status and body; both are ``None`` on a timeout or connection error."""
        self.retry_after = 0.0
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            self.retry_after = _parse_retry_after(
                (error.headers or {}).get("Retry-After", "")
            )
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    def pause(self, seconds: float) -> None:
        """Wait before the next attempt."""
        time.sleep(seconds)


@dataclass(frozen=True)
class FeedClient:
    """Client for a paginated feed, limited to ``connections`` concurrent requests.

    The retry delay is ``backoff_seconds`` times the failed attempt's number, or ``Retry-After`` if that is longer.
    """

    page_size: int = 50
    timeout_seconds: float = 5.0
    attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0
    transport: HttpTransport = field(default_factory=HttpTransport)
    connections: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.page_size, self.timeout_seconds, self.attempts, self.connections)
            <= 0
        ):
            raise ValueError(
                "page size, timeout, attempts and connections must be positive"
            )

    def fetch_range(
        self, base_url: str, first_page: int, last_page: int
    ) -> Iterator[dict]:
        """Yield a log record per request in the page range, stopping after a page that fails or reports no more pages."""
        for page in range(first_page, last_page + 1):
            url = f"{base_url.rstrip('/')}{EVENTS_PATH}?page={page}&page_size={self.page_size}"
            envelope = None
            for attempt in range(1, self.attempts + 1):
                if attempt > 1:
                    self.transport.pause(
                        max(
                            self.backoff_seconds * (attempt - 1),
                            self.transport.retry_after,
                        )
                    )
                sent_at = datetime.now(UTC)
                status, body = self.transport.get(url, self.timeout_seconds)
                yield {
                    "page": page,
                    "attempt": attempt,
                    "requested_at": sent_at,
                    "http_status": status,
                    "body": body,
                }
                if (envelope := _parse_envelope(status, body)) is not None:
                    break
            if envelope is None or envelope.get("has_more") is not True:
                return


def fetch_feeds(
    feeds_df: DataFrame,
    landing_dir: str,
    client: FeedClient | None = None,
    connections: int | None = None,
    pages_per_range: int = 20,
) -> DataFrame:
    """Pull every feed once and return the persisted log of all requests, with the columns of ``api_responses``.

    Args:
        feeds_df: One row per feed, with ``pull_id`` and ``base_url``.
        landing_dir: Directory the log is written to.
        client: Page size, timeout, retries, connections per feed and transport.
        connections: Maximum concurrent requests across all feeds. Defaults to one per cluster core.
        pages_per_range: Number of pages each connection reads in the first wave after page 1.
    """
    client = client or FeedClient()
    connections = connections or feeds_df.sparkSession.sparkContext.defaultParallelism
    ship_library(feeds_df.sparkSession)
    waves = []
    ranges_df = feeds_df.selectExpr(
        "pull_id", "base_url", "1L AS first_page", "1L AS last_page"
    )
    while not (waves and ranges_df.isEmpty()):
        waves.append(
            _fetch_and_store(
                ranges_df,
                client,
                connections,
                f"{landing_dir}/wave_{len(waves)}",
                len(waves),
            )
        )
        ranges_df = materialize(
            _plan_next_ranges(
                ranges_df, waves[-1], client.connections, pages_per_range
            ),
            "ranges",
        )
    return reduce(DataFrame.unionByName, waves)


def _plan_next_ranges(
    ranges_df: DataFrame,
    responses_df: DataFrame,
    connections: int,
    pages_per_range: int,
) -> DataFrame:
    """Return the next wave's page ranges for each feed whose pages so far all succeeded and reported ``has_more``.

    A wave is capped at ``total_pages`` if that falls within it, so a missing or incorrect total costs at most one
    extra request per connection and loses no data.
    """
    requested_df = ranges_df.groupBy("pull_id", "base_url").agg(
        expr("max(last_page) AS done"), expr("sum(last_page - first_page + 1) AS pages")
    )
    has_more_df = (
        parse_responses(responses_df)
        .where("good AND has_more")
        .groupBy("pull_id")
        .agg(
            expr("count(*) AS pages"),
            expr("max(from_json(body, 'total_pages long').total_pages) AS total"),
        )
    )
    max_page_sql = f"greatest(done * {_WAVE_GROWTH_FACTOR}, done + {connections * pages_per_range})"
    return (
        requested_df.join(has_more_df, ["pull_id", "pages"])
        .selectExpr(
            "*", f"least({max_page_sql}, IF(total > done, total, NULL)) AS last"
        )
        .selectExpr("*", f"ceil((last - done) / {connections}) AS length")
        .selectExpr("*", "explode(sequence(done + 1, last, length)) AS first_page")
        .selectExpr(
            "pull_id",
            "base_url",
            "first_page",
            "least(first_page + length - 1, last) AS last_page",
        )
    )


def _fetch_and_store(
    ranges_df: DataFrame, client: FeedClient, connections: int, path: str, wave: int
) -> DataFrame:
    schema = StructType(
        [ranges_df.schema["pull_id"], *StructType.fromDDL(_RESPONSE_DDL)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            {"pull_id": row["pull_id"], **response}
            for batch in batches
            for row in batch.to_pylist()
            for response in client.fetch_range(
                row["base_url"], row["first_page"], row["last_page"]
            )
        )
        for chunk in itertools.batched(responses, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    responses_df = (
        ranges_df.repartition(connections)
        .sortWithinPartitions("pull_id", "first_page")
        .mapInArrow(fetch_partition, schema)
    )
    return write_table(
        responses_df.selectExpr(
            f"{wave << 48} + monotonically_increasing_id() AS response_id", "*"
        ),
        path,
    )


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header, given as seconds or an HTTP date, into a capped delay in seconds."""
    try:
        if retry_after.isdigit():
            seconds = int(retry_after)
        else:
            seconds = parsedate_to_datetime(retry_after).timestamp() - time.time()
    except ValueError:
        return 0.0
    return min(max(seconds, 0), _MAX_WAIT_SECONDS)


def _parse_envelope(status: int | None, body: str | None) -> dict | None:
    if status != 200 or body is None:
        return None
    try:
        document = json.loads(body)
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None
