"""Tests for fetching paginated feeds. All feeds and URLs are fake, and no network requests are made."""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit

import pytest

from riskloom.sources.api_pages import IncompletePullError, ApiPulls
from riskloom.sources.feeds import collect_from_sources
from riskloom.sources.live_feed import FeedClient, HttpTransport, fetch_feeds
from tests.comparing import collect_sorted_rows


def make_fake_transport(**feeds: dict) -> HttpTransport:
    """Build a fake transport that serves the given feeds, keyed by hostname.

    Each feed sets ``pages`` (the actual page count) and optionally ``total_pages`` (the reported page count)
    and ``failures`` (the number of failed attempts for each page).
    """

    class FakeTransport(HttpTransport):
        def __init__(self):
            self.requests, self.pauses = [], []

        def get(self, url, timeout):
            self.requests.append((url, timeout))
            feed = feeds[urlsplit(url).netloc]
            page = int(dict(parse_qsl(urlsplit(url).query))["page"])
            attempt = self.requests.count((url, timeout))
            if attempt <= feed.get("failures", {}).get(page, 0):
                return [(503, "{}"), (200, '{"results": ['), (None, None)][attempt - 1]
            envelope = {
                "total_pages": feed.get("total_pages"),
                "has_more": page < feed["pages"],
            }
            return 200, json.dumps(envelope | {"results": [{"event_id": f"P{page}"}]})

        def pause(self, seconds):
            self.pauses.append(seconds)

    return FakeTransport()


def test_page_is_attempted_three_times_with_increasing_backoff():
    transport = make_fake_transport(feed={"pages": 5, "failures": {1: 2, 2: 3}})
    log = list(FeedClient(transport=transport).fetch_range("http://feed/", 1, 9))
    assert [(entry["page"], entry["attempt"]) for entry in log] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert transport.pauses == [1, 2, 1, 2]
    assert transport.requests[0] == ("http://feed/api/v1/events?page=1&page_size=50", 5)


def test_fetches_all_pages_regardless_of_reported_total(spark, tmp_path):
    feeds = {
        "honest": {"pages": 11, "total_pages": 11, "failures": {1: 1, 7: 2}},
        "silent": {"pages": 11},
        "modest": {"pages": 11, "total_pages": 4},
        "boastful": {"pages": 5, "total_pages": 11},
        "single": {"pages": 1, "total_pages": 1},
        "broken": {"pages": 11, "total_pages": 11, "failures": {6: 3}},
        "down": {"pages": 11, "failures": {1: 3}},
    }
    endpoints = spark.createDataFrame(
        [(name, f"http://{name}") for name in feeds], "pull_id string, base_url string"
    )
    log = fetch_feeds(
        endpoints,
        str(tmp_path),
        FeedClient(transport=make_fake_transport(**feeds)),
        connections=2,
        pages_per_range=3,
    )
    page_counts = {
        "honest": 11,
        "silent": 11,
        "modest": 11,
        "boastful": 5,
        "single": 1,
        "broken": 5,
    }
    expected = [
        (name, page, f"P{page}")
        for name, last_page in page_counts.items()
        for page in range(1, last_page + 1)
    ]
    assert collect_sorted_rows(
        ApiPulls(log).records(), "pull_id", "page", "event_id"
    ) == sorted(expected)
    assert log.filter("pull_id = 'honest'").count() == 11 + 3


@pytest.mark.parametrize(
    ("failures", "event_ids"),
    [({}, ["P1", "P2"]), ({2: 3}, ["P1"]), ({1: 3}, ["saved"])],
)
def test_falls_back_to_snapshot_only_when_api_is_unreachable(
    spark, tmp_path, failures, event_ids
):
    (tmp_path / "saved.json").write_text('[{"event_id": "saved"}]')
    client = FeedClient(
        transport=make_fake_transport(feed={"pages": 2, "failures": failures})
    )
    records = collect_from_sources(
        spark, f"{tmp_path}/run", "http://feed", f"{tmp_path}/saved.json", client=client
    )
    assert collect_sorted_rows(records, "event_id") == [
        (event_id,) for event_id in event_ids
    ]


def test_keeps_page_that_succeeds_on_fourth_of_five_attempts(spark, tmp_path):
    client = FeedClient(
        attempts=5, transport=make_fake_transport(feed={"pages": 3, "failures": {2: 3}})
    )
    records = collect_from_sources(spark, str(tmp_path), "http://feed", client=client)
    assert collect_sorted_rows(records, "event_id") == [("P1",), ("P2",), ("P3",)]


def test_feed_without_total_pages_uses_one_task_per_allowed_connection(spark, tmp_path):
    client = FeedClient(
        connections=3, transport=make_fake_transport(feed={"pages": 100})
    )
    log = fetch_feeds(
        spark.sql("SELECT 1 AS pull_id, 'http://feed' AS base_url"),
        str(tmp_path),
        client,
        8,
    )
    task_count = (
        log.filter("page BETWEEN 2 AND 61")
        .selectExpr("count(DISTINCT shiftright(response_id, 33))")
        .first()[0]
    )
    assert task_count == 3 and log.count() <= 102
    assert ApiPulls(log).records().count() == 100


def test_respects_retry_after_header(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", {"Retry-After": "7"}, None)

    delays = []
    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    monkeypatch.setattr(HttpTransport, "pause", delays.append)
    assert len(list(FeedClient().fetch_range("http://feed", 1, 9))) == 3
    assert delays == [7, 7]


def test_strict_mode_raises_on_missing_pages(spark, tmp_path):
    client = FeedClient(
        transport=make_fake_transport(feed={"pages": 3, "failures": {2: 3}})
    )
    with pytest.raises(IncompletePullError, match="page 2"):
        collect_from_sources(
            spark, str(tmp_path), "http://feed", client=client, strict=True
        )
    assert not (tmp_path / "raw_records").exists()


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, (200, "é")),
        (
            urllib.error.HTTPError("http://feed", 429, "slow down", None, None),
            (429, None),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("refused"), (None, None)),
    ],
)
def test_transport_returns_http_failures_instead_of_raising(
    monkeypatch, failure, answer
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if failure:
            raise failure
        return FakeResponse("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpTransport().get("http://feed", 5) == answer
