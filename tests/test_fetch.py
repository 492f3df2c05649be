"""Tests for page fetching. API responses are stubbed, so no test opens a connection."""

import io
import time
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from pagemirror.errors import FetchError
from pagemirror.plans.ingest import ingest
from pagemirror.plans.landing import land_pages, recover_pages
from pagemirror.sources import fetch
from pagemirror.sources.fetch import HttpSource, ReplaySource, fetch_pages, http_get
from tests.builders import listing, page, record, response, collect_sorted_rows, table

VALID_BODY = page(pages=4)
OUTCOME_COLUMNS = ("page_nr", "fetched", "tries", "fetch_error", "body")


def create_manifest_df(spark, n_pages):
    return spark.range(1, n_pages + 1).select(
        *(F.lit(1).cast("long").alias(name) for name in ("run_id", "listing_id")),
        F.col("id").cast("int").alias("page_nr"),
        F.lit("api.example").alias("host"),
        F.lit("https://api.example/items").alias("url"),
    )


def make_http_get_stub(log_dir: Path, responses: dict[int, list[tuple]]):
    """Build an `http_get` stub that returns each page's responses in order and logs timings."""

    def get(url, page_nr, timeout_seconds):
        start_time = time.monotonic()
        time.sleep(0.02)
        log_path = log_dir / str(page_nr)
        with log_path.open("a") as log_file:
            log_file.write(f"{start_time} {time.monotonic()}\n")
        return responses[page_nr][len(log_path.read_text().splitlines()) - 1]

    return get


def count_requests_per_page(log_dir: Path) -> dict[int, int]:
    return {
        int(path.name): len(path.read_text().splitlines()) for path in log_dir.iterdir()
    }


def test_replay_stops_after_first_success_or_three_attempts(spark):
    responses = [
        response(1, 1, VALID_BODY),
        response(1, 1, VALID_BODY),
        response(1, 1, page(pages=9), attempt=2),
        response(1, 2, VALID_BODY, attempt=3),
        response(1, 3, VALID_BODY, attempt=3, status=503),
        response(1, 3, VALID_BODY, attempt=4),
        response(1, 4, "<html>"),
        response(1, 5, "<html>", attempt=3),
        response(2, 6, VALID_BODY),
    ]
    fetched_df = fetch_pages(
        create_manifest_df(spark, 6),
        ReplaySource(table(spark, "api_responses", responses)),
    )
    assert collect_sorted_rows(fetched_df, *OUTCOME_COLUMNS) == [
        (1, True, 1, None, VALID_BODY),
        (2, True, 3, None, VALID_BODY),
        (3, False, 3, "http", None),
        (4, False, 3, "network", None),
        (5, False, 3, "invalid_json", None),
        (6, False, 3, "network", None),
    ]


def test_http_fetch_retries_only_failed_pages_after_delay_and_is_not_recomputed(
    spark, tmp_path
):
    responses = {
        1: [(200, VALID_BODY)],
        2: [(None, None), (200, "{}"), (200, VALID_BODY)],
        3: [(200, ""), (429, None), (500, VALID_BODY)],
    }
    with mock.patch.object(fetch, "time") as mock_time:
        fetched_df = fetch_pages(
            create_manifest_df(spark, 3),
            HttpSource(get=make_http_get_stub(tmp_path, responses)),
        )
    assert mock_time.sleep.call_args_list == [mock.call(5.0)] * 2
    for _ in range(2):
        assert collect_sorted_rows(fetched_df, *OUTCOME_COLUMNS) == [
            (1, True, 1, None, VALID_BODY),
            (2, True, 3, None, VALID_BODY),
            (3, False, 3, "http", None),
        ]
    assert count_requests_per_page(tmp_path) == {1: 1, 2: 3, 3: 3}


def test_resumed_http_run_requests_only_page_count_and_missing_page(
    spark, prod, tmp_path_factory
):
    ok_responses = {
        page_nr: (200, page(record(page_nr), pages=3)) for page_nr in (1, 2, 3)
    }
    responses = {
        1: [ok_responses[1]] * 3,
        2: [ok_responses[2]],
        3: [(503, None)] * 3 + [ok_responses[3]],
    }
    log_dir = tmp_path_factory.mktemp("requests")
    source = HttpSource(
        retry_pause_seconds=0, get=make_http_get_stub(log_dir, responses)
    )
    listings_df = table(spark, "listings", [listing(1)])

    with pytest.raises(FetchError):
        ingest(prod, 1, listings_df, source)
    assert count_requests_per_page(log_dir) == {1: 2, 2: 1, 3: 3}
    assert ingest(prod, 1, listings_df, source).base.n_rows == 3
    assert count_requests_per_page(log_dir) == {1: 3, 2: 1, 3: 4}


def test_restart_after_crash_recovers_fetched_pages_and_requests_only_missing_pages(
    spark, prod, tmp_path_factory
):
    log_dir = tmp_path_factory.mktemp("requests")
    stub_get = make_http_get_stub(
        log_dir, dict.fromkeys(range(1, 21), [(200, VALID_BODY)])
    )

    def failing_get(url, page_nr, timeout_seconds):
        if len(list(log_dir.iterdir())) >= 12:
            raise RuntimeError("made-up crash")
        return stub_get(url, page_nr, timeout_seconds)

    with pytest.raises(Exception, match="made-up crash"):
        land_pages(
            prod,
            1,
            create_manifest_df(spark, 20),
            HttpSource(concurrency=1, get=failing_get),
        )
    recover_pages(prod, 1, create_manifest_df(spark, 20))
    fetched_pages = sorted(count_requests_per_page(log_dir))
    assert collect_sorted_rows(prod.landing.read(), "page_nr", "body") == [
        (page_nr, VALID_BODY) for page_nr in fetched_pages
    ]

    assert (
        land_pages(
            prod, 1, create_manifest_df(spark, 20), HttpSource(get=stub_get)
        ).n_fetched
        == 8
    )
    assert count_requests_per_page(log_dir) == dict.fromkeys(range(1, 21), 1)
    assert prod.landing.read().count() == 20
    assert len(prod.receipts(1).names()) == 1


def test_interrupt_before_retry_keeps_valid_pages_and_discards_invalid_pages(
    spark, prod, tmp_path_factory
):
    log_dir = tmp_path_factory.mktemp("requests")
    responses = {
        1: [(200, VALID_BODY)],
        2: [(200, "<html>"), (200, VALID_BODY)],
        3: [(500, VALID_BODY), (200, VALID_BODY)],
    }
    source = HttpSource(get=make_http_get_stub(log_dir, responses))
    with mock.patch.object(fetch, "time") as mock_time, pytest.raises(
        KeyboardInterrupt
    ):
        mock_time.sleep.side_effect = KeyboardInterrupt
        land_pages(prod, 1, create_manifest_df(spark, 3), source)
    land_pages(prod, 1, create_manifest_df(spark, 3), source)
    assert count_requests_per_page(log_dir) == {1: 1, 2: 2, 3: 2}
    assert collect_sorted_rows(prod.landing.read(), "page_nr", "body") == [
        (page_nr, VALID_BODY) for page_nr in responses
    ]


def test_requests_respect_concurrency_limit(spark, tmp_path):
    stub_get = make_http_get_stub(
        tmp_path, dict.fromkeys(range(1, 41), [(200, VALID_BODY)])
    )
    assert (
        fetch_pages(
            create_manifest_df(spark, 40), HttpSource(concurrency=2, get=stub_get)
        ).count()
        == 40
    )
    intervals = [
        tuple(map(float, path.read_text().split())) for path in tmp_path.iterdir()
    ]
    assert (
        max(sum(start <= t < end for start, end in intervals) for t, _ in intervals)
        <= 2
    )


@pytest.mark.parametrize(
    "url, address",
    [
        ("https://a.example/x", "https://a.example/x?page=2"),
        ("https://a.example/x?q=1", "https://a.example/x?q=1&page=2"),
    ],
)
def test_http_get_passes_page_number_and_timeout(url, address):
    stub_response = io.BytesIO("é".encode())
    stub_response.status = 200
    with mock.patch.object(
        fetch.request, "urlopen", return_value=stub_response
    ) as mock_urlopen:
        assert http_get(url, 2, 1.5) == (200, "é")
    mock_urlopen.assert_called_once_with(address, timeout=1.5)


@pytest.mark.parametrize(
    "error, status",
    [
        (HTTPError("", 404, "", None, None), 404),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_http_get_returns_failure_instead_of_raising(error, status):
    with mock.patch.object(fetch.request, "urlopen", side_effect=error):
        assert http_get("https://a.example", 1, 1) == (status, None)
