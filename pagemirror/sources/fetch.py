"""Fetch pages from the live API or replay them from a response log."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemirror.config import PAGE_KEY, PROJECTS, Layout
from pagemirror.operators.envelopes import validate_responses
from pagemirror.runtime.paths import StoragePath
from pagemirror.runtime.scratch import materialise
from pagemirror.sources.landing import PageFiles, iter_small_batches

# Retry each page up to twice, five seconds apart, with four concurrent requests.
MAX_TRIES = 3
RETRY_PAUSE_SECONDS = 5.0
CONCURRENCY = 4

_OUTCOME_COLUMNS = ["attempt", "fetch_error", "page_count"]
_RESPONSE_SCHEMA = (
    "run_id bigint, listing_id bigint, page_nr int, http_status int, body string"
)

Response = tuple[int | None, str | None]


class PageSource(Protocol):
    def tries(
        self,
        pages: DataFrame,
        max_tries: int,
        layout: Layout,
        receipts: StoragePath | None = None,
    ) -> DataFrame:
        """Return validated responses (see `validate_responses`) for up to `max_tries` per page.

        Sources that send requests persist each response as soon as it arrives, as `PageFiles`
        under `receipts/<attempt>`.
        """


def fetch_pages(
    pages: DataFrame,
    source: PageSource,
    layout: Layout = PROJECTS,
    max_tries: int = MAX_TRIES,
) -> DataFrame:
    """Fetch each page and add `fetched`, `tries`, `fetch_error`, `page_count` and `body`.

    Uses the first valid response. If every attempt fails, the page is returned with the error from
    its last attempt, so it does not block other pages.
    """
    return with_outcomes(pages, source.tries(pages, max_tries, layout), max_tries)


def with_outcomes(
    pages: DataFrame, attempts: DataFrame, max_tries: int = MAX_TRIES
) -> DataFrame:
    """Add the `fetch_pages` outcome columns using already completed attempts."""
    is_terminal = F.col("fetch_error").isNull() | (F.col("attempt") == max_tries)
    # Aggregate the body separately so it isn't sorted or shuffled if the caller drops it.
    outcomes = (
        attempts.where(is_terminal)
        .groupBy(PAGE_KEY)
        .agg(
            F.min_by(F.struct(*_OUTCOME_COLUMNS), "attempt").alias("outcome"),
            F.min_by("body", "attempt").alias("outcome_body"),
        )
    )
    outcome = F.col("outcome")
    error = F.when(outcome.isNull(), "network").otherwise(outcome["fetch_error"])
    # Force a sort-merge join: bodies compress so well that Spark might otherwise broadcast them.
    return pages.join(outcomes.hint("merge"), PAGE_KEY, "left").select(
        *pages.columns,
        error.isNull().alias("fetched"),
        F.coalesce(outcome["attempt"], F.lit(max_tries)).alias("tries"),
        error.alias("fetch_error"),
        F.when(error.isNull(), outcome["page_count"]).alias("page_count"),
        F.when(error.isNull(), F.col("outcome_body")).alias("body"),
    )


@dataclass(frozen=True)
class ReplaySource:
    """Replays all pages with a single join to a request log, preserving attempt numbers."""

    responses: DataFrame

    def tries(
        self,
        pages: DataFrame,
        max_tries: int,
        layout: Layout,
        receipts: StoragePath | None = None,
    ) -> DataFrame:
        attempts = self.responses.where(F.col("attempt").between(1, max_tries))
        return validate_responses(
            attempts.join(pages.select(PAGE_KEY), PAGE_KEY, "left_semi"), layout
        )


def http_get(url: str, page_nr: int, timeout_seconds: float) -> Response:
    """Return the status and body of `GET <url>?page=<page_nr>`, or (None, None) if no response."""
    page_url = f"{url}{'&' if '?' in url else '?'}page={page_nr}"
    try:
        with request.urlopen(page_url, timeout=timeout_seconds) as response:
            status, content = response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None
    try:
        return status, content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return status, None


class RequestSource(ABC):
    """Base class for sources that send one request per page.

    Each attempt is one Spark job of `concurrency` tasks, each with one request in flight. A task
    persists each response before sending its next request, so an interruption loses only in-flight
    pages and a retried task requests only the pages it has not yet received.
    """

    def __init__(
        self, send: Callable[[dict], Response], concurrency: int, pause_seconds: float
    ):
        self._send = send
        self._concurrency = concurrency
        self._pause_seconds = pause_seconds

    @abstractmethod
    def requests(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Return each page's key and the columns that `send` needs for this attempt."""

    def tries(
        self,
        pages: DataFrame,
        max_tries: int,
        layout: Layout,
        receipts: StoragePath | None = None,
    ) -> DataFrame:
        pending, attempt_dfs = pages, []
        for attempt in range(1, max_tries + 1):
            send = partial(
                _send_requests,
                self._send,
                receipts and PageFiles(receipts / str(attempt)),
            )
            requests = self.requests(pending, attempt).repartition(self._concurrency)
            responses = requests.mapInArrow(send, _RESPONSE_SCHEMA)
            validated = materialise(validate_responses(responses, layout))
            attempt_dfs.append(validated.withColumn("attempt", F.lit(attempt)))
            failed = validated.dropna(subset="fetch_error")
            if attempt == max_tries or failed.isEmpty():
                break
            pending = pages.join(failed, PAGE_KEY, "left_semi")
            time.sleep(self._pause_seconds)
        return reduce(DataFrame.unionByName, attempt_dfs)


class HttpSource(RequestSource):
    """Fetches each page from the live API using its `url` column."""

    def __init__(
        self,
        concurrency: int = CONCURRENCY,
        retry_pause_seconds: float = RETRY_PAUSE_SECONDS,
        timeout_seconds: float = 30.0,
        get: Callable[[str, int, float], Response] = http_get,
    ):
        def send(page: dict) -> Response:
            return get(page["url"], page["page_nr"], timeout_seconds)

        super().__init__(send, concurrency, retry_pause_seconds)

    def requests(self, pages: DataFrame, attempt: int) -> DataFrame:
        return pages.select(*PAGE_KEY, "url")


def _send_requests(
    send: Callable[[dict], Response],
    receipts: PageFiles | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def fetch_with_cache(page: dict) -> Response:
        if receipts and (body := receipts.get(page)) is not None:
            return HTTPStatus.OK, body
        status, body = send(page)
        if receipts and body and status is not None and status < HTTPStatus.BAD_REQUEST:
            receipts.put(page, body)
        return status, body

    for batch in iter_small_batches(batches):
        statuses, bodies = zip(*map(fetch_with_cache, batch.to_pylist()))
        batch = batch.select(PAGE_KEY).append_column(
            "http_status", pa.array(statuses, pa.int32())
        )
        yield batch.append_column("body", pa.array(bodies, pa.string()))
