"""Fetch pages from the scrobbling API in Spark tasks.

The first round requests page 1 for every listener. The page counts in those responses are expanded into DataFrames
of the remaining requests, fetched in rounds of increasing size, so even a single very long history is distributed
across all tasks. Failed runs are excluded from later rounds.
"""

import http.client
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spinledger import schemas
from spinledger.functions.clock import to_timestamp_ntz
from spinledger.operators.joins import null_safe_join
from spinledger.operators.runs import PAGE_KEY, parse_pages
from spinledger.sources.pages import PagedSource
from spinledger.sources.scratch import Scratch

# The API method for listening history, its maximum page size, and the expected delay between requests.
METHOD = "user.getrecenttracks"
PAGE_SIZE = 200
PAUSE_SECONDS = 0.25

# Takes the endpoint and query parameters; returns (status, body), both None if there was no response.
Transport = Callable[[str, Mapping[str, str | int]], tuple[int | None, str | None]]

# A higher page count (over 20 million scrobbles) is implausible, so the run fails without further requests.
MAX_PAGES = 100_000

_RESPONSES_PER_BATCH = 100
_FETCH_ROUND_GROWTH_FACTOR = 16

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(
    endpoint: str, parameters: Mapping[str, str | int], timeout: float = 30
) -> tuple[int | None, str | None]:
    """Send a GET request (the default transport). Return failures, since an exception could leak the API key."""
    try:
        with urllib.request.urlopen(
            f"{endpoint}?{urllib.parse.urlencode(parameters)}", timeout=timeout
        ) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.reason
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """Rate-limited API client for use in Spark tasks.

    The API key is read from the executor's environment variable `key_variable` when a task starts, so it never
    appears in a query plan, a row or a serialised task. `pause_seconds` is the delay between requests per API key,
    so each connection multiplies it by the number of connections. Timeouts, rate limit responses and server
    errors are retried with exponential backoff, doubling the delay on each attempt.
    """

    endpoint: str
    key_variable: str = "SCROBBLE_API_KEY"
    page_size: int = PAGE_SIZE
    pause_seconds: float = PAUSE_SECONDS
    attempts: int = 3
    transport: Transport = http_get

    def parameters(self, request: Mapping) -> dict[str, str | int]:
        """Build the query parameters for one page, excluding the API key."""
        time_range = {"from": request["from_ts"], "to": request["to_ts"]}
        pagination = {"limit": self.page_size, "page": request["page_no"]}
        bounds = {name: seconds for name, seconds in time_range.items() if seconds}
        return {
            "method": METHOD,
            "format": "json",
            "user": request["user_name"],
            **pagination,
            **bounds,
        }

    def answer(
        self, batches: Iterator[pa.RecordBatch], connections: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Send the requests for one of `connections` parallel tasks and yield `schemas.API_PAGES` batches."""
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"the executors need the service key in {self.key_variable}"
            )
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH)
                statuses, bodies = zip(
                    *(
                        self._ask(request, api_key, connections)
                        for request in requests.to_pylist()
                    )
                )
                responses = requests.select(list(PAGE_KEY)).append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield responses.append_column("body", pa.array(bodies, pa.string()))

    def _ask(
        self, request: Mapping, api_key: str, connections: int
    ) -> tuple[int | None, str | None]:
        for attempt in range(self.attempts):
            status, body = self.transport(
                self.endpoint, {**self.parameters(request), "api_key": api_key}
            )
            time.sleep(self.pause_seconds * connections * 2**attempt)
            if status is not None and status != 429 and status < 500:
                break
        return status, body and body.replace(api_key, "[key]")


@dataclass(frozen=True)
class LivePages(PagedSource):
    """Fetches one run per row of `listeners`, using `connections` tasks that share the API rate limit.

    The run's start time (`run_at`, defaulting to now) is sent as the upper time bound, so scrobbles that arrive
    during the run cannot shift records between pages. Responses are checkpointed after about
    `requests_per_task` requests, which limits how many a failed task has to repeat.
    """

    listeners: DataFrame
    service: Service
    connections: int = 4
    run_at: datetime | None = None
    requests_per_task: int = 1000

    def pages(self, scratch: Scratch, bounds: DataFrame | None = None) -> DataFrame:
        return _fetch_all_pages(
            _build_runs(self.listeners, bounds, self.run_at),
            partial(self._fetch, scratch),
            scratch,
        )

    def _fetch(self, scratch: Scratch, requests: DataFrame) -> DataFrame:
        requests = scratch.keep(requests)
        num_buckets = (
            requests.count() // (self.connections * self.requests_per_task) + 1
        )
        fetch_partition = partial(self.service.answer, connections=self.connections)

        def fetch_bucket(bucket: int) -> DataFrame:
            bucket_requests = requests.filter(
                pmod(xxhash64(*PAGE_KEY), lit(num_buckets)) == bucket
            )
            partitioned = bucket_requests.repartition(
                self.connections, *PAGE_KEY
            ).sortWithinPartitions(*PAGE_KEY)
            return scratch.keep(
                partitioned.mapInArrow(fetch_partition, schemas.API_PAGES)
            )

        return reduce(DataFrame.union, map(fetch_bucket, range(num_buckets)))


@dataclass(frozen=True)
class ReplayedPages(PagedSource):
    """Replays the requests that `LivePages` would make against recorded `schemas.SERVICE_RESPONSES` rows.

    To simulate retries, each request gets its first recorded response that is not a transient failure.
    A request with no recorded response is treated as a timeout.
    """

    listeners: DataFrame
    responses: DataFrame
    run_at: datetime | None = None

    def pages(self, scratch: Scratch, bounds: DataFrame | None = None) -> DataFrame:
        return _fetch_all_pages(
            _build_runs(self.listeners, bounds, self.run_at),
            partial(self._fetch, scratch),
            scratch,
        )

    def _fetch(self, scratch: Scratch, requests: DataFrame) -> DataFrame:
        status = col("http_status")
        sort_key = struct(
            status.isNull() | (status == 429) | (status >= 500), "response_id"
        )
        candidates = null_safe_join(
            requests, self.responses, ["user_name", "from_ts", "page_no"], "left"
        )
        selected = candidates.groupBy(*PAGE_KEY).agg(
            min_by(struct(status, "body"), sort_key).alias("answer")
        )
        return scratch.keep(selected.select(*PAGE_KEY, "answer.*"))


def _build_runs(
    listeners: DataFrame, bounds: DataFrame | None, run_at: datetime | None
) -> DataFrame:
    run_ts = lit(int((run_at or datetime.now(UTC)).timestamp()))
    runs = listeners.select(
        "listener_id",
        "user_name",
        to_timestamp_ntz(run_ts).alias("run_at"),
        run_ts.alias("to_ts"),
    )
    if bounds is None:
        return runs.withColumn("from_ts", lit(None).cast("long"))
    return null_safe_join(runs, bounds, ["listener_id"], "left")


def _fetch_all_pages(
    runs: DataFrame, fetch: Callable[[DataFrame], DataFrame], scratch: Scratch
) -> DataFrame:
    """Fetch all pages for `runs`. `fetch` materializes its responses so that later steps don't repeat requests."""
    responses = fetch(runs.withColumn("page_no", lit(1)))
    last_page = 1
    multi_page = parse_pages(responses).filter(
        col("good") & col("total_pages").between(2, MAX_PAGES)
    )
    active_runs = scratch.keep(
        runs.join(
            multi_page.select("listener_id", col("total_pages").try_cast("int")),
            "listener_id",
        )
    )
    while not active_runs.isEmpty():
        page_numbers = sequence(
            lit(last_page + 1),
            least("total_pages", lit(last_page * _FETCH_ROUND_GROWTH_FACTOR)),
        )
        new_responses = fetch(active_runs.withColumn("page_no", explode(page_numbers)))
        responses = responses.unionByName(new_responses)
        last_page = last_page * _FETCH_ROUND_GROWTH_FACTOR
        active_runs = active_runs.filter(col("total_pages") > last_page)
        failed_pages = parse_pages(
            new_responses.join(active_runs, "listener_id", "left_semi")
        ).filter(~col("good"))
        active_runs = scratch.keep(
            active_runs.join(failed_pages, "listener_id", "left_anti")
        )
    return responses
