"""Test the live API source with mock transports. No network connections are opened, and the API key is fake."""

import io
import json
import os
import time
import urllib.error
from datetime import UTC, datetime
from unittest import mock

import pyarrow as pa
import pytest

from spinledger import schemas
from spinledger.plans.extract import ExtractReport, extract, read_landed_batches
from spinledger.sources.live import LivePages, Service, http_get
from tests import made_up
from tests.support import collect_sorted_rows

ENDPOINT = "https://scrobbles.invalid/2.0/"
API_KEY = "made-up-key"


def answers(client, *requests, connections=1):
    defaults = {
        "listener_id": 1,
        "run_at": 0,
        "page_no": 1,
        "user_name": "ann",
        "from_ts": None,
        "to_ts": 900,
    }
    batch = pa.RecordBatch.from_pylist(
        [{**defaults, **request} for request in requests]
    )
    with mock.patch.dict(os.environ, {client.key_variable: API_KEY}), mock.patch(
        "time.sleep"
    ) as sleep:
        rows = pa.Table.from_batches(
            client.answer(iter([batch]), connections)
        ).to_pylist()
    return [(row["http_status"], row["body"]) for row in rows], [
        call.args[0] for call in sleep.call_args_list
    ]


def test_requests_include_page_size_and_bounds_and_are_rate_limited():
    transport = mock.Mock(return_value=(200, "{}"))
    _, delays = answers(
        Service(ENDPOINT, transport=transport), {}, {"page_no": 2, "from_ts": 50}
    )
    base_params = {
        "method": "user.getrecenttracks",
        "format": "json",
        "api_key": API_KEY,
        "user": "ann",
        "limit": 200,
    }
    first, second = (call.args[1] for call in transport.call_args_list)
    assert first == {**base_params, "page": 1, "to": 900}
    assert second == {**base_params, "page": 2, "from": 50, "to": 900}
    assert delays == [0.25, 0.25]


def test_request_delay_scales_with_connection_count():
    assert answers(
        Service(ENDPOINT, transport=lambda *_: (200, "{}")), {}, {}, connections=4
    )[1] == [1.0, 1.0]


def test_retries_only_transient_failures_with_exponential_backoff():
    responses = [
        (None, None),
        (429, "Slow down"),
        (200, "{}"),
        (403, "No"),
        *[(503, "Down")] * 3,
    ]
    transport = mock.Mock(side_effect=responses)
    rows, delays = answers(Service(ENDPOINT, transport=transport), {}, {}, {})
    assert rows == [(200, "{}"), (403, "No"), (503, "Down")]
    assert delays == [0.25, 0.5, 1.0, 0.25, 0.25, 0.5, 1.0]


def test_api_key_is_required_and_redacted():
    client = Service(
        ENDPOINT, transport=lambda _, params: (403, f"{params['api_key']} is not known")
    )
    assert answers(client, {})[0] == [(403, "[key] is not known")]
    with mock.patch.dict(os.environ, clear=True), pytest.raises(
        RuntimeError, match=client.key_variable
    ):
        list(client.answer(iter([])))


def test_http_get_returns_errors_instead_of_raising():
    rate_limit_error = urllib.error.HTTPError(
        f"{ENDPOINT}?api_key={API_KEY}", 429, "Too Many Requests", None, None
    )
    response = io.BytesIO("é".encode())
    response.status = 200
    with mock.patch(
        "urllib.request.urlopen",
        side_effect=[response, rate_limit_error, TimeoutError()],
    ) as urlopen:
        results = [http_get(ENDPOINT, {"user": "a&b"}) for _ in range(3)]
    assert results == [(200, "é"), (429, "Too Many Requests"), (None, None)]
    assert urlopen.call_args.args == (f"{ENDPOINT}?user=a%26b",)


def test_tasks_fetch_all_pages_within_time_bounds(spark, landing, tmp_path):
    histories = {
        "long": range(1, 12),
        "known": range(1, 12),
        "silent": [],
        "broken": range(1, 9),
    }
    request_log = tmp_path / "requests"

    def fake_transport(_, params):
        with request_log.open("a") as log:
            log.write(f"{params['user']}:{params['page']}\n")
        if (params["user"], params["page"]) == ("broken", 2):
            return 404, "Gone"
        timestamps = [
            uts
            for uts in reversed(histories[params["user"]])
            if params.get("from", 0) < uts <= params["to"]
        ]
        page_timestamps = timestamps[
            (params["page"] - 1) * params["limit"] : params["page"] * params["limit"]
        ]
        pagination = {
            "totalPages": -(-len(timestamps) // params["limit"]),
            "total": len(timestamps),
        }
        return 200, json.dumps(
            {
                "recenttracks": {
                    "track": [{"date": {"uts": t}} for t in page_timestamps],
                    "@attr": pagination,
                }
            }
        )

    listeners = made_up.table(
        spark,
        schemas.LISTENERS,
        [(n, name, None, None) for n, name in enumerate(histories)],
    )
    client = Service(ENDPOINT, page_size=3, pause_seconds=0, transport=fake_transport)
    source = LivePages(
        listeners, client, connections=2, run_at=datetime.fromtimestamp(10, UTC)
    )
    with mock.patch.dict(
        spark.sparkContext.environment, {client.key_variable: API_KEY}
    ):
        report = extract(
            source,
            landing,
            made_up.table(spark, "listener_id bigint, from_ts bigint", [(1, 8)]),
        )

    assert report == ExtractReport(landed_runs=3, failed_runs=1)
    landed_df = read_landed_batches(landing.current()).selectExpr(
        "listener_id", "int(track.date.uts)"
    )
    assert collect_sorted_rows(landed_df) == [
        *((0, uts) for uts in range(1, 11)),
        (1, 9),
        (1, 10),
    ]
    page_counts = {"broken": 3, "known": 1, "long": 4, "silent": 1}
    assert sorted(request_log.read_text().split()) == [
        f"{user}:{n + 1}" for user in page_counts for n in range(page_counts[user])
    ]


def test_rate_limit_is_global_and_excessive_page_count_fails_only_its_run(
    spark, landing, tmp_path
):
    page_counts = {"absurd": 9_999_999_999, "breaks off": 5000, "fine": 20}
    request_log = tmp_path / "requests"

    def fake_transport(_, params):
        with request_log.open("a") as log:
            log.write(f"{time.time()}\n")
        if params["user"] == "breaks off" and params["page"] > 3:
            return 404, "Gone"
        pagination = {"totalPages": page_counts[params["user"]], "total": 20}
        return 200, json.dumps(
            {
                "recenttracks": {
                    "track": {"date": {"uts": params["page"]}},
                    "@attr": pagination,
                }
            }
        )

    listeners = made_up.table(
        spark,
        schemas.LISTENERS,
        [(n, name, None, None) for n, name in enumerate(page_counts)],
    )
    client = Service(ENDPOINT, pause_seconds=0.05, transport=fake_transport)
    with mock.patch.dict(
        spark.sparkContext.environment, {client.key_variable: API_KEY}
    ):
        report = extract(
            LivePages(listeners, client, connections=3, requests_per_task=6), landing
        )

    assert (
        report == ExtractReport(landed_runs=1, failed_runs=2)
        and read_landed_batches(landing.current()).count() == 20
    )
    request_times = sorted(map(float, request_log.read_text().split()))
    assert len(request_times) == 1 + 16 + 20
    assert all(
        later - earlier >= 3 * 0.05
        for earlier, later in zip(request_times, request_times[3:])
    )
