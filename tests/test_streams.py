import dataclasses
import random
from collections import defaultdict
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from spinledger import schemas
from spinledger.operators import sessions
from spinledger.plans import transform
from spinledger.plans.export_load import REJECTED_DELIVERIES, raw_exports
from spinledger.plans.scrobble_load import REJECTED_BATCHES
from spinledger.plans.transform import read_model, find_stale_models
from spinledger.queries import streams_sql
from spinledger.queries.inputs import create_seeded_warehouse
from spinledger.session import session_settings
from spinledger.sources.files import HadoopFileSystem
from spinledger.streaming import activity, loads, now_playing
from spinledger.streaming.runner import write_to_inbox
from tests import made_up
from tests.made_up import (
    at,
    make_batch,
    make_delivery,
    listen,
    page,
    make_page_body,
    record,
    make_scrobble,
    seconds,
)
from tests.support import (
    assert_matches_sql,
    failing,
    get_file_mtimes,
    collect_sorted_rows,
    count_shuffled_rows,
    rows_shuffled_with,
    count_rows_written,
)


def artists(version):
    return read_model(version, schemas.TOP_ARTISTS)


# Each case is (job, result reader, input table, number of leading key columns). Rows that share a key
# arrive in the same batch. None means that the rows must also arrive in order.
CASES = {
    "incremental_refresh": (
        loads.INCREMENTAL_REFRESH,
        artists,
        "landed_scrobbles",
        None,
    ),
    "hourly_activity": (
        activity.HOURLY_ACTIVITY,
        activity.hourly_activity,
        "landed_scrobbles",
        None,
    ),
    "export_refresh": (loads.EXPORT_REFRESH, loads.export_status, "export_files", 2),
    "extract_runs": (loads.EXTRACT_RUNS, loads.released_runs, "api_pages", 0),
    "distinct_scrobbles": (
        activity.DISTINCT_SCROBBLES,
        activity.distinct_scrobbles,
        "landed_scrobbles",
        0,
    ),
    "trending_artists": (
        activity.TRENDING_ARTISTS,
        activity.trending_artists,
        "landed_scrobbles",
        0,
    ),
    "sessions": (activity.SESSIONS, activity.SESSION_TABLE.read, "landed_scrobbles", 0),
    "now_playing": (
        now_playing.NOW_PLAYING,
        now_playing.LISTENER_STATES.read,
        "landed_scrobbles",
        0,
    ),
    "now_playing_outcomes": (
        now_playing.NOW_PLAYING_OUTCOMES,
        now_playing.ENTRY_OUTCOMES.read,
        "landed_scrobbles",
        0,
    ),
}


def split_into_two_batches(rows, num_key_columns):
    groups = defaultdict(list)
    for index, row in enumerate(rows):
        groups[
            row[: 2 if num_key_columns is None else num_key_columns] or index
        ].append(row)
    ordered_groups = sorted(groups.values(), key=lambda group: group[0][1])
    if num_key_columns is not None:
        random.Random(1).shuffle(ordered_groups)
    midpoint = len(ordered_groups) // 2
    return [
        [row for group in half for row in group]
        for half in (ordered_groups[:midpoint], ordered_groups[midpoint:])
    ]


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def send(spark, inbox):
    def send_batch(*timestamps):
        write_to_inbox(
            made_up.table(
                spark,
                schemas.LANDED_SCROBBLES,
                make_batch(1, "2025-04-01", *map(record, timestamps)),
            ),
            inbox,
        )

    return send_batch


def ingest_batch(job, inbox, warehouse, rows):
    write_to_inbox(made_up.table(warehouse.spark, job.schema, rows), inbox)
    job.take_in(inbox, warehouse)


@pytest.mark.parametrize("name", CASES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_tables, inbox, name
):
    job, read_result, input_table, num_key_columns = CASES[name]
    warehouse = create_seeded_warehouse(spark, awkward_tables)
    for rows, after_commit in zip(
        split_into_two_batches(made_up.awkward_tables()[input_table], num_key_columns),
        (True, False),
    ):
        write_to_inbox(made_up.table(spark, job.schema, rows), inbox)
        with failing(
            HadoopFileSystem, "create_text", afterwards=after_commit
        ), pytest.raises(StreamingQueryException):
            job.take_in(inbox, warehouse)
    job.catch_up(inbox, warehouse)
    assert_matches_sql(
        read_result(warehouse.current()),
        getattr(streams_sql, f"STREAM_{name.upper()}"),
        awkward_tables,
    )


def test_late_scrobble_merges_two_sessions_in_running_stream(warehouse, inbox, send):
    send(1000, 4600, 9000)
    query = dataclasses.replace(activity.SESSIONS, settle_every=2).watch(
        inbox, warehouse, "0 seconds"
    )
    try:
        query.processAllAvailable()
        assert activity.SESSION_TABLE.read(warehouse.current()).count() == 3
        send(2800, 500, 9000)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(activity.SESSION_TABLE.name)) == [
        (1, 500, 4600, 4),
        (1, 9000, 9000, 1),
    ]


def test_streaming_refresh_updates_models_after_every_trigger(warehouse, inbox, send):
    def process_and_collect_artist_mart():
        query.processAllAvailable()
        assert find_stale_models(warehouse.current()) == []
        return collect_sorted_rows(
            artists(warehouse.current()).select("play_count", "days_listened")
        )

    send(1000)
    query = loads.INCREMENTAL_REFRESH.watch(inbox, warehouse, "0 seconds")
    try:
        assert process_and_collect_artist_mart() == [(1, 1)]
        send(1000, 2000, 200_000)
        assert process_and_collect_artist_mart() == [(3, 2)]
    finally:
        query.stop()


def test_rejects_checkpoint_older_than_tables(warehouse, inbox, send):
    with warehouse.change() as transaction:
        transaction.notes["last_trigger_of_distinct_scrobbles"] = 5
    send(1000)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        activity.DISTINCT_SCROBBLES.catch_up(inbox, warehouse)


def test_quarantines_scrobbles_only_if_first_arrival_is_late(warehouse, inbox):
    cutoff_ts = seconds("2025-04-01 10:00")
    future_ts = seconds("2031-01-01 00:00")
    first_batch = make_batch(
        1,
        "2025-04-04 10:00",
        record(cutoff_ts),
        record(cutoff_ts - 1),
        record(future_ts),
    )
    second_batch = make_batch(
        1,
        "2025-04-04 10:30",
        record(cutoff_ts),
        record(cutoff_ts - 1),
        record(cutoff_ts + 1800),
    )
    second_batch += make_batch(2, "2025-04-04 10:30", record(cutoff_ts + 1800))
    for rows in (first_batch, second_batch):
        ingest_batch(activity.HOURLY_ACTIVITY, inbox, warehouse, rows)
    hourly_df = activity.hourly_activity(warehouse.current())
    late_df = warehouse.read(activity.LATE_SCROBBLES)
    assert collect_sorted_rows(hourly_df) == [
        (at("2025-04-01 10:00"), 3, 2),
        (at("2031-01-01"), 1, 1),
    ]
    assert collect_sorted_rows(late_df) == [
        (1, cutoff_ts - 1, "Alder", "Intro", at("2025-04-04 10:00"))
    ]


def test_newer_delivery_applies_immediately_and_older_delivery_is_ignored(
    warehouse, inbox
):
    deliveries = [
        (make_delivery(1, "2025-04-02", [listen(track="Second")]), ["Second"]),
        (
            make_delivery(1, "2025-04-01", [listen(track="First")])
            + make_delivery(1, "2025-04-09", "[{"),
            ["Second"],
        ),
        (make_delivery(1, "2025-04-03", []), []),
    ]
    for rows, expected_tracks in deliveries:
        ingest_batch(loads.EXPORT_REFRESH, inbox, warehouse, rows)
        assert [
            row.track_name for row in raw_exports(warehouse.current()).collect()
        ] == expected_tracks
    assert collect_sorted_rows(
        warehouse.read(REJECTED_DELIVERIES).select("received_at", "body")
    ) == [(at("2025-04-09"), "[{")]


def test_refresh_updates_marts_and_compacts_raw_table_between_triggers(
    warehouse, inbox
):
    with mock.patch.object(transform, "MOST_FOLDERS", 2):
        for expected_count, ts in enumerate((1000, 2000, 3000), 1):
            ingest_batch(
                loads.INCREMENTAL_REFRESH,
                inbox,
                warehouse,
                make_batch(1, "2025-04-01", record(ts)),
            )
            version = warehouse.current()
            assert (
                artists(version).first().play_count == expected_count
                and find_stale_models(version) == []
            )
            assert len(version.folders(schemas.RAW_SCROBBLES)) == 1
    assert len(version.folders(f"{schemas.TOP_ARTISTS}_changes")) == 2


def test_pending_pages_are_written_once_and_extra_pages_emit_no_runs(warehouse, inbox):
    def make_pages(page_number, *listener_ids):
        return [
            page(
                listener_id,
                "2025-04-07 08:00",
                page_number,
                make_page_body([record(page_number)], 2, 2),
            )
            for listener_id in listener_ids
        ]

    ingest_batch(loads.EXTRACT_RUNS, inbox, warehouse, make_pages(1, *range(20)))
    mtimes_before = get_file_mtimes(warehouse.root)
    ingest_batch(loads.EXTRACT_RUNS, inbox, warehouse, make_pages(2, 7, 99))
    assert count_rows_written(warehouse.root, mtimes_before) == {
        loads.COMPLETE_RUNS: 1,
        loads.PENDING_PAGES: 1,
    }
    ingest_batch(
        loads.EXTRACT_RUNS, inbox, warehouse, make_pages(3, 7) + make_pages(2, 7)
    )
    assert loads.released_runs(warehouse.current()).count() == 1


def test_trends_read_only_month_partitions_near_new_scrobbles(warehouse, inbox):
    old_ts = seconds("2023-06-15 12:00")
    new_ts = seconds("2025-04-01 12:00")
    ingest_batch(
        activity.TRENDING_ARTISTS,
        inbox,
        warehouse,
        make_batch(1, "2025-04-02", record(old_ts), record(new_ts - 86400)),
    )
    (old_partition_file,) = Path(warehouse.root).rglob("month=2023-06-01/*.parquet")
    old_partition_file.write_text("made unreadable for the test")
    ingest_batch(
        activity.TRENDING_ARTISTS,
        inbox,
        warehouse,
        make_batch(1, "2025-04-03", record(new_ts)),
    )
    counts_df = (
        activity.trending_artists(warehouse.current()).groupBy("play_count").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 7 + 2), (2, 6)]


def test_new_scrobble_is_compared_only_with_same_day_sessions(warehouse, inbox):
    midnights = [seconds("2025-01-01") + day * 86400 for day in range(0, 90, 3)]
    ingest_batch(
        activity.SESSIONS,
        inbox,
        warehouse,
        make_batch(1, "2025-04-01", *(record(ts - 1) for ts in midnights)),
    )
    candidate_counts = []
    original_fn = sessions.session_changes
    with mock.patch.object(
        sessions,
        "session_changes",
        lambda existing_df, new_df: candidate_counts.append(existing_df.count())
        or original_fn(existing_df, new_df),
    ):
        ingest_batch(
            activity.SESSIONS,
            inbox,
            warehouse,
            make_batch(1, "2025-04-02", record(midnights[9] + 1799)),
        )
    assert candidate_counts == [1]
    assert collect_sorted_rows(
        activity.SESSION_TABLE.read(warehouse.current()).groupBy("play_count").count()
    ) == [(1, 29), (2, 1)]


def test_reading_refreshed_mart_does_not_shuffle_unchanged_rows(spark, tmp_path):
    scrobbles = [make_scrobble(1, 100, f"Band {i}") for i in range(1000)]
    warehouse = create_seeded_warehouse(
        spark, made_up.write_tables(tmp_path / "stored", stored_scrobbles=scrobbles)
    )
    transform.build_models(warehouse)
    inbox = str(tmp_path / "inbox")
    write_to_inbox(
        made_up.table(
            spark,
            schemas.LANDED_SCROBBLES,
            make_batch(1, "2025-04-01", record(200, "Band 7")),
        ),
        inbox,
    )
    loads.INCREMENTAL_REFRESH.catch_up(inbox, warehouse)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mart_df = artists(warehouse.current())
        assert sum(count_shuffled_rows(mart_df)) < 10
    assert sorted(row.play_count for row in mart_df.collect()) == [1] * 999 + [2]


def test_quarantine_shuffles_only_rejected_batches(warehouse, inbox):
    valid_batch = make_batch(1, "2025-04-01", *map(record, range(100, 600)))
    # The malformed timestamp is synthetic test data.
    invalid_batch = make_batch(2, "2025-04-01", record(100), record("soon"))
    with rows_shuffled_with("track_name", REJECTED_BATCHES) as shuffled_row_counts:
        ingest_batch(
            loads.INCREMENTAL_REFRESH, inbox, warehouse, valid_batch + invalid_batch
        )
    assert shuffled_row_counts == [2]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_BATCHES).select("listener_id", "uts")
    ) == [(2, "100"), (2, "soon")]
    assert collect_sorted_rows(
        artists(warehouse.current()).select("listener_id", "play_count")
    ) == [(1, 500)]
