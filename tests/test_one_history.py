"""End-to-end tests from landed batches to charts, using a small synthetic history and hand-computed results."""

from datetime import date

import pytest

from spinledger import schemas
from spinledger.operators import charts
from spinledger.plans.export_load import load_exports
from spinledger.plans.scrobble_load import load_scrobbles
from spinledger.plans.transform import build_models, read_listener_rows
from spinledger.sources.warehouse import Warehouse
from tests import made_up
from tests.made_up import (
    at,
    make_batch,
    make_delivery,
    listen,
    record,
    make_scrobble,
    seconds,
)
from tests.support import assert_same_rows, collect_sorted_rows

FIRST_BATCH = [
    record(None),
    record(seconds("2024-01-01 10:00")),
    record(seconds("2024-01-01 10:00")),
    record(seconds("2024-01-31 23:30"), "Birch"),
    record(seconds("2024-03-31 00:59:59"), track="Tide"),
    record(seconds("2024-03-31 01:00"), track="Tide"),
    record(seconds("2024-10-27 00:30"), "Çedar", "Écho"),
    record(seconds("2024-10-27 01:30"), "Çedar", "Écho"),
]
SECOND_BATCH = [
    *FIRST_BATCH,
    record(seconds("2024-10-27 01:30"), "Birch", "On the watermark"),
    record(seconds("2024-07-03 09:46"), "Birch", "Late"),
    record(seconds("2024-12-30 12:00"), "Birch"),
]
EXPORT = [
    listen("2024-01-01 10:00"),
    listen("2024-01-31 23:30", "Birch", "Drift", 30_001),
    listen("2024-02-02 08:00", "Birch", "Drift", 30_000),
    listen("2024-02-02 09:00", "Unknown Artist"),
    listen("2024-02-02 10:00", None),
    listen("2024-02-02 11:00", ms=None),
    listen("2024-03-31 02:30", "unknown artist", "Drift", 45_000),
]
MONTHS = [date(2024, month, 1) for month in (1, 2, 3, 10, 12)]
INACTIVE_DATE_RANGE = (date(2024, 5, 1), date(2024, 5, 31))


@pytest.fixture(scope="module")
def version(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("history"))
    stored_counts = [
        load_scrobbles(
            warehouse,
            made_up.table(
                spark, schemas.LANDED_SCROBBLES, make_batch(1, day, *records)
            ),
        ).rows_stored
        for day, records in (("2024-11-01", FIRST_BATCH), ("2025-01-01", SECOND_BATCH))
    ]
    export_files_df = made_up.table(
        spark, schemas.EXPORT_FILES, make_delivery(1, "2025-01-02", EXPORT)
    )
    assert [*stored_counts, load_exports(warehouse, export_files_df).rows_stored] == [
        7,
        8,
        3,
    ]
    build_models(warehouse)
    return warehouse.current()


@pytest.fixture(scope="module")
def plays(version):
    return version.read(schemas.STAGED_PLAYS)


def test_artist_mart_is_ordered_by_play_count_descending(version):
    assert read_listener_rows(version, schemas.TOP_ARTISTS, 1).collect() == [
        (1, "Alder", 5, 2, at("2024-01-01 10:00"), at("2024-03-31 03:00")),
        (1, "Birch", 3, 3, at("2024-01-31 23:30"), at("2024-12-30 13:00")),
        (1, "Çedar", 2, 1, at("2024-10-27 02:30"), at("2024-10-27 02:30")),
        (1, "unknown artist", 1, 1, at("2024-03-31 02:30"), at("2024-03-31 02:30")),
    ]
    assert read_listener_rows(version, schemas.TOP_ARTISTS, 2).isEmpty()


def test_daily_mart_is_ordered_by_date_descending(version):
    assert read_listener_rows(version, schemas.LISTENING_DURATION, 1).collect() == [
        (1, date(2024, 12, 30), 1, "Monday", 1, date(2024, 12, 30)),
        (1, date(2024, 10, 27), 2, "Sunday", 43, date(2024, 10, 21)),
        (1, date(2024, 3, 31), 3, "Sunday", 13, date(2024, 3, 25)),
        (1, date(2024, 2, 1), 1, "Thursday", 5, date(2024, 1, 29)),
        (1, date(2024, 1, 31), 1, "Wednesday", 5, date(2024, 1, 29)),
        (1, date(2024, 1, 1), 3, "Monday", 1, date(2024, 1, 1)),
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, (11, 4, 4, 6, 1.8, 2.2, date(2024, 1, 1), date(2024, 12, 30))),
        (
            date(2024, 6, 1),
            None,
            (11, 4, 4, 6, 1.8, 2.2, date(2024, 1, 1), date(2024, 12, 30)),
        ),
        (
            date(2024, 1, 31),
            date(2024, 3, 31),
            (5, 3, 3, 3, 1.7, 1.7, date(2024, 1, 31), date(2024, 3, 31)),
        ),
        (
            date(2024, 2, 1),
            date(2024, 2, 1),
            (1, 1, 1, 1, 1.0, 1.0, date(2024, 2, 1), date(2024, 2, 1)),
        ),
        (*INACTIVE_DATE_RANGE, (0, 0, 0, 0, None, None, None, None)),
        (date(2024, 12, 31), date(2024, 1, 1), (0, 0, 0, 0, None, None, None, None)),
    ],
)
def test_kpis(plays, start, end, expected):
    assert charts.kpis(plays, start, end).collect() == [expected]


def test_averages_round_half_up(spark):
    scrobbles = [make_scrobble(1, 86_400 * (day % 20)) for day in range(23)]
    assert (
        charts.kpis(made_up.create_plays_df(spark, scrobbles)).first().avg_per_day
        == 1.2
    )


def test_track_shares_use_total_plays_and_ties_break_by_name(plays):
    top_tracks = [
        (1, "Intro", "Alder", 3),
        (2, "Intro", "Birch", 2),
        (3, "Tide", "Alder", 2),
    ]
    assert_same_rows(
        charts.track_leaderboard(plays, limit=3),
        [(*row, 100 * row[3] / 11) for row in top_tracks],
    )


def test_leaderboards_filter_by_date_range(plays):
    date_range = (date(2024, 10, 27), date(2024, 12, 29))
    assert charts.artist_leaderboard(plays, *date_range).collect() == [(1, "Çedar", 2)]
    assert charts.track_leaderboard(plays, *date_range).collect() == [
        (1, "Écho", "Çedar", 2, 100.0)
    ]


def test_matrix_includes_every_weekday_and_hour(plays):
    rows = charts.weekday_hour_matrix(plays).collect()
    assert [len(row) for row in rows] == [26] * 7
    assert {
        (row.day_of_week, hour): count
        for row in rows
        for hour, count in enumerate(row[2:])
        if count != 0
    } == {
        **{
            ("Monday", 10): 1,
            ("Monday", 11): 2,
            ("Monday", 13): 1,
            ("Wednesday", 23): 1,
            ("Thursday", 0): 1,
        },
        **{("Sunday", 1): 1, ("Sunday", 2): 3, ("Sunday", 3): 1},
    }


def test_race_forward_fills_only_months_with_plays(plays):
    running_totals = {
        "Alder": [3, 3, 5, 5, 5],
        "Birch": [1, 2, 2, 2, 3],
        "Çedar": [0, 0, 0, 2, 2],
    }
    expected = [
        (month, artist, total, position)
        for position, artist in enumerate(running_totals, 1)
        for month, total in zip(MONTHS, running_totals[artist])
    ]
    assert_same_rows(charts.artist_race(plays, artists=3), expected)
    assert {row[:3] for row in expected} < set(
        collect_sorted_rows(charts.cumulative_plays(plays))
    )
    assert charts.artist_trend(plays, artists=3).count() == 6
    assert charts.race_frames(plays, artists=3).collect()[3] == (
        "2024-10",
        ["Birch", "Çedar", "Alder"],
        [2, 2, 5],
        5,
    )


def test_trend_filters_to_selected_artists(plays):
    expected = [(MONTHS[2], "unknown artist", 1), (MONTHS[3], "Çedar", 2)]
    assert (
        charts.trend_for_artists(plays, ["Çedar", "unknown artist", "Nobody"]).collect()
        == expected
    )
    assert charts.trend_for_artists(plays, []).isEmpty()


def test_range_without_plays_returns_empty_charts(plays):
    for chart in (
        charts.track_leaderboard,
        charts.artist_trend,
        charts.cumulative_plays,
        charts.race_frames,
    ):
        assert chart(plays, *INACTIVE_DATE_RANGE).isEmpty()
    assert [
        sum(row[2:])
        for row in charts.weekday_hour_matrix(plays, *INACTIVE_DATE_RANGE).collect()
    ] == [0] * 7


def test_null_artist_counts_toward_trend_limit_but_not_race_limit(spark):
    plays_df = made_up.create_plays_df(
        spark,
        [make_scrobble(1, 5, artist) for artist in (None, None, None, "A", "A", "B")],
    )
    assert [
        row.artist_name for row in charts.artist_trend(plays_df, artists=2).collect()
    ] == ["A"]
    assert [
        row.artist_name for row in charts.artist_race(plays_df, artists=2).collect()
    ] == ["A", "B"]
