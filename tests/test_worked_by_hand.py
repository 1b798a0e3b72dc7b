"""Test named queries on a small synthetic dataset against expected results computed by hand from their specifications."""

from datetime import date

import pytest

from spinledger.operators import charts
from spinledger.queries import dashboard
from tests import made_up
from tests.made_up import (
    at,
    make_batch,
    make_delivery,
    make_export,
    listen,
    page,
    make_page_body,
    record,
    make_scrobble,
    seconds,
)
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
TUESDAY = date(2024, 1, 30)
WEDNESDAY = date(2024, 1, 31)
THURSDAY = date(2024, 2, 1)
MONDAY = date(2024, 2, 5)
LATER_TUESDAY = date(2024, 2, 27)
IN_MARCH = date(2024, 3, 4)

SCROBBLES = [
    *[make_scrobble(1, seconds("2024-01-30 09:00"), "A", "x", "One")] * 2,
    make_scrobble(1, seconds("2024-01-31 09:00"), None, "x", "One"),
    make_scrobble(1, seconds("2024-01-31 09:30"), None, None, ""),
    # 00:30 on Thursday in the home time zone.
    make_scrobble(1, seconds("2024-01-31 23:30"), "A", "y", "One"),
    make_scrobble(1, seconds("2024-02-05 09:00"), "B", "x"),
    make_scrobble(1, None, "Z", "z", "One"),
    make_scrobble(2, seconds("2024-02-05 09:00"), "A", "y"),
    make_scrobble(2, seconds("2024-03-04 09:00"), "B", "x"),
]
EXPORTS = [
    make_export(1, "2024-02-05 10:03", "a", "x"),
    make_export(1, "2024-02-27 23:59", "C", "x"),
    make_export(1, None, "Z"),
]
# Cases: full history, a range spanning two partial months, a reversed range, and a listener with no plays.
REQUESTS = [
    (1, 1, None, TUESDAY, 0, 99),
    (2, 1, WEDNESDAY, MONDAY, None, -1),
    (3, 1, MONDAY, TUESDAY, 5, 5),
    (4, 3, None, None, 5, 5),
]
RUN_AT = "2025-04-07 08:00"
PAGES = [
    *[page(1, RUN_AT, 1, make_page_body([record(None), record(7), record(7)], 2, 3))]
    * 2,
    page(1, RUN_AT, 2, make_page_body(record("soon"), 2, 3)),
    page(2, RUN_AT, 1, make_page_body([record(7)], 1, 2)),
    page(3, RUN_AT, 1, make_page_body([record(7)], 2, 2)),
    page(4, RUN_AT, 1, make_page_body("[]", 0, 0)),
]
LATEST_SCROBBLE_TS = seconds("2024-02-05 09:00")
LANDED_SCROBBLES = [
    *make_batch(
        1,
        "2025-04-01",
        record(None),
        record(LATEST_SCROBBLE_TS),
        record(LATEST_SCROBBLE_TS + 9),
        record(LATEST_SCROBBLE_TS + 9),
    ),
    *make_batch(
        1, "2025-04-02", record("soon"), record(5), record(LATEST_SCROBBLE_TS + 99)
    ),
    *make_batch(3, "2025-04-01", record(5)),
]
EXPORT_FILES = [
    *make_delivery(1, "2025-04-01", [listen(ms=1)]),
    *make_delivery(
        1,
        "2025-04-02",
        [*[listen("2024-02-05 10:03", "a", "x")] * 2, listen(None, "a", "x", 30_000)],
    ),
    *make_delivery(1, "2025-04-03", '[],"x":1'),
    *make_delivery(
        2,
        "2025-04-01",
        [
            listen(artist="a", track="x", ms=0),
            listen(artist="Unknown Artist"),
            listen(ms=None),
        ],
    ),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        listeners=[
            (1, "ann", "UTC", None),
            (2, "bo", "Mars", None),
            (3, "cy", None, None),
        ],
        stored_scrobbles=SCROBBLES,
        stored_exports=EXPORTS,
        landed_scrobbles=LANDED_SCROBBLES,
        api_pages=PAGES,
        export_files=EXPORT_FILES,
        dashboard_requests=REQUESTS,
    )


def test_heatmap_returns_seven_rows_per_request_with_expected_counts(spark, tables):
    rows = collect_sorted_rows(dashboard.dashboard_heatmap(spark, tables))
    assert [row[:2] for row in rows] == [
        (request_id, day) for request_id in (1, 2, 3, 4) for day in range(1, 8)
    ]
    nonzero_counts = {
        (row[0], row[2], hour): count
        for row in rows
        for hour, count in enumerate(row[3:])
        if count != 0
    }
    common_counts = {("Monday", 10): 2, ("Wednesday", 10): 2, ("Thursday", 0): 1}
    expected = {
        (request_id, *cell): count
        for request_id in (1, 2)
        for cell, count in common_counts.items()
    }
    assert nonzero_counts == expected | {(1, "Tuesday", 10): 2, (1, "Tuesday", 23): 1}


def test_chart_rows_are_sorted_in_display_order(spark):
    plays_df = made_up.create_plays_df(spark, SCROBBLES)
    cells = [
        (row.hour_of_day, row.day_of_week)
        for row in charts.weekday_hour_counts(plays_df).collect()
    ]
    assert cells == [
        (0, "Thursday"),
        (10, "Monday"),
        (10, "Tuesday"),
        (10, "Wednesday"),
    ]
    assert charts.cumulative_plays(plays_df, ordered=True).collect() == [
        (month, artist, total)
        for month, totals in (
            (JANUARY, (2, 0, 0)),
            (FEBRUARY, (4, 1, 0)),
            (MARCH, (4, 2, 0)),
        )
        for artist, total in zip(("A", "B", None), totals)
    ]
