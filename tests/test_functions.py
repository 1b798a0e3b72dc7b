from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, struct

from spinledger.functions import clock, text
from spinledger.functions.spans import in_spans
from spinledger.session import session_settings
from tests import made_up
from tests.made_up import at, seconds


def evaluate(spark, function, data_type, values):
    df = made_up.table(spark, f"n int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            df.select("n", function(col("value"))).collect(), key=lambda row: row.n
        )
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_time_conversions_ignore_session_time_zone(spark, session_zone):
    boundary_times = [
        "1970-01-01 00:00",
        "2024-03-10 01:30",
        "2024-03-31 01:00",
        "2024-10-27 01:00",
        "2024-11-03 05:30",
    ]
    instants = [
        seconds(boundary) + offset
        for boundary in boundary_times
        for offset in (-3601, -1, 0, 1800)
    ] + [9_999_999_999]
    expected = [
        datetime.fromtimestamp(instant, ZoneInfo(clock.HOME_ZONE)).replace(tzinfo=None)
        for instant in instants
    ]

    def extract_local_time_fields(value):
        local_seconds = clock.shift_to_zone(value, clock.HOME_ZONE)
        return struct(
            clock.to_timestamp_ntz(local_seconds),
            clock.epoch_to_date(local_seconds),
            clock.epoch_to_hour(local_seconds),
        )

    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert evaluate(spark, extract_local_time_fields, "bigint", instants) == [
            (time, time.date(), time.hour) for time in expected
        ]
        assert (
            evaluate(
                spark,
                clock.epoch_seconds,
                "timestamp_ntz",
                map(made_up.clock, instants),
            )
            == instants
        )


def test_epoch_seconds_round_down(spark):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("1970-01-01 00:00:01.9"),
        at("9999-12-31 23:59:59.999999"),
        None,
    ]
    assert evaluate(spark, clock.epoch_seconds, "timestamp_ntz", timestamps) == [
        -1,
        1,
        253_402_300_799,
        None,
    ]


def test_whole_number_accepts_only_up_to_ten_digits(spark):
    inputs = ["0", "007", "9999999999", None, *made_up.INVALID_TIMESTAMPS]
    assert evaluate(spark, text.whole_number, "string", inputs) == [
        0,
        7,
        9_999_999_999,
    ] + [None] * (len(inputs) - 3)


def test_minute_time_accepts_only_valid_timestamps_without_seconds(spark):
    valid = {
        "2024-2-29 3:4": at("2024-02-29 03:04"),
        "2024-03-10 02:30": at("2024-03-10 02:30"),
    }
    invalid = [
        "2025-02-29 10:00",
        "2025-01-15 24:00",
        "2025-01-15 10:60",
        "2025-01-15 10:00:00",
        "2025-01-15T10:00",
        None,
    ]
    assert evaluate(spark, text.minute_time, "string", [*valid, *invalid]) == [
        *valid.values(),
        *(None for _ in invalid),
    ]


def test_parse_json_requires_single_document_matching_schema(spark):
    # Synthetic inputs, intentionally malformed.
    invalid = [
        '[{"a": 1}] x',
        '[{"a": 1}]}',
        '[{"a": 1}',
        '{"a": 1}',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[1]",
        "",
        None,
    ]
    invalid += [
        '[],"x":1',
        '[],"complete":true} x',
        '[],"value":[]',
        '[]],"x":[1',
        "[],[]",
        '[{"a": tru}]',
    ]
    inputs = [' [{"a": 1}]\n', *invalid]
    parsed = evaluate(
        spark,
        lambda value: text.parse_json(value, "array<struct<a string>>"),
        "string",
        inputs,
    )
    assert parsed == [[("1",)], *(None for _ in invalid)]


def test_fold_name_preserves_accents_and_other_spaces(spark):
    names = [" Çedar\t\r\nROW ", "A B", " \t", None]
    assert evaluate(spark, text.fold_name, "string", names) == [
        "çedar row",
        "a b",
        "",
        None,
    ]


def test_range_filter_is_exact_for_few_spans_and_superset_for_many(spark):
    def get_matching_ids(spans):
        return {
            row.id
            for row in spark.range(1000).filter(in_spans(col("id"), spans)).collect()
        }

    assert get_matching_ids([]) == set() and get_matching_ids(
        [(5, 7), (6, 6), (7, 8), (20, 20), (40, 30)]
    ) == {5, 6, 7, 8, 20}
    sparse_ids = {*range(0, 200, 2), 900}
    assert (
        sparse_ids
        < get_matching_ids((value, value) for value in sparse_ids)
        < {*range(200), 900}
    )
