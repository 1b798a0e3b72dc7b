"""Tests for time-bucketed operators, using plays clustered around many bucket boundaries."""

import random

import pytest

from spinledger.queries import (
    catalogue,
    catalogue_sql,
    listening,
    listening_sql,
    streams_sql,
)
from spinledger.sources.dataset import Dataset
from spinledger.streaming.now_playing import entry_outcomes
from tests import made_up
from tests.made_up import clock, make_export, record, make_scrobble
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(0)
    offsets = [
        sign * step
        for step in (0, 1, 30, 59, 60, 61, 1799, 1800, 1801, 3599, 3600, 3601)
        for sign in (1, -1)
    ]

    def sample_boundary_ts() -> int:
        # Every bucket width in use divides this period.
        return rng.randrange(1, 150) * 4096 * 21600 // 32 + rng.choice(offsets)

    def sample_artist() -> str:
        return rng.choice("AB")

    return made_up.write_tables(
        tmp_path_factory.mktemp("boundaries"),
        stored_scrobbles=[
            make_scrobble(1, sample_boundary_ts(), sample_artist()) for _ in range(900)
        ],
        stored_exports=[
            make_export(1, clock(sample_boundary_ts() + 65), sample_artist(), ms=ms)
            for ms in [65_535, 65_536] * 450
        ],
        landed_scrobbles=[
            (
                1,
                clock(sample_boundary_ts()),
                record(rng.choice([None, sample_boundary_ts()])),
            )
            for _ in range(1200)
        ],
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (listening.cross_feed_matches, listening_sql.CROSS_FEED_MATCHES),
        (listening.deduplicated_plays, listening_sql.DEDUPLICATED_PLAYS),
        (listening.listening_sessions, listening_sql.LISTENING_SESSIONS),
        (listening.listening_time_daily, listening_sql.LISTENING_TIME_DAILY),
        (catalogue.track_transitions, catalogue_sql.TRACK_TRANSITIONS),
    ],
    ids=["matches", "deduplication", "sessions", "median", "transitions"],
)
def test_no_rows_are_dropped_or_duplicated_at_bucket_boundaries(
    spark, tables, query, statement
):
    assert_matches_sql(query(spark, tables), statement, tables)


def test_now_playing_entries_are_confirmed_across_bucket_boundaries(spark, tables):
    landed_df = Dataset(spark, tables).read("landed_scrobbles")
    assert_matches_sql(
        entry_outcomes(landed_df), streams_sql.STREAM_NOW_PLAYING_OUTCOMES, tables
    )
