"""Validate approximate queries against exact results."""

import random
from collections import Counter, defaultdict, namedtuple
from itertools import combinations
from unittest import mock

import pytest

from spinledger import schemas
from spinledger.operators import sketches, twins
from spinledger.queries import estimates
from spinledger.queries.inputs_sql import PLAYS
from spinledger.sources.scratch import keep
from tests import made_up
from tests.made_up import make_scrobble
from tests.support import collect_sorted_rows, run_sql

Play = namedtuple("Play", "listener artist track day")


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def plays(folder):
    statement = f"WITH {PLAYS} SELECT listener_id, artist_name, track_name, played_date FROM timed"
    return [Play(*row) for row in run_sql(statement, folder)[1]]


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_rolling_audience(spark, folder, plays):
    plays_by_day = defaultdict(list)
    for play in plays:
        plays_by_day[play.day].append(play)
    rows = collect_sorted_rows(estimates.approx_rolling_audience(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (day, len(day_plays)) for day, day_plays in plays_by_day.items()
    )
    for day, _, listeners, *rolling_estimates in rows:
        window = [
            play
            for play_day, day_plays in plays_by_day.items()
            if 0 <= (day - play_day).days < 28
            for play in day_plays
        ]
        assert close(listeners, len({play.listener for play in plays_by_day[day]}))
        assert all(
            close(estimate, len(set(values) - {None}))
            for estimate, values in zip(rolling_estimates, zip(*window))
        )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    plays = made_up.create_plays_df(
        spark, [make_scrobble(1, 5, "", None), make_scrobble(1, 6, None, None)]
    )
    assert sketches.rolling_audience(sketches.daily_summaries(plays)).first()[1:] == (
        2,
        1,
        1,
        1,
        0,
    )


def test_artist_reach(spark, folder, plays):
    audiences = defaultdict(list)
    for play in plays:
        for period in (str(play.day.year), "all") if play.artist is not None else ():
            audiences[play.artist, period].append(play.listener)
    rows = collect_sorted_rows(estimates.approx_artist_reach(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(listeners)) for key, listeners in audiences.items()
    )
    assert all(
        reach >= 1 and close(reach, len(set(audiences[artist, period])))
        for artist, period, _, reach in rows
    )


def assert_heavy_tracks(rows, counts):
    total = counts.total()
    reported = {(track, artist): estimate for track, artist, estimate in rows}
    assert len(reported) == len(rows)
    assert {
        key for key, count in counts.items() if count >= 0.001 * total
    } <= reported.keys()
    assert all(
        counts[key] >= 0.0005 * total >= abs(estimate - counts[key])
        for key, estimate in reported.items()
    )


def test_heavy_hitter_tracks(spark, folder, plays):
    counts = Counter((play.track, play.artist) for play in plays if None not in play)
    assert_heavy_tracks(estimates.approx_heavy_tracks(spark, folder).collect(), counts)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    plays = spark.range(0, 400_000, 1, 70).selectExpr(
        "id % 150001 AS listener_id",
        "concat('artist ', id % 4) AS artist_name",
        "string(if(id % 5 = 0, -floor(sqrt(id / 100)), id)) AS track_name",
        "0 AS played_at_ts",
        "DATE '1970-01-01' AS played_date",
    )
    plays_pdf = plays.toPandas()
    assert_heavy_tracks(
        sketches.find_heavy_hitter_tracks(plays).collect(),
        Counter(zip(plays_pdf.track_name, plays_pdf.artist_name)),
    )
    audiences = {
        artist: set(listeners)
        for artist, listeners in plays_pdf.groupby("artist_name").listener_id
    }
    assert all(
        close(row.reach, len(audiences[row.artist_name]))
        for row in sketches.artist_reach(plays).collect()
    )
    assert_overlap(collect_sorted_rows(sketches.audience_overlap(plays)), audiences)


def assert_overlap(rows, audiences):
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in rows:
        exact_union = len(audiences[a] | audiences[b])
        assert (
            close(approx_union, exact_union)
            and close(approx_overlap, len(audiences[a] & audiences[b]), exact_union)
            and 0 <= approx_overlap <= approx_union
        )


def test_audience_overlap(spark, folder, plays):
    counts = Counter(play.artist for play in plays if play.artist is not None)
    top_artists = sorted(counts, key=lambda artist: (-counts[artist], artist))[:20]
    audiences = {
        artist: {play.listener for play in plays if play.artist == artist}
        for artist in top_artists
    }
    assert_overlap(
        collect_sorted_rows(estimates.approx_audience_overlap(spark, folder)), audiences
    )


def test_play_length_quantiles(spark, folder):
    statement = """SELECT artist_name, list(ms_played ORDER BY ms_played) FROM stored_exports
                   WHERE artist_name IS NOT NULL AND ms_played IS NOT NULL GROUP BY ALL"""
    lengths = dict(run_sql(statement, folder)[1])
    rows = collect_sorted_rows(estimates.approx_play_length_quantiles(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (artist, len(values)) for artist, values in lengths.items()
    )
    for artist, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for fraction, estimate in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(lengths[artist], 1)
                if value == estimate
            ]
            assert any(
                abs(rank - fraction * count) <= 0.01 * count + 1 for rank in ranks
            )


def assert_similar_pairs(rows, track_sets):
    eligible = {
        listener: tracks
        for listener, tracks in sorted(track_sets.items())
        if len(tracks) >= 20
    }
    exact_pairs = {
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(eligible, 2)
    }
    high_similarity_pairs = {pair for pair in exact_pairs if pair[3] >= 0.7}
    assert len(set(rows)) == len(rows) and set(rows) <= {
        pair for pair in exact_pairs if pair[3] >= 0.5
    }
    assert len(high_similarity_pairs & set(rows)) >= int(
        0.99 * len(high_similarity_pairs)
    )


def test_similar_listeners(spark, folder):
    statement = """SELECT listener_id, list([artist_name, track_name]) FROM stored_scrobbles
                   WHERE artist_name <> '' AND track_name <> '' GROUP BY ALL"""
    track_sets = {
        listener: set(map(tuple, tracks))
        for listener, tracks in run_sql(statement, folder)[1]
    }
    assert_similar_pairs(
        collect_sorted_rows(estimates.approx_twin_listeners(spark, folder)), track_sets
    )


def test_finds_similar_listeners_at_threshold_and_in_large_buckets(spark):
    rng = random.Random(0)
    track_sets = [range(30)] * 12 + [range(1, 32)] * 3 + [range(19)] * 2
    track_sets += [rng.sample(range(100, 140), 36) for _ in range(25)]
    for pair_id, scale in enumerate([2] * 60 + [10] * 30 + [100] * 3, 1):
        union = range(pair_id * 10_000, pair_id * 10_000 + 20 * scale)
        track_sets += [union[: 17 * scale], union[3 * scale :]]
    rng.shuffle(track_sets)
    rows = [
        make_scrobble(listener, None, track=str(track))
        for listener, tracks in enumerate(track_sets)
        for track in tracks
    ]
    with mock.patch.object(twins, "_TILE", 4):
        actual = collect_sorted_rows(
            twins.twin_listeners(
                made_up.table(spark, schemas.SCROBBLES, rows + rows[:50]), keep
            )
        )
    assert_similar_pairs(
        actual, {listener: set(tracks) for listener, tracks in enumerate(track_sets)}
    )
