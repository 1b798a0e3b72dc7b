"""Data skew tests: many synthetic listeners whose data fits in a single task, plus one whose data does not."""

import random
import re
from datetime import date, timedelta
from unittest import mock

import pytest

from spinledger.operators import ranges
from spinledger.queries import dashboard, dashboard_sql
from tests import made_up
from tests.made_up import make_scrobble
from tests.support import (
    assert_matches_sql,
    count_operator_output_rows,
    count_shuffled_rows,
)

PLAYS_PER_LISTENER = {1: 1200, **dict.fromkeys(range(2, 32), 400)}
PAIRS_PER_TASK = 10_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, epoch = random.Random(0), date(1970, 1, 1)
    names = [None, None, None, "", *map(str, range(300))]
    date_ranges = [
        (None, None),
        *((epoch + timedelta(3 * n), epoch + timedelta(90 - n)) for n in range(9)),
    ]
    request_scopes = [
        (listener_id, *date_range)
        for listener_id in PLAYS_PER_LISTENER
        for date_range in date_ranges
    ]
    with mock.patch.object(ranges, "PAIRS_PER_TASK", PAIRS_PER_TASK):
        yield made_up.write_tables(
            tmp_path_factory.mktemp("busy"),
            stored_scrobbles=[
                make_scrobble(
                    listener_id,
                    rng.randrange(100 * 86400),
                    rng.choice(names),
                    rng.choice(names),
                )
                for listener_id, play_count in PLAYS_PER_LISTENER.items()
                for _ in range(play_count)
            ],
            dashboard_requests=[
                (n, *scope, n % 17, n % 12) for n, scope in enumerate(request_scopes)
            ],
        )


def assert_exact_without_shuffling_pairs(spark, tables, query_name):
    panel_df = getattr(dashboard, query_name)(spark, tables)
    assert max(count_shuffled_rows(panel_df)) <= sum(PLAYS_PER_LISTENER.values())
    assert_matches_sql(panel_df, getattr(dashboard_sql, query_name.upper()), tables)


def test_kpis_are_aggregated_without_shuffling_joined_rows(spark, tables):
    assert_exact_without_shuffling_pairs(spark, tables, "dashboard_kpis")


def test_artist_trends_are_ranked_without_shuffling_joined_rows(spark, tables):
    assert_exact_without_shuffling_pairs(spark, tables, "dashboard_artist_trend")


def test_race_frames_are_ranked_without_shuffling_joined_rows(spark, tables):
    assert_exact_without_shuffling_pairs(spark, tables, "dashboard_race_frames")


def test_top_artists_are_ranked_without_shuffling_joined_rows(spark, tables):
    assert_exact_without_shuffling_pairs(spark, tables, "dashboard_top_artists")


def test_partition_size_stays_bounded_with_many_listeners(spark):
    plays_df = spark.range(600_000).selectExpr(
        "id % 6000 AS listener_id", "DATE '1970-01-02' AS played_date"
    )
    scopes_df = spark.range(6000).selectExpr(
        "id AS listener_id", "0 AS first_day", "9 AS last_day"
    )
    with mock.patch.object(ranges, "PAIRS_PER_TASK", PAIRS_PER_TASK):
        pairs_df = ranges.CopartitionedScopes(
            plays_df.selectExpr("*", "1 AS play_count"), scopes_df
        ).whole([])
    partition_sizes = (
        pairs_df.selectExpr("spark_partition_id() AS task", "play_count")
        .groupBy("task")
        .sum("play_count")
        .collect()
    )
    assert max(size for _, size in partition_sizes) <= PAIRS_PER_TASK
    assert sum(size for _, size in partition_sizes) == 600_000


def test_race_frame_partition_count_scales_with_requests(spark, tables):
    with mock.patch("spinledger.operators.dashboard.RACES_PER_TASK", 10):
        frames_df = dashboard.dashboard_race_frames(spark, tables)
    assert max(
        count_operator_output_rows(frames_df, "^Exchange", "numPartitions")
    ) > len(PLAYS_PER_LISTENER)
    assert_matches_sql(frames_df, dashboard_sql.DASHBOARD_RACE_FRAMES, tables)


def test_rankings_join_to_requests_without_sort_merge_or_broadcast(
    spark, tables, capsys
):
    with mock.patch.object(ranges, "PAIRS_PER_TASK", 10 * PAIRS_PER_TASK):
        artists_df = dashboard.dashboard_top_artists(spark, tables)
    assert_matches_sql(artists_df, dashboard_sql.DASHBOARD_TOP_ARTISTS, tables)
    artists_df.explain()
    assert not re.search("SortMergeJoin|Broadcast", capsys.readouterr().out)
