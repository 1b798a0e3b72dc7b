"""Physical plan tests for performance at scale: scan pruning, limit pushdown, skew handling and no Python UDFs."""

import re
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from spinledger import schemas
from spinledger.cli import QUERIES
from spinledger.operators import charts, feeds, joins, ranges, twins
from spinledger.operators.dashboard import Dashboard
from spinledger.operators.joins import null_safe_join
from spinledger.plans.transform import build_models
from spinledger.queries import dashboard, ingest, listening
from spinledger.queries.inputs import create_seeded_warehouse
from spinledger.session import session_settings
from spinledger.sources.scratch import keep
from tests import made_up
from tests.made_up import make_export, make_scrobble, seconds
from tests.support import assert_same_rows, count_operator_output_rows

# Queries that return a lazy plan rather than a scan of their materialized output.
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (dashboard.__name__, listening.__name__)
    and name not in ("serve_dashboard", "deduplicated_plays")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_requires_no_python_udf_cross_join_or_broadcast(
    spark, awkward_tables, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Python|Cartesian|Broadcast", plan_of(QUERIES[name](spark, awkward_tables))
        )


def test_raw_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, plan_of
):
    plan = plan_of(
        dashboard.artist_leaderboard(
            spark, awkward_tables, date(2024, 3, 5), date(2024, 4, 2)
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(played_at_ts,.*LessThanOrEqual\(played_at_ts,",
        plan,
    )
    assert "ReadSchema: struct<artist_name:string,played_at_ts:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_date_range_prunes_staged_month_partitions(spark, awkward_tables, plan_of):
    warehouse = create_seeded_warehouse(spark, awkward_tables)
    build_models(warehouse, only=[schemas.STAGED_PLAYS])
    plan = plan_of(
        charts.kpis(
            warehouse.read(schemas.STAGED_PLAYS), date(2024, 3, 5), date(2024, 4, 2)
        )
    )
    assert re.search(
        r"PartitionFilters: .*played_month#\d+ >= 2024-03-01.*played_month#\d+ <= 2024-04-02",
        plan,
    )


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_tables, plan_of):
    assert re.search(
        r"row_number\(\), 50, Partial",
        plan_of(listening.weekly_chart_moves(spark, awkward_tables)),
    )


def test_filter_does_not_duplicate_json_parsing(spark, awkward_tables, plan_of):
    assert (
        plan_of(
            ingest.export_file_audit(spark, awkward_tables).filter("kept > 0")
        ).count("from_json")
        == 1
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    with session_settings(spark, skew_conf):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)


def test_cross_feed_matches_preserves_duplicates_and_spreads_them_across_partitions(
    spark,
):
    end_time = "2024-05-05 10:03"
    scrobbles_df = made_up.table(
        spark, schemas.SCROBBLES, [make_scrobble(1, seconds(end_time) - 180)] * 500
    )
    exports_df = made_up.table(
        spark, schemas.EXPORTS, [make_export(1, end_time)] * 1001
    )
    with (
        mock.patch.object(feeds, "_COPIES_PER_TASK", 50),
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        rows = (
            feeds.cross_feed_matches(scrobbles_df, exports_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert [row.scrobble_ts for row in rows] == [seconds(end_time) - 180] * 1001
    assert len({row.task for row in rows}) > 3


def test_range_sums_avoid_per_day_join_fanout(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
    plays_df = made_up.create_plays_df(
        spark, [make_scrobble(1, seconds(f"{day} 12:00")) for day in days]
    )
    requests = [(i, 1, days[i], days[-1 - i], 5, 5) for i in range(30)]
    heatmap_df = Dashboard(
        plays_df, made_up.table(spark, schemas.DASHBOARD_REQUESTS, requests), keep
    ).heatmap()
    assert max(count_operator_output_rows(heatmap_df, "Join")) == 30 * 7

    scopes_df = spark.range(30).selectExpr(
        "1L AS listener_id", "19358 + id AS first_day", "19722 - id AS last_day"
    )
    monthly_df = ranges.sum_monthly_plays(
        plays_df.withColumn("play_count", lit(1)), scopes_df
    )
    assert max(count_operator_output_rows(monthly_df, "Join")) == 30 * 12
    assert monthly_df.agg(F.sum("play_count")).first()[0] == sum(
        365 - 2 * i for i in range(30)
    )


def test_listener_similarity_avoids_one_row_per_pair_and_track(spark):
    rows = [
        make_scrobble(listener_id, None, track=str(track))
        for listener_id in range(20)
        for track in [*range(200), 1000 + listener_id]
    ]
    with mock.patch.object(twins, "_TRACKS_PER_ARRAY", 64):
        pairs_df = twins.twin_listeners(
            made_up.table(spark, schemas.SCROBBLES, rows), keep
        )
    assert max(count_operator_output_rows(pairs_df, "Join")) == len(rows) < 190 * 200
    assert [row.shared_tracks for row in pairs_df.collect()] == [200] * 190


@pytest.mark.parametrize(
    "name",
    [
        "cumulative_plays",
        "artist_race",
        "dashboard_top_tracks",
        "dashboard_heatmap",
        "dashboard_race_frames",
    ],
)
def test_chart_scans_scrobbles_once(spark, awkward_tables, name):
    scrobble_count = len(made_up.awkward_tables()["stored_scrobbles"])
    assert (
        count_operator_output_rows(QUERIES[name](spark, awkward_tables), "Scan").count(
            scrobble_count
        )
        == 1
    )


@pytest.mark.parametrize(("words", "most"), [(1, 2000), (joins.SIEVE_WORDS, 200)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    with mock.patch.object(joins, "SIEVE_WORDS", words):
        candidates_df, unmatched_df = joins.split_by_bloom_filter(
            df, df.filter("id < 100").select("key")
        )
    assert (
        candidates_df.filter("key IS NULL OR key < 100").count()
        == 200
        <= candidates_df.count()
        <= most
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
