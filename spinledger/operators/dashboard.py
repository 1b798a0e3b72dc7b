"""Batch computation of every dashboard panel for a table of requests.

A request specifies a listener and a date range, which together form its scope. Results are computed once
per distinct scope and then joined back to the requests.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    unix_date,
    when,
)

from spinledger.functions.dates import day_name, iso_weekday, literal
from spinledger.operators import panels, ranges
from spinledger.operators.joins import null_safe_join, null_safe_merge_join
from spinledger.operators.panels import TRACK_NAME_COLUMNS
from spinledger.operators.ranges import SCOPE
from spinledger.operators.staging import filter_timed
from spinledger.sources.scratch import Materializer

# Listeners with more requests than this are treated as hot keys, and their date ranges are processed in groups.
HIGH_REQUEST_THRESHOLD = 100

# Approximate limit on bar chart races per task, since each race has a row per top artist per month.
RACES_PER_TASK = 5_000

# Sentinel epoch days beyond any real date, for requests missing a start or end date.
_OPEN_START, _OPEN_END = -(2**31), 2**31 - 1


def date_bounds(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return each listener's first and last `played_date` for the date picker, or nulls if they have no plays."""
    bounds = plays.groupBy("listener_id").agg(*panels.date_bound_measures())
    return listeners.select("listener_id").join(
        bounds.hint("merge"), "listener_id", "left"
    )


def _with_date_range(requests: DataFrame) -> DataFrame:
    is_unbounded = col("start_date").isNull() | col("end_date").isNull()
    return requests.select(
        "request_id",
        "listener_id",
        when(is_unbounded, _OPEN_START)
        .otherwise(unix_date("start_date"))
        .alias("first_day"),
        when(is_unbounded, _OPEN_END)
        .otherwise(unix_date("end_date"))
        .alias("last_day"),
        panels.TREND_ARTISTS.setting(col("trend_n")).alias("trend_n"),
        panels.RACE_ARTISTS.setting(col("race_n")).alias("race_n"),
    )


class Dashboard:
    """Dashboard panels for all `requests`. If `share` is set, intermediates common to panels are materialized once."""

    def __init__(
        self,
        plays: DataFrame,
        requests: DataFrame,
        keep: Materializer,
        share: bool = False,
    ):
        # Joins would add null filters to only some plan branches, preventing scan reuse. Timestamped plays always have
        # a date, so coalesce makes the column non-nullable at no cost, whereas a filter would evaluate the date twice.
        derived_cols = {
            "played_date": coalesce("played_date", literal(date.min)),
            "hour_of_day": hour("played_at"),
        }
        dated_plays = (
            filter_timed(plays)
            .filter(col("listener_id").isNotNull())
            .withColumns(derived_cols)
        )
        grain_cols = ("listener_id", "played_date", "hour_of_day", *TRACK_NAME_COLUMNS)
        self._counted = (
            keep(dated_plays.select(*grain_cols)) if share else dated_plays
        ).withColumn("play_count", lit(1))
        self._requests = _with_date_range(requests)
        self._scopes = (
            self._requests.select(*SCOPE)
            .filter(col("first_day") <= col("last_day"))
            .distinct()
        )
        self._keep = keep
        self._share = share
        self._shared = keep if share else lambda df: df

    def kpis(self) -> DataFrame:
        """Return the six KPIs, one row per request. Requests with no plays get zero counts and null averages."""
        _, hot_scope_groups = self._scopes_by_demand
        fact_dfs = [self._pairing.first_sightings(panels.DISTINCT_COUNT_ALIASES)]
        fact_dfs += [
            panels.kpi_facts(play_counts, SCOPE)
            for play_counts in self._pairing.spread(TRACK_NAME_COLUMNS)
        ]
        if hot_scope_groups is not None:
            distinct_counts = hot_scope_groups.distinct_counts(
                self._daily(*TRACK_NAME_COLUMNS), panels.DISTINCT_COUNT_ALIASES
            )
            fact_dfs.append(
                distinct_counts.unionByName(
                    ranges.join_to_scopes(self._daily(), hot_scope_groups.scopes),
                    allowMissingColumns=True,
                )
            )
        scope_kpis = reduce(
            DataFrame.union, (panels.kpis(facts, SCOPE) for facts in fact_dfs)
        )
        request_kpis = null_safe_merge_join(self._requests, scope_kpis, SCOPE, "left")
        return request_kpis.fillna(0, panels.KPI_COUNTS).select(
            "request_id", *panels.KPI_COUNTS, *panels.KPI_AVERAGES
        )

    def top_artists(self) -> DataFrame:
        """Return each request's most played artists."""
        return self._answer(self._top_artists).select(
            "request_id", "position", "artist_name", "play_count"
        )

    def top_tracks(self) -> DataFrame:
        """Return each request's most played tracks, with their percentage of its total plays."""
        totals = panels.sum_plays(
            self._months(*TRACK_NAME_COLUMNS), *SCOPE
        ).withColumnRenamed("play_count", "total_plays")
        ranked = self._most_played(TRACK_NAME_COLUMNS, panels.TOP_TRACKS).join(
            totals.hint("merge"), list(SCOPE)
        )
        play_percentage = panels.percent_of_total(col("total_plays"))
        return self._answer(ranked).select(
            "request_id", "position", *TRACK_NAME_COLUMNS, "play_count", play_percentage
        )

    def daily_activity(self) -> DataFrame:
        """Return each request's daily play counts, omitting days with no plays."""
        weekday = day_name(iso_weekday("played_date")).alias("day_of_week")
        daily_counts = ranges.join_to_scopes(self._daily(), self._scopes)
        return self._answer(daily_counts).select(
            "request_id", "played_date", "play_count", weekday
        )

    def heatmap(self) -> DataFrame:
        """Return seven rows per request, one per weekday, with a play count column for each hour."""
        hourly_pivot = panels.pivot_hours_by_weekday(
            self._daily("hour_of_day"), ["listener_id", "played_date"]
        )
        grid = self._requests.select("request_id", *SCOPE, panels.explode_weekdays())
        return panels.heatmap(
            ranges.sum_over_scopes(hourly_pivot, grid, ["day_no"], panels.HOUR_COLUMNS),
            "request_id",
        )

    def artist_trend(self) -> DataFrame:
        """Return monthly play counts for each request's top `trend_n` artists."""
        monthly_counts = self._answer(self._leaders_by_month).filter(
            col("position") <= col("trend_n")
        )
        return monthly_counts.select("request_id", "month", "artist_name", "play_count")

    def race_frames(self) -> DataFrame:
        """Return running totals for each request's top `race_n` artists in every month with plays."""
        # Each scope has few top artists and months, so the aggregations, join and window can share one shuffle by scope.
        default_parallelism = (
            self._requests.sparkSession.sparkContext.defaultParallelism
        )
        num_partitions = max(
            self._requests.count() // RACES_PER_TASK + 1, default_parallelism
        )
        histories = panels.artist_histories(
            self._leaders_by_month.repartition(num_partitions, *SCOPE),
            [*SCOPE, "position"],
        )
        monthly_counts = self._months("artist_name").repartition(num_partitions, *SCOPE)
        months = monthly_counts.groupBy(*SCOPE).agg(
            collect_list("month").alias("months")
        )
        running_totals = panels.running_plays(
            histories.join(months.hint("merge"), list(SCOPE)), SCOPE
        )
        rankings = panels.monthly_race_rankings(running_totals, SCOPE)
        request_rankings = self._answer(rankings).withColumn(
            "field", F.slice("field", 1, col("race_n"))
        )
        return panels.race_frames(request_rankings, "request_id")

    def _daily(self, *group_cols: str) -> DataFrame:
        return panels.sum_plays(
            self._counted, "listener_id", "played_date", *group_cols
        )

    def _months(self, *name_cols: str) -> DataFrame:
        """Sum plays per scope and month. Without `share`, reuse the panel's existing daily counts by `name_cols`."""
        play_counts = self._counted if self._share else self._pairing.daily(name_cols)
        return ranges.sum_monthly_plays(
            panels.sum_plays(play_counts, "listener_id", "played_date"), self._scopes
        )

    def _answer(self, scope_results: DataFrame) -> DataFrame:
        """Hash join scope results to requests. Requests are the build side, so the much larger results stream unsorted."""
        return null_safe_join(self._requests.hint("shuffle_hash"), scope_results, SCOPE)

    def _most_played(self, name_cols: Sequence[str], limit: int) -> DataFrame:
        _, hot_scope_groups = self._scopes_by_demand
        candidate_dfs = [
            self._pairing.whole(name_cols),
            *self._pairing.spread(name_cols),
        ]
        if hot_scope_groups is not None:
            candidate_dfs.append(
                hot_scope_groups.contenders(self._daily(*name_cols), name_cols, limit)
            )
        return reduce(
            DataFrame.union,
            (
                panels.most_played(play_counts, name_cols, limit, SCOPE)
                for play_counts in candidate_dfs
            ),
        )

    @cached_property
    def _scopes_by_demand(self) -> tuple[DataFrame, ranges.ScopeGroups | None]:
        """Scopes of regular listeners, and scope groups of hot listeners (None if there are none)."""
        hot_listeners = (
            self._requests.groupBy("listener_id")
            .count()
            .filter(col("count") > HIGH_REQUEST_THRESHOLD)
        )
        if hot_listeners.isEmpty():
            return self._scopes, None
        hot_scopes = null_safe_merge_join(
            self._scopes, hot_listeners, ["listener_id"], "left_semi"
        )
        return null_safe_merge_join(
            self._scopes, hot_listeners, ["listener_id"], "left_anti"
        ), ranges.ScopeGroups(hot_scopes, self._keep)

    @cached_property
    def _pairing(self) -> ranges.CopartitionedScopes:
        return ranges.CopartitionedScopes(self._counted, self._scopes_by_demand[0])

    @cached_property
    def _top_artists(self) -> DataFrame:
        return self._shared(self._most_played(["artist_name"], panels.TOP_ARTISTS))

    @cached_property
    def _leaders_by_month(self) -> DataFrame:
        """Monthly play counts for enough non-null top artists to cover any trend or race.

        A null artist counts toward the trend limit but not the race limit.
        """
        max_position = max(panels.TREND_ARTISTS.most, panels.RACE_ARTISTS.most + 1)
        top_artists = self._top_artists.filter(
            (col("position") <= max_position) & col("artist_name").isNotNull()
        )
        daily_counts = self._pairing.daily(["artist_name"])
        return self._shared(
            ranges.sum_monthly_plays(
                daily_counts, top_artists.drop("play_count"), ["artist_name"]
            )
        )
