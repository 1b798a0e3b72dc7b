"""Range joins and aggregations of a listener's plays over many date ranges.

A *scope* is a listener and an inclusive range of epoch days. `daily` tables hold play counts per listener,
`played_date` and any further columns.

Counts are additive, so `sum_over_scopes` needs two cumulative-sum lookups per scope, and `sum_monthly_plays`
needs one row per month.

Rankings and distinct counts are not additive.
`CopartitionedScopes` joins each scope to all its plays, which is cheapest when a listener has few scopes. For a
frequently queried listener, that would cost scopes times plays. `ScopeGroups` therefore groups their scopes into
*families* of similar ranges, which share a *core* range and differ only in the days on either side of it. A day
belongs to at most twelve families per doubling of the range length, regardless of the number of scopes. Plays are
pre-aggregated once per family, and the scopes are then joined only to that small summary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from spinledger.functions.dates import month_start
from spinledger.operators.joins import null_safe_join, null_safe_merge_join
from spinledger.operators.panels import sum_plays
from spinledger.operators.ranking import top_n
from spinledger.sources.scratch import Materializer

_ENDS = ("first_day", "last_day")
SCOPE = ("listener_id", *_ENDS)

# A family is keyed by the scope that spans all its members, plus their shared core range.
_FAMILY = (*SCOPE, "core_first", "core_last")

# Target number of (play, scope) pairs per task.
PAIRS_PER_TASK = 1_000_000

_STRIPE_DAYS = 30
_STRIPES = 24


def _in_scope() -> Column:
    return unix_date("played_date").between(col("first_day"), col("last_day"))


def join_to_scopes(daily: DataFrame, scopes: DataFrame) -> DataFrame:
    """Join each row of `daily` to each of the distinct `scopes` that contains it.

    Dates are bucketed round-robin into stripes, and the join key is listener and stripe. This spreads a skewed
    listener over many tasks and compares a short range only with the plays in its stripes.
    """
    first_bucket, last_bucket = (floor(col(bound) / _STRIPE_DAYS) for bound in _ENDS)
    scope_buckets = explode(
        sequence(first_bucket, least(last_bucket, first_bucket + _STRIPES - 1))
    )

    def with_stripe(df: DataFrame, bucket: Column) -> DataFrame:
        return df.withColumn("stripe", bucket).withColumn(
            "stripe", pmod("stripe", lit(_STRIPES))
        )

    plays = with_stripe(daily, floor(unix_date("played_date") / _STRIPE_DAYS))
    return (
        null_safe_merge_join(
            plays, with_stripe(scopes, scope_buckets), ["listener_id", "stripe"]
        )
        .filter(_in_scope())
        .drop("stripe")
    )


def join_to_scopes_by_name(
    daily: DataFrame, scopes: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Like `join_to_scopes`, but each row of `scopes` also specifies the value of `names` to match."""
    return null_safe_merge_join(daily, scopes, ["listener_id", *names]).filter(
        _in_scope()
    )


def sum_over_scopes(
    daily: DataFrame, scopes: DataFrame, per: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add to each row of `scopes` the sums of `measures` for its scope and `per` columns.

    Each sum is the cumulative sum at the scope's last day minus the one before its first day. A listener's window
    covers their play days and the distinct lookup days, so its size is bounded by the calendar, not the scope count.
    """
    keys = ["listener_id", *per]
    bounds = {
        "through": col("last_day"),
        "before": least(col("first_day").cast("long") - 1, col("last_day")),
    }
    lookups = scopes.withColumns(
        {name: day.cast("long") for name, day in bounds.items()}
    )
    lookup_days = lookups.select(*keys, explode(array(*bounds)).alias("day")).distinct()
    play_days = daily.select(
        *keys,
        unix_date("played_date").alias("day"),
        lit(True).alias("is_played"),
        *measures,
    )
    window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    cumulative_sql = ", ".join(
        f"coalesce(sum({measure}) {window_sql}, 0)" for measure in measures
    )
    totals = (
        play_days.unionByName(lookup_days, allowMissingColumns=True)
        .selectExpr(*keys, "day", "is_played", f"array({cumulative_sql}) AS totals")
        .filter("is_played IS NULL")
        .drop("is_played")
    )
    for bound in bounds:
        lookups = null_safe_merge_join(
            lookups, totals.toDF(*keys, bound, f"totals_{bound}"), [*keys, bound]
        )
    differences = (
        f"totals_through[{i}] - totals_before[{i}] AS {measure}"
        for i, measure in enumerate(measures)
    )
    return lookups.selectExpr(*scopes.columns, *differences)


def sum_monthly_plays(
    daily: DataFrame, scopes: DataFrame, names: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of `scopes` (a scope and `names`) to one row per `month` with plays, with its `play_count`.

    Each month is joined as one row with a nested array of days, which is read only if the scope partly covers it.
    `scopes` is the build side of the hash join, so a task holds only those rows and streams the months.
    """
    day = unix_date("played_date").alias("day")
    monthly = daily.groupBy(
        "listener_id", *names, month_start("played_date").alias("month")
    ).agg(
        F.min(day).alias("first_played"),
        F.max(day).alias("last_played"),
        F.sum("play_count").alias("whole"),
        collect_list(struct(day, "play_count")).alias("days"),
    )
    first_day, last_day = map(col, _ENDS)
    counts_in_scope = F.filter(
        "days", lambda entry: entry["day"].between(first_day, last_day)
    )["play_count"]
    partial_sum = aggregate(
        counts_in_scope, lit(0).cast("long"), lambda total, count: total + count
    )
    is_fully_covered = (first_day <= col("first_played")) & (
        col("last_played") <= last_day
    )
    return (
        null_safe_join(scopes.hint("shuffle_hash"), monthly, ["listener_id", *names])
        .filter((first_day <= col("last_played")) & (col("first_played") <= last_day))
        .select(
            *scopes.columns,
            "month",
            when(is_fully_covered, col("whole"))
            .otherwise(partial_sum)
            .alias("play_count"),
        )
        .filter(col("play_count") > 0)
    )


class CopartitionedScopes:
    """Co-partitions `play_counts` and distinct `scopes` so that the work per task stays bounded as the data grows.

    Each listener is placed in one partition, where their scopes are summed and ranked without another shuffle. The
    partition count scales with the number of (play, scope) pairs. Only *skewed* listeners, who would fill a task
    alone, are distributed by `join_to_scopes`. Their ids are collected to the driver, at most one per task's worth
    of work.
    """

    def __init__(self, play_counts: DataFrame, scopes: DataFrame):
        combined = play_counts.selectExpr("listener_id", "true AS is_play").union(
            scopes.selectExpr("listener_id", "false")
        )
        pair_counts = combined.groupBy("listener_id").agg(
            expr("count_if(is_play) * (count_if(NOT is_play) + 1) AS pairs")
        )
        fits_in_task = col("pairs") <= PAIRS_PER_TASK
        num_pairs, skewed_ids = pair_counts.agg(
            zeroifnull(F.sum(when(fits_in_task, col("pairs")))),
            collect_list(when(~fits_in_task, col("listener_id"))),
        ).first()
        num_partitions = max(
            num_pairs // PAIRS_PER_TASK + 1,
            play_counts.sparkSession.sparkContext.defaultParallelism,
        )
        is_skewed = col("listener_id").isin(skewed_ids)
        self._counted = play_counts.filter(~is_skewed).repartition(
            num_partitions, "listener_id"
        )
        self._scopes = scopes.filter(~is_skewed).repartition(
            num_partitions, "listener_id"
        )
        self._busy = (
            [(play_counts.filter(is_skewed), scopes.filter(is_skewed))]
            if skewed_ids
            else []
        )

    def daily(self, names: Sequence[str]) -> DataFrame:
        """Sum every listener's plays per day and `names`, reusing the shuffles that the scope join needs."""
        result = _sum_daily_plays(self._counted, names)
        for play_counts, _ in self._busy:
            result = result.union(_sum_daily_plays(play_counts, names))
        return result

    def whole(self, names: Sequence[str]) -> DataFrame:
        """Join the `daily` plays of non-skewed listeners to their scopes, like `join_to_scopes`."""
        return self._beside_scopes(_sum_daily_plays(self._counted, names))

    def spread(self, names: Sequence[str]) -> list[DataFrame]:
        """Join the `daily` plays of skewed listeners to their scopes. The list is empty if there are none."""
        return [
            join_to_scopes(_sum_daily_plays(play_counts, names), scopes)
            for play_counts, scopes in self._busy
        ]

    def first_sightings(self, count_aliases: Mapping[str, str]) -> DataFrame:
        """Count plays and first-seen values per scope and day, for non-skewed listeners.

        `count_aliases` maps each column to the output name for its count of non-null values. A value is first
        seen if its previous play is outside the scope, so no per-scope set of values is needed.
        """
        previous_day = lag(unix_date("played_date").cast("long"), default=-(2**32))
        lagged = self._counted
        for column, alias in count_aliases.items():
            window = Window.partitionBy("listener_id", column).orderBy("played_date")
            lagged = lagged.withColumn(
                alias, when(col(column).isNotNull(), previous_day.over(window))
            )
        first_seen_counts = [
            count_if(col(alias) < col("first_day")).alias(alias)
            for alias in count_aliases.values()
        ]
        by_day = self._beside_scopes(lagged).groupBy(*SCOPE, "played_date")
        return by_day.agg(F.sum("play_count").alias("play_count"), *first_seen_counts)

    def _beside_scopes(self, df: DataFrame) -> DataFrame:
        return df.join(self._scopes.hint("shuffle_hash"), "listener_id").filter(
            _in_scope()
        )


def _sum_daily_plays(play_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    return sum_plays(play_counts, "listener_id", "played_date", *names)


class ScopeGroups:
    """Groups distinct `scopes` into families of similar ranges.

    Ranges are in the same family if they share both a start bucket and an end bucket. Buckets are at most
    half as long as the ranges, so the core is never empty.
    """

    def __init__(self, scopes: DataFrame, materialize: Materializer):
        length = col("last_day").cast("long") - col("first_day") + 1
        bucket_size = F.pow(2, floor(log2(greatest(length / 2, lit(1)))))
        bucketed = scopes.withColumn(
            "cells",
            array(bucket_size, *(floor(col(bound) / bucket_size) for bound in _ENDS)),
        )
        families = bucketed.groupBy("listener_id", "cells").agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("first_day").alias("core_first"),
            F.min("last_day").alias("core_last"),
        )
        members = bucketed.withColumnsRenamed(
            {"first_day": "own_first", "last_day": "own_last"}
        )
        self._members = materialize(
            null_safe_merge_join(members, families, ["listener_id", "cells"]).drop(
                "cells"
            )
        )
        self._families = self._members.select(*_FAMILY).distinct()
        self._keep = materialize
        self.scopes = self._members.select(*_original_scope_columns())

    def contenders(
        self, daily: DataFrame, names: Sequence[str], limit: int
    ) -> DataFrame:
        """Return play counts per scope and `names` for all candidates for the scope's top `limit`.

        The play count at rank `limit` in the core is a threshold that at least `limit` names reach in every
        member scope. A name below it even over the family's full range cannot rank in any of them and is pruned.
        """
        core_plays = when(
            _collapsed_day() == col("core_first"), col("play_count")
        ).otherwise(0)
        bounds = self._keep(
            self._per_family(daily, names)
            .groupBy(*_FAMILY, *names)
            .agg(F.sum(core_plays).alias("least"), F.sum("play_count").alias("most"))
        )
        cutoff_rows = top_n(bounds, limit, "least", ties=[], per=_FAMILY).filter(
            col("position") == limit
        )
        thresholds = cutoff_rows.select(*_FAMILY, col("least").alias("bar"))
        candidates = null_safe_merge_join(bounds, thresholds, _FAMILY, "left").filter(
            col("most") >= coalesce("bar", lit(0))
        )

        summary = sum_plays(
            join_to_scopes_by_name(daily, candidates, names),
            *_FAMILY,
            *names,
            _collapsed_day().alias("day"),
        )
        in_member_scope = col("day").between(col("own_first"), col("own_last"))
        return (
            self._per_member(summary)
            .filter(in_member_scope)
            .select(*_original_scope_columns(), *names, "play_count")
        )

    def distinct_counts(
        self, daily: DataFrame, count_aliases: Mapping[str, str]
    ) -> DataFrame:
        """Count distinct non-null values per scope. `count_aliases` maps each column to its output name.

        A scope contains a value if it covers the value's last day in or before the core, or its first day after
        the core. Values that share those two days are pre-aggregated before the join to the scopes.
        """
        day = col("day")
        is_after_core = day > col("core_first")
        day_keys = ("listener_id", "played_date")
        daily_values = daily.groupingSets(
            [(*day_keys, column) for column in count_aliases], *day_keys, *count_aliases
        ).count()
        summary = (
            self._per_family(daily_values, list(count_aliases))
            .withColumn("day", _collapsed_day())
            .withColumns(
                {"back": when(~is_after_core, day), "forth": when(is_after_core, day)}
            )
            .groupBy(*_FAMILY, *count_aliases)
            .agg(F.max("back").alias("back"), F.min("forth").alias("forth"))
            .groupBy(*_FAMILY, "back", "forth")
            .agg(
                *(
                    F.count(column).alias(alias)
                    for column, alias in count_aliases.items()
                )
            )
        )
        return (
            self._per_member(summary)
            .filter(
                (col("back") >= col("own_first")) | (col("forth") <= col("own_last"))
            )
            .groupBy(*_original_scope_columns())
            .agg(*(F.sum(alias).alias(alias) for alias in count_aliases.values()))
        )

    def _per_family(self, daily: DataFrame, names: Sequence[str]) -> DataFrame:
        """Join `daily` to the families, partitioned by listener and `names` so the fan-out is aggregated locally."""
        member_plays = null_safe_merge_join(
            daily,
            self._members.select("listener_id").distinct(),
            ["listener_id"],
            "left_semi",
        )
        return join_to_scopes(
            member_plays.repartition("listener_id", *names), self._families
        )

    def _per_member(self, digest: DataFrame) -> DataFrame:
        """Join a family summary to its member scopes. It is small but fans out, so it is repartitioned over all cores."""
        num_partitions = digest.sparkSession.sparkContext.defaultParallelism
        return null_safe_merge_join(
            digest.repartition(num_partitions, *digest.columns), self._members, _FAMILY
        )


def _collapsed_day() -> Column:
    """Return a play's epoch day, mapping all core days to the core's first day since every member covers them."""
    day = unix_date("played_date")
    return when(
        day.between(col("core_first"), col("core_last")), col("core_first")
    ).otherwise(day)


def _original_scope_columns() -> list[Column]:
    return [
        col("listener_id"),
        col("own_first").alias("first_day"),
        col("own_last").alias("last_day"),
    ]
