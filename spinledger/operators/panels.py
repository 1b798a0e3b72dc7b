"""Transformations shared by the global charts and the per-request dashboard.

Inputs are pre-aggregated plays, where each row represents `play_count` plays. `per` lists the grouping
columns and is empty for a global aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from spinledger.functions.dates import (
    WEEKDAYS,
    day_name,
    iso_weekday,
    month_label,
    month_start,
)
from spinledger.operators.ranking import top_n

TOP_ARTISTS = 20
TOP_TRACKS = 50
TRACK_NAME_COLUMNS = ("track_name", "artist_name")
DISTINCT_COUNT_ALIASES = {
    "artist_name": "unique_artists",
    "track_name": "unique_tracks",
}
KPI_COUNTS = ("total_plays", "unique_artists", "unique_tracks", "active_days")
KPI_AVERAGES = ("avg_per_day", "avg_per_month")
HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))


@dataclass(frozen=True)
class Slider:
    """Bounds and default for the number of artists that a user can request."""

    least: int
    most: int
    default: int

    def setting(self, requested: Column) -> Column:
        return greatest(
            F.least(coalesce(requested, lit(self.default)), lit(self.most)),
            lit(self.least),
        )


TREND_ARTISTS = Slider(least=3, most=15, default=5)
RACE_ARTISTS = Slider(least=3, most=10, default=5)


def sum_plays(play_counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up play counts to the grain given by `keys`."""
    return play_counts.groupBy(*keys).agg(F.sum("play_count").alias("play_count"))


def kpi_facts(play_counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per date with its play count, and one indicator row per distinct artist and track name.

    Grouping sets expand each input row three times, whereas separate distinct counts would expand it five times.
    """
    dimensions = ("played_date", *DISTINCT_COUNT_ALIASES)
    indicators = [
        col(column).isNotNull().cast("long").alias(name)
        for column, name in DISTINCT_COUNT_ALIASES.items()
    ]
    return (
        play_counts.groupingSets(
            [(*per, column) for column in dimensions], *per, *dimensions
        )
        .agg(F.sum("play_count").alias("play_count"))
        .select(*per, "played_date", "play_count", *indicators)
    )


def kpis(facts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the six KPIs and the date bounds from `kpi_facts`.

    Tracks are counted by name, regardless of artist. Averages cover only the days and months that have plays.
    """
    total_plays = coalesce(
        F.sum(when(col("played_date").isNotNull(), col("play_count"))), lit(0)
    )
    active_days = count("played_date")
    active_months = count_distinct(month_start("played_date"))
    return facts.groupBy(*per).agg(
        total_plays.alias("total_plays"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in DISTINCT_COUNT_ALIASES.values()
        ),
        active_days.alias("active_days"),
        F.round(try_divide(total_plays, active_days), 1).alias("avg_per_day"),
        F.round(try_divide(total_plays, active_months), 1).alias("avg_per_month"),
        *date_bound_measures(),
    )


def date_bound_measures() -> list[Column]:
    """Return aggregate expressions for the first and last play dates."""
    return [
        F.min("played_date").alias("min_date"),
        F.max("played_date").alias("max_date"),
    ]


def most_played(
    play_counts: DataFrame,
    name_cols: Sequence[str],
    limit: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` values of `name_cols` by play count."""
    return top_n(
        sum_plays(play_counts, *per, *name_cols), limit, "play_count", name_cols, per
    )


def percent_of_total(total: Column) -> Column:
    """Return `play_count` as an unrounded percentage of `total`."""
    return (col("play_count") * 100.0 / total).alias("share")


def pivot_hours_by_weekday(
    play_counts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Pivot play counts to one row per weekday (`day_no`) with plays and one column per `hour_of_day`."""
    hour_sums = [
        f"sum(if(hour_of_day = {hour}, play_count, 0)) AS {name}"
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    return play_counts.groupBy(*per, iso_weekday("played_date").alias("day_no")).agg(
        *map(expr, hour_sums)
    )


def explode_weekdays() -> Column:
    """Return a generator column that produces seven rows, with `day_no` 1 to 7."""
    return explode(sequence(lit(1), lit(len(WEEKDAYS)))).alias("day_no")


def heatmap(grid: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Add day names and fill null counts with 0 for weekdays outer-joined to `pivot_hours_by_weekday`."""
    weekday = day_name(col("day_no")).alias("day_of_week")
    return grid.fillna(0, list(HOUR_COLUMNS)).select(
        *passthrough_cols, col("day_no").cast("long"), weekday, *HOUR_COLUMNS
    )


def monthly_artist_plays(play_counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum plays per artist and `month`."""
    return sum_plays(
        play_counts, *per, "artist_name", month_start("played_date").alias("month")
    )


def artist_histories(monthly_plays: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Roll up `monthly_artist_plays` to each artist's `play_count` and a `history` array of (month, play_count)."""
    return monthly_plays.groupBy(*per, "artist_name").agg(
        collect_list(struct("month", "play_count")).alias("history"),
        F.sum("play_count").alias("play_count"),
    )


def running_plays(histories: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute `cumulative_plays` per artist and `month` from `artist_histories` with an added `months` array."""
    monthly_plays = (
        histories.withColumn("history", map_from_entries("history"))
        .withColumn("month", explode("months"))
        .withColumn("gain", try_element_at("history", "month"))
        .drop("history", "months")
    )
    running_total = F.sum("gain").over(
        Window.partitionBy(*per, "artist_name").orderBy("month")
    )
    return monthly_plays.withColumn("cumulative_plays", zeroifnull(running_total)).drop(
        "gain"
    )


def monthly_race_rankings(
    ranked_artists: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Collect the `running_plays` of the top few artists into one `field` array per month, sorted by `position`."""
    entries = collect_list(
        struct("position", "artist_name", "play_count", "cumulative_plays")
    )
    return ranked_artists.groupBy(*per, "month").agg(sort_array(entries).alias("field"))


def race_frames(rankings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert `monthly_race_rankings` to bar chart race frames: parallel artist and total arrays, lowest total first."""
    bars = transform(
        "field",
        lambda artist: struct(
            artist["cumulative_plays"].alias("total"),
            artist["artist_name"].alias("name"),
        ),
    )
    return rankings.withColumn("bars", sort_array(bars)).select(
        *passthrough_cols,
        month_label("month").alias("month_label"),
        col("bars.name").alias("artists"),
        col("bars.total").alias("totals"),
        array_max("field.play_count").alias("max_plays"),
    )
