"""Approximate aggregations using bounded-size sketches, which are built per partition and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    date_add,
    explode,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
    trunc,
    when,
    xxhash64,
)

from spinledger.functions.dates import year_label
from spinledger.operators.panels import TOP_ARTISTS, TRACK_NAME_COLUMNS
from spinledger.operators.ranking import top_n
from spinledger.operators.staging import count_plays, filter_timed

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14
_TASKS_PER_SUMMARY = 64


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values. They are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)


def _merged_estimate(sketches: str | Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def daily_summaries(plays: DataFrame) -> DataFrame:
    """Compute daily exact play counts and HyperLogLog sketches of listeners, artists and titles (under 50 kB a day)."""
    return (
        filter_timed(plays)
        .groupBy("played_date")
        .agg(
            count("*").alias("play_count"),
            _distinct_sketch("listener_id").alias("listeners"),
            _distinct_sketch("artist_name").alias("artists"),
            _distinct_sketch("track_name").alias("tracks"),
        )
    )


def rolling_audience(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimate daily listeners and rolling `days`-day listeners, artists and titles from `daily_summaries` alone."""
    sketch_columns = ("listeners", "artists", "tracks")
    window_end_dates = explode(
        sequence("played_date", date_add("played_date", days - 1))
    )
    rolling = (
        summaries.withColumn("played_date", window_end_dates)
        .groupBy("played_date")
        .agg(
            *(
                _merged_estimate(column).alias(f"{column}_{days}d")
                for column in sketch_columns
            )
        )
    )
    daily = summaries.select(
        "played_date",
        "play_count",
        hll_sketch_estimate("listeners").alias("listeners_1d"),
    )
    return daily.join(rolling, "played_date")


def artist_reach(plays: DataFrame) -> DataFrame:
    """Compute each artist's exact plays and estimated listeners per year, and all-time by merging yearly sketches."""
    return (
        filter_timed(plays)
        .filter(col("artist_name").isNotNull())
        .groupBy("artist_name", trunc("played_date", "year").alias("year"))
        .agg(
            count("*").alias("play_count"),
            _distinct_sketch("listener_id").alias("listeners"),
        )
        .withColumn("period", explode(array(year_label("year"), lit("all"))))
        .groupBy("artist_name", "period")
        .agg(
            F.sum("play_count").alias("play_count"),
            _merged_estimate("listeners").alias("reach"),
        )
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all tracks with at least `min_share` of named-track plays, excluding any with under half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its input count, here a fifth of
    `min_share`. Partitions are merged in small groups rather than in one, and the group errors sum to the same bound.
    """
    num_counters = round(3.5 / (min_share / 5))
    named_plays = filter_timed(plays).dropna(subset=list(TRACK_NAME_COLUMNS))
    top_items = call_function(
        "approx_top_k",
        to_json(struct(*TRACK_NAME_COLUMNS)),
        lit(num_counters),
        lit(num_counters),
    )
    return (
        named_plays.withColumn(
            "group", floor(spark_partition_id() / _TASKS_PER_SUMMARY)
        )
        .groupBy("group")
        .agg(top_items.alias("frequent"))
        .select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_plays"))
        .filter(
            col("estimated_plays")
            >= 0.75 * min_share * named_plays.agg(count("*")).scalar()
        )
        .select(
            from_json("item", "track_name string, artist_name string").alias("track"),
            "estimated_plays",
        )
        .select("track.*", "estimated_plays")
    )


def play_length_quantiles(exports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each artist's p10, p50 and p90 play duration, with a rank error of at most 1 / `accuracy`."""
    percents = (10, 50, 90)
    quantiles = percentile_approx(
        "ms_played", [percent / 100 for percent in percents], accuracy
    )
    columns = [
        quantiles[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(percents)
    ]
    valid_exports = exports.dropna(subset=["artist_name", "ms_played"])
    return valid_exports.groupBy("artist_name").agg(
        count("*").alias("play_count"), *columns
    )


def audience_overlap(plays: DataFrame, num_artists: int = TOP_ARTISTS) -> DataFrame:
    """Estimate the listener union and intersection sizes for each pair of the `num_artists` most played artists.

    Each artist is aggregated to one theta sketch, and only those few sketches are compared.
    """
    named_plays = filter_timed(plays).filter(col("artist_name").isNotNull())
    top_artists = top_n(
        count_plays(named_plays, "artist_name"),
        num_artists,
        "play_count",
        ["artist_name"],
    ).select("artist_name")
    union_size = theta_sketch_estimate(
        theta_union("a.audience", "b.audience", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return (
        named_plays.join(broadcast(top_artists), "artist_name", "left_semi")
        .groupBy("artist_name")
        .agg(theta_sketch_agg("listener_id", _SKETCH_BITS).alias("audience"))
        .agg(
            sort_array(collect_list(struct("artist_name", "audience"))).alias("chosen")
        )
        .select("chosen", posexplode("chosen").alias("index", "a"))
        .select(
            "a", explode(F.slice("chosen", col("index") + 2, num_artists)).alias("b")
        )
        .select(
            col("a.artist_name").alias("artist_a"),
            col("b.artist_name").alias("artist_b"),
            union_size.alias("either_listeners"),
            least(intersection_size, union_size).alias("shared_listeners"),
        )
    )
