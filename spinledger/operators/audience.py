"""Reports across all listeners: weekly charts, cohort retention, exact rollups and local-time activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_sub,
    explode,
    java_method,
    lag,
    lit,
    try_element_at,
    when,
)

from spinledger.functions.clock import (
    HOME_ZONE,
    epoch_to_date,
    epoch_to_hour,
    shift_to_zone,
)
from spinledger.functions.dates import (
    day_name,
    iso_weekday,
    month_index,
    month_label,
    month_start,
    week_start,
    year_label,
)
from spinledger.operators.joins import null_safe_join
from spinledger.operators.panels import TOP_TRACKS, TRACK_NAME_COLUMNS
from spinledger.operators.ranking import top_n
from spinledger.operators.staging import count_plays, filter_timed

# Players whose clock was reset report plays dated 1970.
FIRST_PLAUSIBLE_DATE = date(1971, 1, 1)

# IANA time zone names missing from Java's available zone IDs, mapped to their equivalents.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def weekly_chart(plays: DataFrame, limit: int = TOP_TRACKS) -> DataFrame:
    """Rank each week's top tracks with non-null names, adding previous position, peak position and weeks on chart."""
    named_plays = filter_timed(plays).dropna(subset=list(TRACK_NAME_COLUMNS))
    weekly_counts = count_plays(
        named_plays, week_start("played_date").alias("week_start"), *TRACK_NAME_COLUMNS
    )
    track_window = Window.partitionBy(*TRACK_NAME_COLUMNS).orderBy("week_start")
    charted_last_week = lag("week_start").over(track_window) == date_sub(
        "week_start", 7
    )
    return top_n(
        weekly_counts, limit, "play_count", TRACK_NAME_COLUMNS, per=["week_start"]
    ).select(
        "week_start",
        "position",
        *TRACK_NAME_COLUMNS,
        "play_count",
        when(charted_last_week, lag("position").over(track_window)).alias(
            "previous_position"
        ),
        F.min("position").over(track_window).alias("peak_position"),
        count("*").over(track_window).alias("weeks_on_chart"),
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each listener's first active month."""
    cohort_month = F.min("month").over(Window.partitionBy("listener_id"))
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_month"))
    return (
        plays.filter(col("played_date") >= FIRST_PLAUSIBLE_DATE)
        .select("listener_id", month_start("played_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_listeners"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_listeners",
        )
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )


def kpi_rollup(plays: DataFrame) -> DataFrame:
    """Compute exact KPI counts by month, year and all time, per source and for both sources combined.

    Four distinct counts over six rollups would expand each play into thirty rows. Instead, each counted column
    is pre-aggregated to its distinct values per month and source, and only those rows are expanded.
    """
    distinct_cols = ["listener_id", "artist_name", "track_name", "played_date"]
    periods = array(month_label("month"), year_label("month"), lit("all"))
    return (
        filter_timed(plays)
        .select(
            month_start("played_date").alias("month"),
            col("source").alias("feed"),
            *distinct_cols,
        )
        .groupingSets(
            [("month", "feed", column) for column in distinct_cols],
            "month",
            "feed",
            *distinct_cols,
        )
        .agg(count("*").alias("play_count"))
        .withColumn("period", explode(periods))
        .withColumn("source", explode(array("feed", lit("all"))))
        .groupBy("period", "source", *distinct_cols)
        .agg(F.sum("play_count").alias("play_count"))
        .groupBy("period", "source")
        .agg(
            F.sum(when(col("played_date").isNotNull(), col("play_count"))).alias(
                "total_plays"
            ),
            count("listener_id").alias("unique_listeners"),
            count("artist_name").alias("unique_artists"),
            count("track_name").alias("unique_tracks"),
            count("played_date").alias("active_days"),
        )
    )


def _zone_names(listeners: DataFrame) -> list[str]:
    """Return the IANA time zone names supported by the JVM, which performs the conversion."""
    zone_ids_expr = java_method(lit("java.time.ZoneId"), lit("getAvailableZoneIds"))
    (zone_ids,) = listeners.sparkSession.range(0, 1, 1, 1).select(zone_ids_expr).first()
    return [
        *(
            name
            for name in zone_ids.strip("[]").split(", ")
            if not name.startswith("SystemV/")
        ),
        *_ZONE_ALIASES,
    ]


def _resolve_zone_alias(zone: Column) -> Column:
    alias_map = create_map(
        *(lit(name) for pair in _ZONE_ALIASES.items() for name in pair)
    )
    return coalesce(try_element_at(alias_map, zone), zone)


def local_time_activity(
    plays: DataFrame, listeners: DataFrame, default_zone: str = HOME_ZONE
) -> DataFrame:
    """Count plays and listeners by time zone, weekday and hour, converting both sources to the listener's local time.

    Falls back to `default_zone` if a listener is not in `listeners` or their `time_zone` is not an exact IANA name.
    """
    listener_zones = listeners.filter(
        col("time_zone").isin(_zone_names(listeners))
    ).select("listener_id", "time_zone")
    local_ts = col("local_ts")
    return (
        null_safe_join(filter_timed(plays), listener_zones, ["listener_id"], "left")
        .withColumn("zone", coalesce("time_zone", lit(default_zone)))
        .withColumn(
            "local_ts",
            shift_to_zone(col("played_at_ts"), _resolve_zone_alias(col("zone"))),
        )
        .groupBy(
            "zone",
            iso_weekday(epoch_to_date(local_ts)).alias("day_no"),
            epoch_to_hour(local_ts).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("play_count"),
            count_distinct("listener_id").alias("listener_count"),
        )
        .select(
            "zone",
            day_name(col("day_no")).alias("day_of_week"),
            "hour_of_day",
            "play_count",
            "listener_count",
        )
    )
