"""Parse and validate delivered export files into rows of the raw export table.

A *delivery* is the set of files that one listener sent at one time. It is *valid* if it has music files and
each is a JSON array of well-formed records. A listener's latest valid delivery is a full snapshot of their history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from spinledger.functions.text import (
    minute_time,
    is_object_array,
    parse_json,
    whole_number,
)
from spinledger.operators.joins import null_safe_join
from spinledger.schemas import DELIVERY_KEY, EXPORT_RECORD, TRACK_KEY

# The streaming service's music file name pattern, its placeholder artist, and the maximum duration of a skip.
MUSIC_FILE_PATTERN = r"(?s)\AStreamingHistory_music_.*\.json\z"
PLACEHOLDER_ARTIST = "Unknown Artist"
SKIP_MS = 30000

FILE_KEY = (*DELIVERY_KEY, "file_name")
RAW_COLUMNS = ("listener_id", "artist_name", "track_name", "ms_played", "played_at")


def _cast_record(record: Column) -> Column:
    return struct(
        record["artistName"].alias("artist_name"),
        record["trackName"].alias("track_name"),
        whole_number(record["msPlayed"]).alias("ms_played"),
        minute_time(record["endTime"]).alias("played_at"),
    )


def _with_outcome(text: Column, typed: Column) -> Column:
    is_malformed = (text["msPlayed"].isNotNull() & typed["ms_played"].isNull()) | (
        text["endTime"].isNotNull() & typed["played_at"].isNull()
    )
    outcome = (
        when(is_malformed, "malformed")
        .when(
            typed["artist_name"].isNull()
            | (typed["artist_name"] == PLACEHOLDER_ARTIST),
            "no_artist",
        )
        .when(typed["ms_played"] > SKIP_MS, "kept")
        .otherwise("skipped")
    )
    return typed.withField("outcome", outcome)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a `status` and, for readable music files, an array of typed `records`.

    The status is `ignored`, `unreadable`, `malformed` or `ok`. A record's `outcome` is the first of
    `malformed`, `no_artist`, `skipped` and `kept` that applies.
    """
    is_music = col("file_name").rlike(MUSIC_FILE_PATTERN)
    raw_records = when(
        is_music, parse_json(col("body"), f"array<struct<{EXPORT_RECORD}>>")
    )
    records = when(
        is_object_array(col("texts")),
        zip_with("texts", transform("texts", _cast_record), _with_outcome),
    )
    status = (
        when(~is_music, "ignored")
        .when(col("records").isNull(), "unreadable")
        .when(array_contains("records.outcome", "malformed"), "malformed")
        .otherwise("ok")
    )
    # The explode calls block predicate pushdown, so downstream filters don't make Spark re-parse the file body.
    return (
        files.select(*FILE_KEY, explode(array(raw_records)).alias("texts"))
        .select(*FILE_KEY, explode(array(records)).alias("records"))
        .withColumn("status", status)
    )


def audit_files(parsed_files: DataFrame) -> DataFrame:
    """Count each file's records in total and by outcome. Counts are null for ignored or unreadable files."""

    def count_outcome(outcome: str) -> Column:
        return (
            array_size(F.filter("records.outcome", lambda value: value == outcome))
            .cast("long")
            .alias(outcome)
        )

    rows_read = array_size("records").cast("long").alias("rows_read")
    return parsed_files.select(
        *FILE_KEY,
        "status",
        rows_read,
        *map(count_outcome, ["malformed", "no_artist", "skipped", "kept"]),
    )


def validate_deliveries(parsed_files: DataFrame) -> DataFrame:
    """Return one row per delivery with a rejection `reason`, which is null for valid deliveries."""
    file_error = when(
        col("status").isin("unreadable", "malformed"),
        concat_ws(" is ", "file_name", "status"),
    )
    no_music_error = when(bool_and(col("status") == "ignored"), "no music files")
    return parsed_files.groupBy(*DELIVERY_KEY).agg(
        coalesce(F.min(file_error), no_music_error).alias("reason")
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each listener's latest delivery."""
    return deliveries.groupBy("listener_id").agg(
        F.max("received_at").alias("received_at")
    )


def get_latest_valid_deliveries(validation_results: DataFrame) -> DataFrame:
    """Return each listener's latest delivery that passed validation."""
    return get_latest_deliveries(validation_results.filter(col("reason").isNull()))


def choose_deliveries(
    validation_results: DataFrame, current_deliveries: DataFrame
) -> DataFrame:
    """Add a `chosen` flag that marks each listener's latest valid delivery if it is newer than their current one."""
    candidates = get_latest_valid_deliveries(validation_results).withColumnRenamed(
        "received_at", "offered_at"
    )
    current = current_deliveries.withColumnRenamed("received_at", "in_force_at")
    is_newer = col("in_force_at").isNull() | (col("offered_at") > col("in_force_at"))
    newer_deliveries = candidates.join(current, "listener_id", "left").filter(is_newer)
    is_chosen = col("received_at").eqNullSafe(col("offered_at")).alias("chosen")
    return null_safe_join(
        validation_results, newer_deliveries, ["listener_id"], "left"
    ).select(*validation_results.columns, is_chosen)


def explode_records(parsed_files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per record in the given deliveries, regardless of outcome."""
    return null_safe_join(parsed_files, deliveries, DELIVERY_KEY, "left_semi").select(
        *DELIVERY_KEY, inline("records")
    )


def get_loadable_rows(parsed_files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the `kept` records of the given deliveries, which exclude skips and the placeholder artist."""
    return (
        explode_records(parsed_files, deliveries)
        .filter(col("outcome") == "kept")
        .drop("outcome")
    )


def as_raw_table(exports: DataFrame) -> DataFrame:
    """Project export rows to the raw table schema, deriving `seconds_played` and `played_date`."""
    return exports.select(
        "listener_id",
        *TRACK_KEY,
        "ms_played",
        (col("ms_played") / 1000).alias("seconds_played"),
        "played_at",
        col("played_at").cast("date").alias("played_date"),
    )


def refresh_diff(stored_rows: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Count the rows a refresh would leave unchanged, add and remove for each listener with a valid delivery."""
    deliveries = get_latest_valid_deliveries(validate_deliveries(parsed_files))
    old_rows = null_safe_join(
        stored_rows, deliveries, ["listener_id"], "left_semi"
    ).select(*RAW_COLUMNS, lit(True).alias("is_old"))
    new_rows = get_loadable_rows(parsed_files, deliveries).select(
        *RAW_COLUMNS, lit(False).alias("is_old")
    )
    unchanged_count = least("old", "new")
    diff_counts = (
        old_rows.unionByName(new_rows)
        .groupBy(*RAW_COLUMNS)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
        .groupBy("listener_id")
        .agg(
            F.sum(unchanged_count).alias("unchanged"),
            F.sum(col("new") - unchanged_count).alias("added"),
            F.sum(col("old") - unchanged_count).alias("lost"),
        )
    )
    return deliveries.join(diff_counts, "listener_id", "left").fillna(
        0, ["unchanged", "added", "lost"]
    )


def track_starts(parsed_files: DataFrame) -> DataFrame:
    """Return records with an artist and a duration from the latest valid deliveries, adding a `skipped` flag."""
    records = explode_records(
        parsed_files, get_latest_valid_deliveries(validate_deliveries(parsed_files))
    )
    starts = records.filter(
        (col("outcome") != "no_artist") & col("ms_played").isNotNull()
    )
    return starts.select(
        "listener_id",
        *TRACK_KEY,
        "played_at",
        (col("outcome") == "skipped").alias("skipped"),
    )


def skip_rates(starts: DataFrame) -> DataFrame:
    """Compute starts, skips, distinct listeners and skip rate per track."""
    return (
        starts.groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("starts"),
            count_if("skipped").alias("skips"),
            count_distinct("listener_id").alias("listener_count"),
        )
        .withColumn("skip_rate", col("skips") / col("starts"))
    )
