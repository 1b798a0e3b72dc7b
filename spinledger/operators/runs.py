"""Parse scrobbling API pages into complete extract runs and their records.

A page is *valid* (the `good` column) if it has HTTP status 200 and a parseable body. A run *requires* pages 1 to N,
where N is the page count reported by page 1, and is *complete* if all of them are valid. Runs are validated from
small per-page summaries, so the pages of a long run are never shuffled to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    transform,
    when,
)

from spinledger.functions.text import is_object_array, parse_json, whole_number
from spinledger.operators.joins import null_safe_join
from spinledger.schemas import RUN_KEY, SCROBBLE_RECORD

PAGE_KEY = (*RUN_KEY, "page_no")

_ENVELOPE_SCHEMA = "struct<recenttracks struct<`@attr` struct<totalPages string, total string>, track {}>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its `records`, its reported `total_pages` and `total_tracks`, and a `good` flag."""

    def parse_body(track_type: str, condition: Column) -> Column:
        parsed = parse_json(col("body"), _ENVELOPE_SCHEMA.format(track_type))[
            "recenttracks"
        ]
        # The generator blocks predicate pushdown, so later filters don't make Spark parse the body again.
        return explode(array(when(condition & (col("http_status") == 200), parsed)))

    # The API returns a single record as an object instead of an array. Only such pages are parsed a second time.
    is_single_record = col("lone.track").isNotNull()
    metadata = when(is_single_record, col("lone")["@attr"]).otherwise(
        col("listed")["@attr"]
    )
    parsed = (
        pages.withColumn(
            "listed", parse_body(f"array<struct<{SCROBBLE_RECORD}>>", lit(True))
        )
        .withColumn(
            "lone",
            parse_body(f"struct<{SCROBBLE_RECORD}>", col("listed.track").isNull()),
        )
        .select(
            *PAGE_KEY,
            whole_number(metadata["totalPages"]).alias("total_pages"),
            whole_number(metadata["total"]).alias("total_tracks"),
            when(is_single_record, array("lone.track"))
            .otherwise(col("listed.track"))
            .alias("records"),
        )
    )
    has_totals = col("total_pages").isNotNull() & col("total_tracks").isNotNull()
    return parsed.withColumn("good", has_totals & is_object_array(col("records")))


def _page_count() -> Column:
    """Return the expected page count. An empty run reports zero pages but still has page 1."""
    return greatest("total_pages", lit(1))


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Replace each parsed page's records with record counts and min/max timestamps."""
    uts = col("records.date.uts")
    timestamps = transform(uts, whole_number)
    stats = {
        "record_count": array_size("records").cast("long"),
        "timed_count": array_size(array_compact(uts)).cast("long"),
        "min_uts": array_min(timestamps),
        "max_uts": array_max(timestamps),
    }
    return pages.withColumns(stats).drop("records")


def find_complete_runs(summaries: DataFrame) -> DataFrame:
    """Aggregate distinct page summaries to one row per complete run, with its size and time range."""
    valid_pages = summaries.filter("good")
    page_counts = valid_pages.filter(col("page_no") == 1).select(
        *RUN_KEY, _page_count().alias("pages")
    )
    return (
        null_safe_join(valid_pages, page_counts, RUN_KEY)
        .filter(col("page_no").between(1, col("pages")))
        .groupBy(*RUN_KEY, "pages")
        .agg(
            count("*").alias("good_pages"),
            F.sum("record_count").alias("records"),
            F.min("min_uts").alias("min_uts"),
            F.max("max_uts").alias("max_uts"),
        )
        .filter(col("good_pages") == col("pages"))
        .drop("good_pages")
    )


def audit_runs(summaries: DataFrame) -> DataFrame:
    """Reconcile each run against the totals reported by its first page.

    `status` is `failed` for an incomplete run, `mismatch` if the timestamped record count differs from the
    reported total or that total changed between pages, and otherwise `ok`.
    """
    summaries = summaries.distinct()
    reported_totals = summaries.filter(col("good") & (col("page_no") == 1)).select(
        *RUN_KEY, "total_pages", "total_tracks"
    )
    pages = summaries.drop("total_pages").withColumnRenamed("total_tracks", "own_total")
    is_valid_required = col("good") & col("page_no").between(1, _page_count())

    def sum_valid_required(value: Column) -> Column:
        return F.sum(when(is_valid_required, value).otherwise(0))

    status = (
        when(col("good_pages") < _page_count(), "failed")
        .when(
            (col("timed_records") != col("total_tracks")) | (col("other_totals") > 0),
            "mismatch",
        )
        .otherwise("ok")
    )
    return (
        null_safe_join(pages, reported_totals, RUN_KEY, "left")
        .groupBy(*RUN_KEY, "total_pages", "total_tracks")
        .agg(
            count_if(is_valid_required).alias("good_pages"),
            sum_valid_required(col("timed_count")).alias("timed_records"),
            sum_valid_required(col("record_count") - col("timed_count")).alias(
                "now_playing"
            ),
            count_if(
                is_valid_required & (col("own_total") != col("total_tracks"))
            ).alias("other_totals"),
        )
        .withColumn("status", status)
        .drop("other_totals")
    )


def to_landed_records(pages: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the records of the complete runs in `audit` as landed batches, with the run's start as `landed_at`.

    Deduplication and the semi join use the same key, so the records are shuffled only once.
    """
    page_numbers = explode(sequence(lit(1), _page_count().cast("int"))).alias("page_no")
    required_pages = audit.filter(col("status") != "failed").select(
        *RUN_KEY, page_numbers
    )
    return (
        pages.select(*PAGE_KEY, "records")
        .dropDuplicates(list(PAGE_KEY))
        .join(required_pages, list(PAGE_KEY), "left_semi")
        .select(
            "listener_id",
            col("run_at").alias("landed_at"),
            explode("records").alias("track"),
        )
    )
