"""Dashboard job: compute every panel for every request and write the results for the front end."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from spinledger.functions.dates import month_start
from spinledger.functions.spans import in_spans
from spinledger.operators.dashboard import Dashboard, date_bounds
from spinledger.operators.joins import split_by_bloom_filter
from spinledger.operators.staging import PLAYED_MONTH, filter_date_range
from spinledger.plans.publish import Snapshot
from spinledger.plans.steps import run_concurrently
from spinledger.plans.transform import find_stale_models
from spinledger.schemas import LISTENING_DURATION, STAGED_PLAYS
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Version, Warehouse

DATE_BOUNDS = "date_bounds"

# Maps each result table to its panel method and its column in `count_rows_per_request`.
PANELS = {
    "kpis": (Dashboard.kpis, "kpi_rows"),
    "top_artists": (Dashboard.top_artists, "artist_rows"),
    "top_tracks": (Dashboard.top_tracks, "track_rows"),
    "daily_activity": (Dashboard.daily_activity, "activity_rows"),
    "heatmap": (Dashboard.heatmap, "heatmap_rows"),
    "artist_trend": (Dashboard.artist_trend, "trend_rows"),
    "race_frames": (Dashboard.race_frames, "frame_rows"),
}


def serve_dashboard(snapshot: Snapshot, requests: DataFrame, output: Warehouse) -> None:
    """Overwrite the tables in `output`: one per panel, plus the date bounds of the requested listeners.

    All are computed from the same version and committed atomically. Plays are read once, and only for the
    requested months and listeners. The date bounds come from the daily mart unless it is stale.
    """
    listeners = requests.select("listener_id").distinct()
    plays = snapshot.read(STAGED_PLAYS)
    bounds_source = (
        plays
        if find_stale_models(snapshot.version, [LISTENING_DURATION])
        else snapshot.read(LISTENING_DURATION)
    )
    with Scratch(output.spark) as scratch, output.change() as change:
        candidate_plays, _ = split_by_bloom_filter(
            filter_plays_for_requests(plays, requests), listeners
        )
        dashboard = Dashboard(candidate_plays, requests, scratch.keep, share=True)
        results = {name: panel(dashboard) for name, (panel, _) in PANELS.items()}
        results[DATE_BOUNDS] = date_bounds(bounds_source, listeners)
        run_concurrently(
            output.spark,
            *(partial(change.replace, name, df) for name, df in results.items()),
        )


def filter_plays_for_requests(plays: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter `plays` to the requests' listener ID range, date range and months, using pushdown predicates.

    Collects one row per distinct start month, so the number of calendar months bounds the driver's result size.
    """
    start = when(col("end_date").isNotNull(), col("start_date"))
    spans = requests.groupBy(month_start(start).alias("month")).agg(
        F.min(start).alias("start"),
        F.max("end_date").alias("end"),
        F.min("listener_id").alias("lowest"),
        F.max("listener_id").alias("highest"),
    )
    if not (spans := spans.collect()):
        return plays.limit(0)
    _, start_dates, end_dates, min_ids, max_ids = zip(*spans)
    plays = plays.filter(col("listener_id").between(min(min_ids), max(max_ids)))
    if None in start_dates:
        return plays
    month_filter = in_spans(
        col(PLAYED_MONTH), [(span.month, span.end) for span in spans]
    )
    return filter_date_range(plays, min(start_dates), max(end_dates)).filter(
        month_filter
    )


def count_rows_per_request(results: Version) -> DataFrame:
    """Count the rows in each panel's table per request."""
    panel_dfs = [
        results.read(name).select("request_id", lit(name).alias("panel"))
        for name in PANELS
    ]
    counts = [
        count_if(col("panel") == name).alias(column)
        for name, (_, column) in PANELS.items()
    ]
    return reduce(DataFrame.union, panel_dfs).groupBy("request_id").agg(*counts)
