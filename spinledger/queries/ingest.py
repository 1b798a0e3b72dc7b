"""Extract, load and audit queries for the scrobble and export feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from spinledger.operators import exports, runs, scrobbles
from spinledger.plans import export_load, extract, scrobble_load
from spinledger.queries.inputs import create_empty_warehouse, create_seeded_warehouse
from spinledger.schemas import EXPORT_FEED, SCROBBLE_FEED
from spinledger.sources.dataset import Dataset
from spinledger.sources.landing import read_landed, write_landed
from spinledger.sources.live import ReplayedPages
from spinledger.sources.pages import RecordedPages, lower_bounds
from spinledger.sources.scratch import Scratch, keep, new_scratch_path


def extract_scrobbles(spark: SparkSession, folder: str) -> DataFrame:
    """Write complete runs from the recorded API pages to the landing zone as JSON and read their records back."""
    landing = create_empty_warehouse(spark, "landing")
    extract.extract(RecordedPages(Dataset(spark, folder).read("api_pages")), landing)
    records_df = scrobbles.flatten(extract.read_landed_batches(landing.current()))
    return records_df.select(
        "listener_id",
        col("landed_at").alias("run_at"),
        *scrobbles.NAME_COLUMNS,
        "uts",
        "url"
    )


def extract_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Extract only the scrobbles newer than each listener's watermark (their latest stored scrobble)."""
    dataset = Dataset(spark, folder)
    bounds_df = lower_bounds(scrobbles.compute_watermarks(dataset.scrobbles()))
    with Scratch(spark) as scratch:
        new_df = RecordedPages(dataset.read("api_pages")).scrobbles_since(
            scratch, bounds_df
        )
        run_at = col("landed_at").alias("run_at")
        return keep(
            new_df.select(
                "listener_id",
                run_at,
                "from_ts",
                "played_at_ts",
                "track_name",
                "artist_name",
            )
        )


def extract_live_service(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a live paginated extract of the scrobbles after each listener's watermark, in the raw table schema.

    Responses are replayed from the recorded `service_responses`. The `extract --endpoint` job sends the same
    requests to the real service.
    """
    dataset = Dataset(spark, folder)
    source = ReplayedPages(dataset.read("listeners"), dataset.read("service_responses"))
    with Scratch(spark) as scratch:
        bounds_df = scratch.keep(
            lower_bounds(scrobbles.compute_watermarks(dataset.scrobbles()))
        )
        return keep(
            source.scrobbles_since(scratch, bounds_df).select(*scrobbles.RAW_COLUMNS)
        )


def extract_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each extract run against the page and record counts reported by the service."""
    return runs.audit_runs(
        keep(
            runs.summarise_pages(
                runs.parse_pages(Dataset(spark, folder).read("api_pages"))
            )
        )
    )


def load_scrobbles_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load, creating the raw scrobble table from landed JSON files."""
    landing_path = new_scratch_path(spark, "landed")
    warehouse = create_empty_warehouse(spark)
    write_landed(Dataset(spark, folder).read("landed_scrobbles"), landing_path)
    scrobble_load.load_scrobbles(warehouse, read_landed(spark, landing_path))
    return scrobble_load.raw_scrobbles(warehouse.current())


def load_scrobbles_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed scrobbles that are newer than each listener's watermark, and return the whole table."""
    warehouse = create_seeded_warehouse(spark, folder)
    scrobble_load.load_scrobbles(
        warehouse, Dataset(spark, folder).read("landed_scrobbles")
    )
    return scrobble_load.raw_scrobbles(warehouse.current())


def scrobble_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the watermark applied to each landed batch and the rows the incremental load adds, drops and rejects."""
    dataset = Dataset(spark, folder)
    return scrobbles.audit_load(
        scrobbles.compute_watermarks(dataset.scrobbles()),
        dataset.read("landed_scrobbles"),
    )


def late_scrobble_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed scrobbles by natural key, inserting late-arriving plays and backfilling missing albums."""
    landed_df = Dataset(spark, folder).read("landed_scrobbles")
    merged_df = scrobble_load.merge_late_scrobbles(
        create_seeded_warehouse(spark, folder), landed_df
    )
    return merged_df.select(
        "listener_id",
        "played_at_ts",
        "artist_name",
        "track_name",
        "album_name",
        "change",
    )


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each listener's export rows with their latest valid delivery, and return the whole table."""
    warehouse = create_seeded_warehouse(spark, folder)
    export_load.load_exports(warehouse, Dataset(spark, folder).read("export_files"))
    return export_load.raw_exports(warehouse.current())


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run both loads and report, per feed, the number of records read and the resulting table row count."""
    dataset = Dataset(spark, folder)
    warehouse = create_seeded_warehouse(spark, folder)
    scrobble_result = scrobble_load.load_scrobbles(
        warehouse, dataset.read("landed_scrobbles")
    )
    export_result = export_load.load_exports(warehouse, dataset.read("export_files"))
    feed_counts = [
        (SCROBBLE_FEED, lit(scrobble_result.rows_read), scrobble_result.rows_stored),
        (EXPORT_FEED, coalesce(F.sum("rows_read"), lit(0)), export_result.rows_stored),
    ]
    rows = [
        struct(lit(feed), read.cast("long"), lit(stored).cast("long"))
        for feed, read, stored in feed_counts
    ]
    return export_result.files.select(inline(array(*rows))).toDF(
        "feed", "rows_read", "rows_stored"
    )


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivered file is readable and how many of its records each load filter drops."""
    return exports.audit_files(
        exports.parse_files(Dataset(spark, folder).read("export_files"))
    )


def export_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per listener that an export refresh would leave unchanged, add and remove."""
    dataset = Dataset(spark, folder)
    with Scratch(spark) as scratch:
        return keep(
            exports.refresh_diff(
                dataset.exports(),
                scratch.keep(exports.parse_files(dataset.read("export_files"))),
            )
        )


def skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each track's skip rate from the export records, including the skips that the load filters out."""
    with Scratch(spark) as scratch:
        parsed_df = scratch.keep(
            exports.parse_files(Dataset(spark, folder).read("export_files"))
        )
        return keep(exports.skip_rates(exports.track_starts(parsed_df)))
