"""Command line entry points: `python -m spinledger <job> ...`. Paths may be on any file system Spark supports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spinledger import schemas
from spinledger.functions.clock import HOME_ZONE
from spinledger.operators.quality import check_plays
from spinledger.plans import (
    daily,
    export_load,
    extract,
    publish,
    scrobble_load,
    serve,
    transform,
)
from spinledger.plans.compact import TARGET_FILE_BYTES, compact
from spinledger.plans.destinations import publish_to_destinations
from spinledger.plans.import_files import import_files, create_imports_df
from spinledger.queries import (
    catalogue,
    dashboard,
    estimates,
    ingest,
    listening,
    models,
    predictions,
    streams,
)
from spinledger.session import build_session
from spinledger.sources.export_folder import read_export_folder
from spinledger.sources.landing import read_landed
from spinledger.sources.live import LivePages, Service
from spinledger.sources.pages import PagedSource, RecordedPages
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming import activity, loads, now_playing

QUERIES = {
    name: function
    for module in (
        ingest,
        models,
        dashboard,
        listening,
        catalogue,
        streams,
        estimates,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    job.name: job
    for job in (
        loads.INCREMENTAL_REFRESH,
        loads.EXPORT_REFRESH,
        loads.EXTRACT_RUNS,
        activity.DISTINCT_SCROBBLES,
        activity.HOURLY_ACTIVITY,
        activity.TRENDING_ARTISTS,
        activity.SESSIONS,
        now_playing.NOW_PLAYING,
        now_playing.NOW_PLAYING_OUTCOMES,
    )
}


def _read_listeners(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.listeners:
        raise SystemExit("this job needs --listeners")
    return spark.read.schema(schemas.LISTENERS).parquet(args.listeners)


def _create_source(spark: SparkSession, args: argparse.Namespace) -> PagedSource:
    if args.pages:
        return RecordedPages.at(spark, args.pages)
    return LivePages(
        _read_listeners(spark, args), Service(args.endpoint), args.connections
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing raw Parquet tables."""
    daily.register_raw_tables(
        Warehouse(spark, args.warehouse), args.scrobbles, args.exports
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract from the API and write complete runs to the landing zone as JSON files."""
    source = _create_source(spark, args)
    landing = Warehouse(spark, args.landing)
    if args.since:
        print(daily.extract_incremental(source, landing, Warehouse(spark, args.since)))
    else:
        print(extract.extract(source, landing))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the data extracted to the landing zone since the last load."""
    print(
        daily.load_landing(
            Warehouse(spark, args.landing), Warehouse(spark, args.warehouse)
        )
    )


def _load_scrobbles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder of JSON scrobbles to the raw table, creating the table if needed."""
    print(
        scrobble_load.load_scrobbles(
            Warehouse(spark, args.warehouse),
            read_landed(spark, args.files, args.arrays),
        )
    )


def _merge_late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of late-arriving JSON scrobbles by key, with no limit on lateness."""
    scrobble_load.merge_late_scrobbles(
        Warehouse(spark, args.warehouse), read_landed(spark, args.files, args.arrays)
    )


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the raw export table from a folder of deliveries."""
    report = export_load.load_exports(
        Warehouse(spark, args.warehouse), read_export_folder(spark, args.files)
    )
    report.files.show(truncate=False)
    print(
        f"{report.rows_stored} rows stored; every file is listed in the table {export_load.FILE_LOG}"
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import flat export folders and JSON arrays of scrobbles in their source formats, and update the models."""
    if args.manifest:
        imports = spark.read.schema(schemas.IMPORTS).parquet(*args.paths)
    else:
        arrived_at = args.arrived_at or datetime.now(UTC)
        arrived_at_utc = arrived_at.astimezone(UTC) if arrived_at.tzinfo else arrived_at
        imports = create_imports_df(
            spark, args.paths, args.listener, arrived_at_utc.replace(tzinfo=None)
        )
    report = import_files(Warehouse(spark, args.warehouse), imports)
    report.files.show(truncate=False)
    report.imports.show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files and list the folders it no longer references."""
    print(
        *compact(
            Warehouse(spark, args.warehouse), args.table, args.target_mb * 2**20
        ).replaced,
        sep="\n",
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staged plays and the marts."""
    settings = transform.ModelSettings(args.view, args.scrobble_zone, args.export_zone)
    transform.build_models(Warehouse(spark, args.warehouse), settings)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the staged plays and the marts, incrementally where possible."""
    transform.refresh_models(
        Warehouse(spark, args.warehouse), rewrite_months=args.rewrite_months
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the not-null and uniqueness tests on the staged plays, and exit with 1 if any fails."""
    plays = transform.read_model(
        Warehouse(spark, args.warehouse).current(), schemas.STAGED_PLAYS
    )
    results = check_plays(plays).toPandas()
    print(results.to_string(index=False))
    if not results["passed"].all():
        raise SystemExit(f"{(~results['passed']).sum()} of {len(results)} tests failed")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish data for listeners with a destination, as a single snapshot or one snapshot per destination."""
    warehouse = Warehouse(spark, args.warehouse)
    listeners = _read_listeners(spark, args)
    if args.destinations:
        publish_to_destinations(warehouse, listeners, args.destinations).groupBy(
            "republished"
        ).count().show()
    else:
        publish.publish(warehouse, listeners, args.snapshot)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve all dashboard requests from the local warehouse, falling back to the snapshot."""
    requests = spark.read.schema(schemas.DASHBOARD_REQUESTS).parquet(args.requests)
    snapshot = publish.open_snapshot(spark, args.warehouse, args.snapshot)
    serve.serve_dashboard(snapshot, requests, Warehouse(spark, args.output))


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, load, transform and publish."""
    landing = Warehouse(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    print(
        daily.daily_refresh(
            _create_source(spark, args),
            landing,
            warehouse,
            _read_listeners(spark, args),
            args.snapshot,
        )
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill an empty warehouse from the API and, optionally, export files."""
    export_files = read_export_folder(spark, args.exports) if args.exports else None
    landing = Warehouse(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    print(
        daily.rebuild_from_sources(
            _create_source(spark, args), export_files, landing, warehouse
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files available in an inbox and exit, or keep running on a trigger interval."""
    job = STREAMS[args.name]
    warehouse = Warehouse(spark, args.warehouse)
    if args.every:
        job.watch(args.inbox, warehouse, args.every).awaitTermination()
    else:
        job.catch_up(args.inbox, warehouse)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders that the latest versions no longer reference. Nothing is deleted."""
    print(
        *Warehouse(spark, args.warehouse).unused_folders(args.keep_versions), sep="\n"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = QUERIES[args.name]
    date_kwargs = {
        name: getattr(args, name)
        for name in ("start", "end", "cut")
        if getattr(args, name)
    }
    if unsupported := date_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{', --'.join(sorted(unsupported))}")
    result = query(spark, args.tables, **date_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50)


def _add_source_arguments(job_parser: argparse.ArgumentParser) -> None:
    source_group = job_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="Parquet table of recorded answers")
    source_group.add_argument(
        "--endpoint",
        help=f"URL of the live service; its key is read from {Service.key_variable}",
    )
    job_parser.add_argument("--listeners", help="Parquet table of listeners")
    job_parser.add_argument(
        "--connections",
        type=int,
        default=LivePages.connections,
        help="tasks that fetch at once",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *path_args: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        if choices:
            job_parser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for path_arg in path_args:
            job_parser.add_argument(path_arg)
        return job_parser

    job_parser = add_job("adopt", _adopt, "warehouse")
    job_parser.add_argument("--scrobbles", help="Parquet table of raw scrobbles")
    job_parser.add_argument("--exports", help="Parquet table of raw export rows")

    job_parser = add_job("extract", _extract, "landing")
    _add_source_arguments(job_parser)
    job_parser.add_argument(
        "--since", metavar="WAREHOUSE", help="ask only for what this warehouse lacks"
    )

    add_job("load", _load, "landing", "warehouse")
    for name, handler in (
        ("load-scrobbles", _load_scrobbles),
        ("merge-late", _merge_late),
    ):
        job_parser = add_job(name, handler, "files", "warehouse")
        job_parser.add_argument(
            "--arrays",
            action="store_true",
            help="each file is one JSON array, not JSON lines",
        )
    add_job("load-exports", _load_exports, "files", "warehouse")

    job_parser = add_job("import", _import, "warehouse")
    job_parser.add_argument(
        "paths", nargs="+", help="export folders and files of scrobbles"
    )
    owner_group = job_parser.add_mutually_exclusive_group(required=True)
    owner_group.add_argument("--listener", type=int, help="whose files they are")
    owner_group.add_argument(
        "--manifest",
        action="store_true",
        help="the paths are Parquet tables of imports",
    )
    job_parser.add_argument(
        "--arrived-at",
        type=datetime.fromisoformat,
        help="when they came, in UTC; now by default",
    )

    job_parser = add_job("compact", _compact, "warehouse")
    job_parser.add_argument(
        "--table", default=schemas.RAW_SCROBBLES, help="a table that loads append to"
    )
    job_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="size of a merged file",
    )

    job_parser = add_job("build", _build, "warehouse")
    job_parser.add_argument(
        "--view",
        action="append",
        default=[],
        choices=transform.MODELS,
        help="keep this model as a view",
    )
    job_parser.add_argument(
        "--scrobble-zone", default=HOME_ZONE, help="clock of the scrobble feed"
    )
    job_parser.add_argument(
        "--export-zone", help="clock of the export feed; UTC by default"
    )

    job_parser = add_job("refresh", _refresh, "warehouse")
    job_parser.add_argument(
        "--rewrite-months",
        action="store_true",
        help="rewrite changed months instead of adding files",
    )
    add_job("check", _check, "warehouse")

    job_parser = add_job("publish", _publish, "warehouse", "listeners")
    target_group = job_parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--snapshot",
        help="folder of the one snapshot; without either option nothing is written",
    )
    target_group.add_argument(
        "--destinations",
        metavar="ROOT",
        help="folder under which each destination gets its own",
    )

    job_parser = add_job("serve", _serve, "requests", "output")
    job_parser.add_argument("--warehouse", help="local copy, used if it exists")
    job_parser.add_argument("--snapshot", help="published copy")

    job_parser = add_job("daily", _daily, "landing", "warehouse")
    _add_source_arguments(job_parser)
    job_parser.add_argument(
        "--snapshot", help="where to publish; without it nothing is published"
    )

    job_parser = add_job("rebuild", _rebuild, "landing", "warehouse")
    _add_source_arguments(job_parser)
    job_parser.add_argument("--exports", help="folder of export deliveries")

    job_parser = add_job("stream", _stream, "inbox", "warehouse", choices=list(STREAMS))
    job_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and trigger this often, e.g. '5 minutes'",
    )

    job_parser = add_job("unused", _unused, "warehouse")
    job_parser.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="how many versions must stay readable",
    )

    job_parser = add_job("query", _query, "tables", choices=list(QUERIES))
    job_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    job_parser.add_argument(
        "--start", type=date.fromisoformat, help="first date of a pooled chart"
    )
    job_parser.add_argument(
        "--end", type=date.fromisoformat, help="last date of a pooled chart"
    )
    job_parser.add_argument(
        "--cut",
        type=date.fromisoformat,
        help="first date that a model may not learn from",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spinledger").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
