"""Transform job: build the staged plays from the two raw tables, then the three marts from the staged plays.

An incremental refresh writes only changed rows to each mart's change log. Use `read_model` to read with it applied.
"""

import dataclasses
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from spinledger.functions.clock import HOME_ZONE
from spinledger.functions.dates import month_start
from spinledger.operators import marts
from spinledger.operators.joins import null_safe_join
from spinledger.operators.staging import (
    PLAYED_MONTH,
    stage_plays,
    stage_scrobbles,
    with_month,
)
from spinledger.plans.export_load import INCOMING_EXPORTS, raw_exports
from spinledger.plans.scrobble_load import raw_scrobbles
from spinledger.plans.steps import run_concurrently
from spinledger.schemas import (
    LISTENING_DURATION,
    RAW_EXPORTS,
    RAW_SCROBBLES,
    STAGED_PLAYS,
    TOP_ARTISTS,
    TOP_TRACKS,
)
from spinledger.session import session_settings
from spinledger.sources.keyed_table import KeyedTable
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import (
    Transaction,
    TableNotFoundError,
    Version,
    Warehouse,
)


@dataclass(frozen=True)
class Mart:
    """A mart definition: its build function, key columns and the column to sort by (descending) for display."""

    build: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    shown_by: str


MARTS = {
    TOP_ARTISTS: Mart(marts.top_artists, marts.ARTIST_KEY, "play_count"),
    TOP_TRACKS: Mart(marts.top_tracks, marts.TRACK_KEY, "play_count"),
    LISTENING_DURATION: Mart(marts.listening_duration, marts.DAY_KEY, "played_date"),
}
MODELS = (STAGED_PLAYS, *MARTS)

# Compaction threshold: once a mart's change log or a staged month has this many folders, the next refresh merges them.
MOST_FOLDERS = 16

# Target rows per staging task. Each task sorts its plays by month, so limit its input regardless of file compression.
PLAYS_PER_SORT = 1_000_000
_LEAST_SPLITS = "spark.sql.files.minPartitionNum"

EXPORT_SOURCES = (RAW_EXPORTS, INCOMING_EXPORTS)
SOURCES = (RAW_SCROBBLES, *EXPORT_SOURCES)
_SETTINGS_NOTE = "model_settings"
_TABLES = {name: KeyedTable(name, mart.key) for name, mart in MARTS.items()}


@dataclass(frozen=True)
class ModelSettings:
    """Build settings: which models are views (computed on read) and each feed's time zone (None for UTC)."""

    views: Sequence[str] = ()
    scrobble_zone: str = HOME_ZONE
    export_zone: str | None = None

    @classmethod
    def of(cls, version: Version) -> "ModelSettings":
        """Return the settings used by the last build."""
        return cls(**version.notes.get(_SETTINGS_NOTE, {}))


def _build_model_df(version: Version, name: str) -> DataFrame:
    if name in MARTS:
        return MARTS[name].build(read_model(version, STAGED_PLAYS))
    if RAW_SCROBBLES not in version and RAW_EXPORTS not in version:
        raise TableNotFoundError(f"nothing has been loaded into {version.root}")
    settings = ModelSettings.of(version)
    return with_month(
        stage_plays(
            raw_scrobbles(version),
            raw_exports(version),
            settings.scrobble_zone,
            settings.export_zone,
        )
    )


def read_model(version: Version, name: str) -> DataFrame:
    """Read a model, whether it is a table or a view."""
    if name in ModelSettings.of(version).views:
        return _build_model_df(version, name)
    return _TABLES[name].read(version) if name in MARTS else version.read(name)


def read_listener_rows(version: Version, name: str, listener_id: int) -> DataFrame:
    """Read one listener's rows from a mart, most played or most recent first."""
    mart = MARTS[name]
    listener_df = read_model(version, name).filter(col("listener_id") == listener_id)
    return listener_df.orderBy(
        desc_nulls_last(mart.shown_by), *map(asc_nulls_last, mart.key)
    )


def with_last_change(version: Version, name: str) -> DataFrame:
    """Read the artist or track mart with each row's `change` type from the last upsert (`kept` after a full build)."""
    table, kept_label = _TABLES[name], lit("kept")
    if (upserted_df := table.last_upsert(version)) is None:
        return read_model(version, name).withColumn("change", kept_label)
    base_df, log_df = table.read_apart(version)
    unchanged_df = base_df.unionByName(
        null_safe_join(log_df, upserted_df, table.key, "left_anti")
    ).withColumn("change", kept_label)
    return unchanged_df.union(upserted_df.select(*unchanged_df.columns))


def find_stale_models(version: Version, names: Collection[str] = MODELS) -> list[str]:
    """Return the materialized models in `names` that are missing or out of date with the raw tables."""
    tables = [
        name
        for name in MODELS
        if name in names and name not in ModelSettings.of(version).views
    ]
    return [
        name
        for name in tables
        if not all(version.is_current(name, source) for source in SOURCES)
    ]


def find_models_to_rebuild(
    version: Version, names: Collection[str] = MODELS
) -> list[str]:
    """Return the stale models that cannot be refreshed incrementally from appended scrobbles."""
    return [
        name
        for name in find_stale_models(version, names)
        if _get_pending_scrobbles(version, name) is None
    ]


def _get_pending_scrobbles(version: Version, name: str) -> DataFrame | None:
    """Return the scrobbles appended since a model was built, or None if its sources changed in any other way."""
    exports_unchanged = all(
        version.is_current(name, source) for source in EXPORT_SOURCES
    )
    return version.appended_since(name, RAW_SCROBBLES) if exports_unchanged else None


def build_models(
    warehouse: Warehouse,
    settings: ModelSettings | None = None,
    only: Collection[str] = MODELS,
) -> None:
    """Fully rebuild the models, reusing the last build's settings unless `settings` is given.

    Stale staged plays are rebuilt even if `only` lists just marts.
    If staging fails, nothing is committed. If a mart fails, it keeps its previous table while the others are
    committed, and all failures are then raised as an `ExceptionGroup`.
    """
    with warehouse.change() as change:
        if settings is not None:
            apply_settings(change, settings)
        tables = [name for name in only if name not in ModelSettings.of(change).views]
        if STAGED_PLAYS in tables or find_stale_models(change, [STAGED_PLAYS]):
            _rebuild(change, STAGED_PLAYS)
        failures = _write_marts(
            change,
            {name: partial(_rebuild, change, name) for name in tables if name in MARTS},
        )
    _raise_failures(failures)


def refresh_models(
    warehouse: Warehouse, only: Collection[str] = MODELS, rewrite_months: bool = False
) -> None:
    """Refresh the models, incrementally where possible, with the same result as `build_models`.

    If the only change is appended scrobbles, just those are staged and upserted into the marts, and mart rows
    without new plays are not rewritten. Any other change triggers a full rebuild. New plays are appended to their
    month partition, which is rewritten instead if `rewrite_months` is set or it has reached `MOST_FOLDERS` folders.
    """
    with warehouse.change() as change:
        failures = refresh_in_transaction(change, only, rewrite_months)
    _raise_failures(failures)


def refresh_in_transaction(
    change: Transaction, only: Collection[str] = MODELS, rewrite_months: bool = False
) -> list[Exception]:
    """Refresh the models in an existing transaction and return any mart failures. Failed marts keep their tables."""
    with Scratch(change.spark) as scratch:
        increments = _plan_increments(change, scratch)
        stale_models = find_stale_models(change, {STAGED_PLAYS, *only})
        if STAGED_PLAYS in increments:
            increments[STAGED_PLAYS].restage(rewrite_months)
        elif STAGED_PLAYS in stale_models:
            _rebuild(change, STAGED_PLAYS)
        writers = {
            name: (
                increments[name].upsert_of(name)
                if name in increments
                else partial(_rebuild, change, name)
            )
            for name in stale_models
            if name in MARTS
        }
        return _write_marts(change, writers)


def _plan_increments(change: Transaction, scratch: Scratch) -> dict[str, "_Increment"]:
    """Map incrementally refreshable models to their increments. Models with the same pending scrobbles share one."""
    increments_by_state, increments = {}, {}
    for name in find_stale_models(change):
        if (pending_df := _get_pending_scrobbles(change, name)) is not None:
            source_state = tuple(change.tables[name].built_from[RAW_SCROBBLES])
            increments[name] = increments_by_state.setdefault(
                source_state, _Increment(change, pending_df, scratch)
            )
    return increments


class _Increment:
    """A batch of newly loaded scrobbles, with cached intermediate results shared across models."""

    def __init__(self, change: Transaction, scrobbles: DataFrame, scratch: Scratch):
        self._change = change
        self._scratch = scratch
        self._plays = with_month(
            stage_scrobbles(scrobbles, ModelSettings.of(change).scrobble_zone)
        )

    @cached_property
    def _months(self) -> list[date]:
        return [
            month for (month,) in self._plays.select(PLAYED_MONTH).distinct().collect()
        ]

    def _staged_in_same_months(self) -> DataFrame:
        return read_model(self._change, STAGED_PLAYS).filter(
            col(PLAYED_MONTH).isin(self._months)
        )

    @cached_property
    def _staged_on_same_days(self) -> DataFrame:
        return self._scratch.keep(
            marts.filter_to_affected_days(self._staged_in_same_months(), self._plays)
        )

    def restage(self, rewrite_months: bool) -> None:
        """Add the new plays to the staged table."""
        fragmented_months = self._change.crowded_partitions(STAGED_PLAYS, MOST_FOLDERS)
        if rewrite_months or any(month in self._months for month in fragmented_months):
            combined_df = self._staged_in_same_months().unionByName(self._plays)
            self._change.replace_partitions(STAGED_PLAYS, self._months, combined_df)
        else:
            self._change.append(STAGED_PLAYS, self._plays)
        self._change.mark_built_from(STAGED_PLAYS, *SOURCES)

    def upsert_of(self, name: str) -> Callable[[], None]:
        """Return a callable that upserts the mart rows affected by the new plays, which must already be staged."""
        change, table = self._change, _TABLES[name]
        affected_df = table.read(
            change, among=self._plays.select(*table.key).distinct()
        )
        if name == LISTENING_DURATION:
            updates_df = marts.upsert_daily_mart(
                affected_df.filter(month_start("played_date").isin(self._months)),
                self._plays,
            )
        else:
            updates_df = marts.upsert_listening_mart(
                affected_df, table.key, self._plays, self._staged_on_same_days
            )

        def upsert() -> None:
            if len(change.folders(table.log)) >= MOST_FOLDERS:
                table.replace(change, table.read(change))
            table.upsert(change, updates_df)
            change.mark_built_from(name, *SOURCES)

        return upsert


def apply_settings(change: Transaction, settings: ModelSettings) -> None:
    """Save `settings` for this and later builds. Changing a time zone marks existing model tables as stale."""
    if unknown := set(settings.views) - set(MODELS):
        raise ValueError(f"unknown models: {sorted(unknown)}")
    zones_changed = (
        dataclasses.replace(ModelSettings.of(change), views=settings.views) != settings
    )
    for name in MODELS:
        if name in settings.views:
            change.forget(name)
            if name in MARTS:
                change.forget(_TABLES[name].log)
        elif zones_changed and name in change:
            change.mark_built_from(name)
    change.notes[_SETTINGS_NOTE] = {**vars(settings), "views": list(settings.views)}


def _rebuild(change: Transaction, name: str) -> None:
    if name == STAGED_PLAYS:
        _stage_all(change)
    elif name == LISTENING_DURATION:
        # There are many plays per day, so rely on partial aggregation before the shuffle.
        replace_model(change, name, _build_model_df(change, name))
    else:
        replace_model(
            change,
            name,
            marts.aggregate_by_listener(
                MARTS[name].build, read_model(change, STAGED_PLAYS)
            ),
        )


def _stage_all(change: Transaction) -> None:
    spark = change.spark
    plays_df = _build_model_df(change, STAGED_PLAYS)
    default_partitions = int(
        spark.conf.get(_LEAST_SPLITS, None) or spark.sparkContext.defaultParallelism
    )
    min_partitions = plays_df.count() // PLAYS_PER_SORT + 1
    with session_settings(
        spark,
        (
            {_LEAST_SPLITS: str(min_partitions)}
            if min_partitions > default_partitions
            else {}
        ),
    ):
        replace_model(change, STAGED_PLAYS, plays_df)


def replace_model(change: Transaction, name: str, df: DataFrame) -> None:
    """Overwrite a model with `df` and mark it as built from the current raw tables.

    Files are sorted by listener so that lookups can skip nearly all Parquet pages.
    """
    if name == STAGED_PLAYS:
        change.replace(name, df, partition_by=PLAYED_MONTH, sort_by="listener_id")
    else:
        _TABLES[name].replace(change, df)
    change.mark_built_from(name, *SOURCES)


def _write_marts(
    change: Transaction, writers: dict[str, Callable[[], None]]
) -> list[Exception]:
    """Write the marts concurrently and return any failures, so that successful writes can still be committed."""

    def try_write(name: str) -> Exception | None:
        try:
            writers[name]()
        except Exception as exc:
            exc.add_note(f"while building {name}")
            return exc
        return None

    results = run_concurrently(
        change.spark, *(partial(try_write, name) for name in writers)
    )
    return [failure for failure in results if failure is not None]


def _raise_failures(failures: list[Exception]) -> None:
    if failures:
        raise ExceptionGroup("some marts failed and keep their old tables", failures)
