"""Keyed warehouse tables whose upsert cost scales with the number of changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from spinledger.operators.joins import null_safe_join, bloom_semi_join, bloom_anti_join
from spinledger.sources.warehouse import LOG_SUFFIX, Transaction, Version, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Jobs append to a change log, which `settle` compacts.

    If `schema` is set, a missing table reads as empty. Base files are sorted by `sort_by`, so a filter on
    that column skips most of their Parquet pages.
    """

    name: str
    key: Sequence[str]
    schema: str | None = None
    sort_by: str = "listener_id"

    @property
    def log(self) -> str:
        return self.name + LOG_SUFFIX

    def replace(self, change: Transaction, df: DataFrame) -> None:
        """Overwrite the table with `df` and clear the change log."""
        change.replace(self.name, df, sort_by=self.sort_by)
        change.forget(self.log)

    def upsert(
        self, change: Transaction, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Insert or update the row for each key in `df`, or delete it where `deleted` is true."""
        metadata_cols = {
            "deleted": lit(False) if deleted is None else deleted,
            "version": lit(change.number),
        }
        change.append(self.log, df.withColumns(metadata_cols))

    def read(self, version: Version, among: DataFrame | None = None) -> DataFrame:
        """Return the rows with the change log applied. `among` filters them on one or more key columns."""
        unchanged_df, changed_df = self.read_apart(version, among)
        return (
            unchanged_df if changed_df is None else unchanged_df.unionByName(changed_df)
        )

    def read_apart(
        self, version: Version, among: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the result of `read` into unchanged base rows and upserted rows (None if there is no log)."""

        def filter_keys(df: DataFrame) -> DataFrame:
            return df if among is None else bloom_semi_join(df, among)

        base_df = filter_keys(version.read_settled(self.name, self.schema))
        if self.log not in version:
            return base_df, None
        log_df = filter_keys(version.read(self.log))
        values = struct(
            "deleted", *(column for column in base_df.columns if column not in self.key)
        )
        latest_df = log_df.groupBy(*self.key).agg(
            max_by(values, "version").alias("latest")
        )
        changed_df = (
            latest_df.select(*self.key, "latest.*")
            .filter(~col("deleted"))
            .drop("deleted")
        )
        if among is None:
            return bloom_anti_join(base_df, log_df.select(*self.key)), changed_df
        return null_safe_join(base_df, latest_df, self.key, "left_anti"), changed_df

    def last_upsert(self, version: Version) -> DataFrame | None:
        """Return the rows written by the latest `upsert`, or None if the log has been compacted."""
        return (
            version.read_beyond(self.log, version.folders(self.log)[:-1])
            if self.log in version
            else None
        )

    def settle(self, warehouse: Warehouse) -> None:
        """Compact the change log into the base table and clear the log."""
        with warehouse.change() as change:
            if self.log in change:
                self.replace(change, self.read(change))
