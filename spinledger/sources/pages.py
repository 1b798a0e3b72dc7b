"""Paginated scrobble sources. `RecordedPages` replays stored responses; `live.LivePages` calls the API."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinledger import schemas
from spinledger.operators import runs, scrobbles
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Scratch


@dataclass(frozen=True)
class Extraction:
    """Extraction result: `records` from complete runs, in the landed batch schema, and an `audit` of all runs."""

    records: DataFrame
    audit: DataFrame


def lower_bounds(watermarks: DataFrame) -> DataFrame:
    """Return each listener's watermark as `from_ts`, omitting listeners whose watermark is missing or zero."""
    return watermarks.filter(col("stored_ts") != 0).select(
        "listener_id", col("stored_ts").alias("from_ts")
    )


class PagedSource(ABC):
    """Base class for sources that return API responses as `schemas.API_PAGES` rows."""

    @abstractmethod
    def pages(self, scratch: Scratch, bounds: DataFrame | None = None) -> DataFrame:
        """Return the API responses. Given `lower_bounds`, the source may skip scrobbles up to each `from_ts`."""

    def extract(self, scratch: Scratch, bounds: DataFrame | None = None) -> Extraction:
        """Parse every page once and classify each run as complete or failed."""
        parsed = scratch.keep(runs.parse_pages(self.pages(scratch, bounds)))
        audit = scratch.keep(runs.audit_runs(runs.summarise_pages(parsed)))
        return Extraction(runs.to_landed_records(parsed, audit), audit)

    def scrobbles_since(self, scratch: Scratch, bounds: DataFrame) -> DataFrame:
        """Return flattened records from complete runs, timestamped strictly after their listener's lower bound."""
        records = scrobbles.flatten(self.extract(scratch, bounds).records)
        return null_safe_join(records, bounds, ["listener_id"], "left").filter(
            scrobbles.is_after("from_ts")
        )


class RecordedPages(PagedSource):
    """Stored raw API responses. The requests cannot be reissued, so all pages are returned regardless of bounds."""

    def __init__(self, responses: DataFrame):
        self._answers = responses

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "RecordedPages":
        return cls(spark.read.schema(schemas.API_PAGES).parquet(path))

    def pages(self, scratch: Scratch, bounds: DataFrame | None = None) -> DataFrame:
        return self._answers
