"""Input and warehouse setup helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators.staging import stage_plays
from spinledger.plans.daily import register_raw_tables
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import new_scratch_path
from spinledger.sources.warehouse import Warehouse


def read_stored_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plays from both stored feeds and stage them on the fly."""
    dataset = Dataset(spark, folder)
    return stage_plays(dataset.scrobbles(), dataset.exports())


def create_empty_warehouse(
    spark: SparkSession, purpose: str = "warehouse"
) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, purpose))


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse and seed its raw tables from whichever stored tables exist in `folder`."""
    dataset = Dataset(spark, folder)
    warehouse = create_empty_warehouse(spark)
    paths = (
        dataset.path(name) if dataset.has(name) else None
        for name in ("stored_scrobbles", "stored_exports")
    )
    register_raw_tables(warehouse, *paths)
    return warehouse
