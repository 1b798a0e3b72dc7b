"""Reader for a directory of Parquet input tables, each stored at `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spinledger import schemas
from spinledger.sources.files import HadoopFileSystem

INPUT_SCHEMAS = {
    "listeners": schemas.LISTENERS,
    "stored_scrobbles": schemas.SCROBBLES,
    "stored_exports": schemas.EXPORTS,
    "landed_scrobbles": schemas.LANDED_SCROBBLES,
    "api_pages": schemas.API_PAGES,
    "service_responses": schemas.SERVICE_RESPONSES,
    "export_files": schemas.EXPORT_FILES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
}
_JSON_TABLES = ("api_pages", "export_files")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def has(self, table_name: str) -> bool:
        return HadoopFileSystem(self.spark, self.path(table_name)).exists(
            self.path(table_name)
        )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table.

        A single file may be read by just one task, so single-file tables with JSON bodies are repartitioned to
        parallelize parsing.
        """
        path = self.path(table_name)
        df = self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
        if table_name in _JSON_TABLES and HadoopFileSystem(self.spark, path).is_file(
            path
        ):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df

    def scrobbles(self) -> DataFrame:
        return self.read("stored_scrobbles")

    def exports(self) -> DataFrame:
        """Read the optional export feed, returning an empty DataFrame if the table is missing."""
        return (
            self.read("stored_exports")
            if self.has("stored_exports")
            else create_empty_df(self.spark, schemas.EXPORTS)
        )
