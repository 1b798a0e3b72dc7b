"""DataFrame helpers shared by the corpus operators. All transformations run in the JVM."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from spinledger.session import session_settings
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.scratch import Materializer, Scratch

_STEP_SETTINGS = {
    # Spark otherwise keeps shuffle files until garbage collection, so disk usage would accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text batches use off-heap memory twice: once in the executor and again in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class StepScratch(Scratch):
    """Scratch space that materialises each step with small Arrow batches and then cleans up its shuffle files."""

    def keep(self, df: DataFrame) -> DataFrame:
        with session_settings(df.sparkSession, _STEP_SETTINGS):
            return super().keep(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise `df` in a separate scratch space so that it survives this one's cleanup."""
        return StepScratch(df.sparkSession).keep(df)


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read `<input_dir>/<table_name>.parquet`. A single file may be read by only one task, so it is repartitioned."""
    path = f"{input_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if HadoopFileSystem(spark, path).is_file(path)
        else df
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def quoted_columns(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so that names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and deduplicate the rest, keeping the row with the greatest `content` per key.

    The duplicate check shuffles only the key column, so full rows are not shuffled if the key is already unique.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    rank_col = temp_column_name()
    tiebreaker = xxhash64(to_json(struct(*quoted_columns(df))))
    window = Window.partitionBy(key).orderBy(desc_nulls_last(content), tiebreaker)
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string, deduplicated by id."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def running_total(
    df: DataFrame, order_cols: Sequence[str], value_col: str, materialize: Materializer
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` ordered by `order_cols`, which must have no ties.

    Sums are computed within range partitions, so only one offset per shuffle partition has to be broadcast.
    `df` is read twice because Spark samples it to choose the range boundaries.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partition_col = temp_column_name()
    offset_col = temp_column_name()
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn(
            partition_col, spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(partition_col).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = partition_sums.select(
        partition_col, sum_preceding(Window.orderBy(partition_col)).alias(offset_col)
    )
    prefix_sum = col(offset_col) + sum_preceding(
        Window.partitionBy(partition_col).orderBy(*order_cols)
    )
    return (
        partitioned.join(broadcast(offsets), partition_col)
        .withColumn("before", prefix_sum)
        .drop(partition_col, offset_col)
    )
