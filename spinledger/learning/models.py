"""Shared utilities for the ML jobs: the result type, output table storage and metrics reporting."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, try_divide

from spinledger.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and evaluation metrics."""

    rows: DataFrame
    quality: dict[str, float | int | None]


def store(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write a new Parquet table to a job's output folder and read it back."""
    df.write.parquet(f"{folder}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{table_name}")


def report_metrics(predictions: DataFrame, folder: str, metrics: dict) -> ModelResult:
    """Log the quality figures and leave them beside the model as `quality.json`."""
    log.info("quality of the model in %s: %s", folder, metrics)
    HadoopFileSystem(predictions.sparkSession, folder).create_text(
        f"{folder}/quality.json", json.dumps(metrics)
    )
    return ModelResult(predictions, metrics)


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into an MLlib feature vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def evaluate_classifier(predictions: DataFrame, label_col: str) -> dict:
    """Return the row count, positive count and ROC AUC. The AUC is None unless both classes are present.

    Probabilities are binned to four decimal places, so at most 10,001 rows need to be sorted.
    """
    bins = predictions.groupBy(F.round("probability", 4).alias("level")).agg(
        count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no")
    )
    negatives_below = F.sum("no").over(Window.orderBy("level")) - col("no") / 2
    metrics = bins.withColumn("wins", col("yes") * negatives_below).agg(
        coalesce(F.sum(col("yes") + col("no")), lit(0)).alias("rows"),
        coalesce(F.sum("yes"), lit(0)).alias("positives"),
        try_divide(F.sum("wins"), F.sum("yes").cast("double") * F.sum("no")).alias(
            "auc"
        ),
    )
    return metrics.first().asDict()
