"""Predict the probability that a listener skips a track.

The model is additive: the global skip rate plus effects for the listener, the artist, the listener-artist pair
and the track. Each effect is the group's mean residual after the earlier effects, shrunk towards zero according to
how much of the between-group variance is noise (empirical Bayes). Fitting requires only aggregations.
"""

import json
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
)

from spinledger.learning.models import (
    ModelResult,
    evaluate_classifier,
    report_metrics,
    store,
)
from spinledger.operators.joins import null_safe_join
from spinledger.schemas import TRACK_KEY
from spinledger.sources.files import HadoopFileSystem

_GROUPS = {
    "listener": ("listener_id",),
    "artist": ("artist_name",),
    "taste": ("listener_id", "artist_name"),
    "track": TRACK_KEY,
}

# Groups well above this size get roughly equal weight in the between-group variance estimate.
_FULL_WEIGHT_STARTS = 10
_MIN_PROBABILITY = 0.001


def _with_effect(
    starts: DataFrame, group_name: str, group_stats: DataFrame, icc: float
) -> DataFrame:
    """Add the group effect to `probability`. `icc` is the ratio of between-group variance to per-start variance."""
    effect = icc * col("residual") / (icc * col("starts") + 1)
    joined = null_safe_join(
        starts,
        group_stats.select(*_GROUPS[group_name], effect.alias("effect")),
        _GROUPS[group_name],
        "left",
    )
    return joined.withColumn(
        "probability", col("probability") + coalesce("effect", lit(0))
    ).drop("effect")


def _intraclass_correlation() -> Column:
    """Build an aggregate over group statistics that estimates the correlation between starts in the same group."""
    weight = 1 / (col("starts") + _FULL_WEIGHT_STARTS) ** 2
    cross_products = col("residual") ** 2 - col("squares")
    num_pairs = col("starts") ** 2 - col("starts")
    covariance = try_divide(F.sum(weight * cross_products), F.sum(weight * num_pairs))
    return greatest(
        try_divide(covariance * F.sum("starts"), F.sum("squares")), lit(0.0)
    )


def train(starts: DataFrame, model_dir: str) -> None:
    """Fit the model on the output of `exports.track_starts` and save it to a new directory."""
    base_rate = starts.agg((count_if("skipped") + 1) / (count("*") + 2)).first()[0]
    fitted = starts.withColumn("probability", lit(base_rate))
    icc_by_group = {}
    residual = col("skipped").cast("double") - col("probability")
    agg_exprs = [
        count("*").alias("starts"),
        F.sum(residual).alias("residual"),
        F.sum(residual**2).alias("squares"),
    ]
    for group_name, group_keys in _GROUPS.items():
        group_stats = store(
            fitted.groupBy(*group_keys).agg(*agg_exprs), model_dir, group_name
        )
        icc_by_group[group_name] = group_stats.agg(_intraclass_correlation()).first()[0]
        fitted = _with_effect(fitted, group_name, group_stats, icc_by_group[group_name])
    model_json = json.dumps({"overall": base_rate, "signals": icc_by_group})
    HadoopFileSystem(starts.sparkSession, model_dir).create_text(
        f"{model_dir}/model.json", model_json
    )


def score(starts: DataFrame, model_dir: str) -> DataFrame:
    """Add the skip `probability` predicted by the saved model. Unseen listeners and tracks get a zero effect."""
    spark = starts.sparkSession
    model = json.loads(
        HadoopFileSystem(spark, model_dir).read_text(f"{model_dir}/model.json")
    )
    scored = starts.withColumn("probability", lit(model["overall"]))
    for group_name, icc in model["signals"].items():
        scored = _with_effect(
            scored, group_name, spark.read.parquet(f"{model_dir}/{group_name}"), icc
        )
    clipped = least(
        greatest("probability", lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return scored.withColumn("probability", clipped)


def predict_skips(starts: DataFrame, cutoff_date: date, model_dir: str) -> ModelResult:
    """Train on track starts that ended before `cutoff_date`, then score those that ended on or after it."""
    end_date = col("played_at").cast("date")
    train(starts.filter(end_date < cutoff_date), model_dir)
    predictions = store(
        score(starts.filter(end_date >= cutoff_date), model_dir),
        model_dir,
        "predictions",
    )
    return report_metrics(
        predictions, model_dir, evaluate_classifier(predictions, "skipped")
    )
