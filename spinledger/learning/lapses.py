"""Churn prediction for active listeners.

A logistic regression predicts inactivity from recency and play volume. It is trained on examples from earlier
cutoffs whose labels were fully observed by the prediction cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from spinledger.learning.models import (
    ModelResult,
    evaluate_classifier,
    feature_vector,
    report_metrics,
    store,
)
from spinledger.operators.staging import count_plays
from spinledger.sources.scratch import Scratch

ACTIVE_DAYS = 90
INACTIVE_DAYS = 60

# Spacing of the training cutoffs, back to the first play. No label window extends past the prediction cutoff.
_CUTOFF_INTERVAL_DAYS = 30
_PRIOR_WEIGHT = 0.01


def _build_examples(plays: DataFrame, cut: date) -> DataFrame:
    """Build one row per cutoff (`days_back` from `cut`) and listener active before that cutoff."""
    daily_counts = count_plays(
        plays.filter(col("played_date") < cut + timedelta(INACTIVE_DAYS)),
        "listener_id",
        "played_date",
    )
    age = col("age")
    age_at_cutoff = datediff(lit(cut), "played_date")
    # Each day affects only a few nearby cutoffs, so the example count scales with the plays, not their date range.
    min_offset = (
        ceil((age_at_cutoff - ACTIVE_DAYS) / _CUTOFF_INTERVAL_DAYS)
        * _CUTOFF_INTERVAL_DAYS
    )
    cutoff_offsets = sequence(
        min_offset, age_at_cutoff + INACTIVE_DAYS - 1, lit(_CUTOFF_INTERVAL_DAYS)
    )

    def sum_recent_plays(window_days: int) -> Column:
        return F.sum(when(age.between(1, window_days), col("play_count")).otherwise(0))

    return (
        daily_counts.withColumn("days_back", explode(cutoff_offsets))
        .filter((col("days_back") == 0) | (col("days_back") >= INACTIVE_DAYS))
        .withColumn("age", age_at_cutoff - col("days_back"))
        .groupBy("listener_id", "days_back")
        .agg(
            sum_recent_plays(ACTIVE_DAYS).alias("recent_plays"),
            sum_recent_plays(30).alias("month_plays"),
            sum_recent_plays(7).alias("week_plays"),
            count_if(age > 0).alias("active_days"),
            F.min(when(age > 0, age)).cast("long").alias("idle_days"),
            bool_and(age > 0).alias("lapsed"),
        )
        .filter(col("recent_plays") > 0)
    )


def _features() -> list[Column]:
    count_cols = (
        "recent_plays",
        "month_plays",
        "week_plays",
        "active_days",
        "idle_days",
    )
    missed_active_days = col("idle_days") * col("active_days") / ACTIVE_DAYS
    return [
        *map(log1p, count_cols),
        log1p(missed_active_days),
        col("idle_days") / ACTIVE_DAYS,
    ]


def _train(examples: DataFrame, model_path: str) -> None:
    """Fit and save the classifier. A weak prior for both classes keeps the fit well-defined for any training set."""
    features = _features()
    observed = examples.select(
        feature_vector(features), col("lapsed").cast("double"), lit(1.0)
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        feature_vector([lit(0)] * len(features)),
        col("id").cast("double"),
        lit(_PRIOR_WEIGHT),
    )
    estimator = LogisticRegression(
        regParam=0.01, maxIter=50, tol=1e-4, weightCol="weight", family="binomial"
    )
    estimator.fit(observed.union(prior).toDF("features", "label", "weight")).save(
        model_path
    )


def _score(examples: DataFrame, model_path: str) -> DataFrame:
    scored = LogisticRegressionModel.load(model_path).transform(
        examples.withColumn("features", feature_vector(_features()))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select(
        "listener_id", "recent_plays", "idle_days", "lapsed", probability
    )


def predict_lapses(plays: DataFrame, cut: date, folder: str) -> ModelResult:
    """For each listener active before `cut`, predict the `probability` of no plays in the 60 days starting at `cut`.

    The model is saved to a new folder. The returned `lapsed` label is the observed outcome and is never a model input.
    """
    with Scratch(plays.sparkSession) as scratch:
        examples = scratch.keep(_build_examples(plays, cut))
        _train(examples.filter("days_back > 0"), f"{folder}/classifier")
        scored = store(
            _score(examples.filter("days_back = 0"), f"{folder}/classifier"),
            folder,
            "predictions",
        )
    return report_metrics(scored, folder, evaluate_classifier(scored, "lapsed"))
