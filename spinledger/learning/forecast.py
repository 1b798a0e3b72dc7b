"""Forecast weekly play counts for each active listener.

A linear regression combines a listener's recent and longer-term weekly averages. It is trained on rolling cutoffs
at every earlier Monday whose forecast horizon had ended by the prediction cutoff, with no lookback limit.
"""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from spinledger.learning.models import (
    ModelResult,
    feature_vector,
    report_metrics,
    store,
)
from spinledger.operators.staging import count_plays
from spinledger.sources.scratch import Scratch

ACTIVE_WEEKS = 12
WEEKS_AHEAD = 4

# Lookback windows for the moving-average features, in weeks before a cutoff.
_WINDOW_WEEKS = (1, 4, ACTIVE_WEEKS)


def _build_examples(plays: DataFrame, cut: date) -> DataFrame:
    """Build one row per cutoff (`weeks_back` from `cut`), listener active before it, and forecast week (`ahead`)."""
    observed_plays = plays.filter(
        col("played_date") < cut + timedelta(weeks=WEEKS_AHEAD)
    )
    weekly_counts = count_plays(
        observed_plays,
        "listener_id",
        floor(datediff("played_date", lit(cut)) / 7).alias("week"),
    )
    # Each week affects only a few nearby cutoffs, so the example count scales with the plays, not their date range.
    cutoff_offsets = sequence(
        -col("week") - ACTIVE_WEEKS, -col("week") + WEEKS_AHEAD - 1
    )

    def sum_plays_between(start: int, end: int) -> Column:
        return F.sum(
            when(col("week").between(start, end), col("play_count")).otherwise(0)
        )

    mean_cols = [f"mean_{window}" for window in _WINDOW_WEEKS]
    return (
        weekly_counts.withColumn("weeks_back", explode(cutoff_offsets))
        .filter((col("weeks_back") == 0) | (col("weeks_back") >= WEEKS_AHEAD))
        .withColumn("week", col("week") + col("weeks_back"))
        .groupBy("listener_id", "weeks_back")
        .agg(
            *(
                (sum_plays_between(-window, -1) / window).alias(name)
                for window, name in zip(_WINDOW_WEEKS, mean_cols)
            ),
            array(
                *(sum_plays_between(week, week) for week in range(WEEKS_AHEAD))
            ).alias("coming"),
        )
        .filter(_baseline_prediction() > 0)
        .select(
            "listener_id",
            "weeks_back",
            *mean_cols,
            posexplode("coming").alias("ahead", "actual_plays"),
        )
    )


def _baseline_prediction() -> Column:
    return col(f"mean_{ACTIVE_WEEKS}")


def _with_prediction(train_df: DataFrame, test_df: DataFrame, folder: str) -> DataFrame:
    """Fit and save the model, then score `test_df`. With no training data, predict the listener's weekly average."""
    if train_df.isEmpty():
        return test_df.withColumn("prediction", _baseline_prediction())
    features = feature_vector(
        [
            *(col(f"mean_{window}") for window in _WINDOW_WEEKS),
            _baseline_prediction() * col("ahead"),
        ]
    )
    # Variance grows with the count. Sample weights keep one very active account from dominating the fit.
    weighted = train_df.withColumns(
        {"features": features, "weight": 1 / (1 + _baseline_prediction())}
    )
    estimator = LinearRegression(
        labelCol="actual_plays", weightCol="weight", fitIntercept=False, regParam=0.01
    )
    model = estimator.fit(weighted)
    model.save(f"{folder}/regression")
    return model.transform(test_df.withColumn("features", features))


def forecast_weeks(plays: DataFrame, cut: date, folder: str) -> ModelResult:
    """Return each active listener's `forecast` and `actual_plays` for each of the four weeks starting at `cut`.

    The metrics compare the model's squared error with two baselines: predicting zero and repeating the last week.
    """
    with Scratch(plays.sparkSession) as scratch:
        examples = scratch.keep(_build_examples(plays, cut))
        predictions = _with_prediction(
            examples.filter("weeks_back > 0"), examples.filter("weeks_back = 0"), folder
        )
        forecasts = predictions.select(
            "listener_id",
            date_add(lit(cut), col("ahead") * 7).alias("week_start"),
            "actual_plays",
            greatest("prediction", lit(0.0)).alias("forecast"),
            col("mean_1").alias("last_week"),
        )
        forecasts = store(forecasts, folder, "predictions")
    estimates = {
        "model": col("forecast"),
        "zero": lit(0),
        "last_week": col("last_week"),
    }
    errors = [
        F.sum((col("actual_plays") - estimate) ** 2).alias(f"{name}_error")
        for name, estimate in estimates.items()
    ]
    return report_metrics(
        forecasts.drop("last_week"), folder, forecasts.agg(*errors).first().asDict()
    )
