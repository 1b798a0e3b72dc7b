"""Reconciliation counts for validating the models written by a transform job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from spinledger.operators.staging import PLAYED_MONTH
from spinledger.plans.transform import MARTS, read_model
from spinledger.schemas import STAGED_PLAYS
from spinledger.sources.warehouse import Version


def play_totals(version: Version) -> DataFrame:
    """Return row counts and play totals per listener and model. A listener's four play totals must match."""
    plays = read_model(version, STAGED_PLAYS)
    play_counts = plays.select(
        "listener_id", lit(STAGED_PLAYS).alias("model"), lit(1).alias("play_count")
    )
    for name in MARTS:
        play_counts = play_counts.union(
            read_model(version, name).select("listener_id", lit(name), "play_count")
        )
    return play_counts.groupBy("listener_id", "model").agg(
        count("*").alias("row_count"), F.sum("play_count").alias("play_total")
    )


def compare_months(before: Version, after: Version) -> DataFrame:
    """Compare the staged table's monthly row counts between two versions and flag months with new files."""

    def tag_with_state(plays: DataFrame, state: str) -> DataFrame:
        listener = col("listener_id") if state == "after" else lit(None)
        return plays.select(
            col(PLAYED_MONTH).alias("month"),
            lit(state).alias("state"),
            listener.alias("listener"),
        )

    tagged_plays = (
        tag_with_state(after.read(STAGED_PLAYS), "after")
        .union(tag_with_state(before.read(STAGED_PLAYS), "before"))
        .union(
            tag_with_state(
                after.read_beyond(STAGED_PLAYS, before.folders(STAGED_PLAYS)),
                "new file",
            )
        )
    )
    return tagged_plays.groupBy("month").agg(
        count_if(col("state") == "before").alias("rows_before"),
        count_if(col("state") == "after").alias("rows_after"),
        count_distinct("listener").alias("listeners_after"),
        bool_or(col("state") == "new file").alias("rewritten"),
    )
