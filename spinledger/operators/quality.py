"""Not-null and uniqueness checks for any DataFrame. Failures are reported as rows instead of raised."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from spinledger.schemas import FEEDS, SCROBBLE_KEY

_GROUP_COLUMN = "check_group"


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate values of `key` with their row count in `copies`. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*per, *key).agg(count("*").alias("copies"))
    )
    return key_counts.filter(col("copies") > 1)


def run_checks(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Mapping[str, Sequence[str]] | None = None,
    per: str | None = None,
    expected_groups: Sequence = (),
) -> DataFrame:
    """Run data quality checks and return one row per check, or per check and value of the `per` column.

    `unique` maps a label to its key columns. `expected_groups` are reported even if they have no rows. A check
    that references a missing column fails with null `violations`, and the remaining checks still run.
    """
    if per is None:
        single_group = df.withColumn("whole_table", lit(True))
        return run_checks(single_group, not_null, unique, "whole_table", [True]).drop(
            "whole_table"
        )

    df_with_group = df.withColumn(_GROUP_COLUMN, col(per))
    available_cols = set(df.columns)
    null_counts, count_dfs, results = [], [], []
    for column in not_null:
        count_col = f"violations_{len(results)}" if column in available_cols else None
        results.append(_build_check_result("not_null", column, count_col))
        if count_col:
            null_counts.append(count_if(col(column).isNull()).alias(count_col))
    for label, key in (unique or {}).items():
        count_col = (
            f"violations_{len(results)}" if available_cols.issuperset(key) else None
        )
        results.append(_build_check_result("unique", label, count_col))
        if count_col:
            count_dfs.append(
                find_duplicate_keys(df_with_group, key, [_GROUP_COLUMN]).select(
                    _GROUP_COLUMN, lit(1).alias(count_col)
                )
            )

    # Compute the row count and all not-null checks in a single pass.
    count_dfs.append(
        df_with_group.groupBy(_GROUP_COLUMN).agg(
            count("*").alias("rows_checked"), *null_counts
        )
    )
    if expected_groups:
        count_dfs.append(
            df.sparkSession.range(1).select(
                explode(lit(list(expected_groups))).alias(_GROUP_COLUMN)
            )
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy(col(_GROUP_COLUMN).alias(per))
        .agg(array(*results).alias("results"))
        .select(per, inline("results"))
    )


def _sum_or_zero(count_col: str) -> Column:
    return coalesce(F.sum(count_col), lit(0))


def _build_check_result(check_name: str, label: str, count_col: str | None) -> Column:
    violations = _sum_or_zero(count_col) if count_col else lit(None).cast("long")
    return struct(
        lit(check_name).alias("check_name"),
        lit(label).alias("column_name"),
        _sum_or_zero("rows_checked").alias("rows_checked"),
        violations.alias("violations"),
        violations.eqNullSafe(0).alias("passed"),
    )


def check_plays(plays: DataFrame) -> DataFrame:
    """Run the standard data quality checks on staged plays, per feed."""
    return run_checks(
        plays,
        not_null=["track_name", "artist_name", "played_at"],
        unique={"play_key": SCROBBLE_KEY},
        per="source",
        expected_groups=FEEDS,
    )
