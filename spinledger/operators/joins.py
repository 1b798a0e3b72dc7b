"""Null-safe and Bloom filter joins between large tables and per-key data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in 64-bit words, which caps the number of rows that `split_by_bloom_filter` broadcasts.
SIEVE_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `left`.

    This also mitigates skew from hot keys. Adaptive query execution splits a skewed partition only when both
    sides come directly from a shuffle. A plain join to an aggregate on the same keys never qualifies, since
    it reuses the aggregate's partitioning. Null-safe keys always force their own shuffles.
    """
    key_aliases = {key: f"{key}__joined" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` as a sort-merge join, to avoid a broadcast when both sides grow with the data.

    Spark estimates a side's size from its compressed files, ignoring rows added by generators such as `explode`.
    """
    return null_safe_join(left, right.hint("merge"), keys, how)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and definite non-matches.

    Each key sets two bits in a fixed-size Bloom filter. More keys raise the false positive rate, but memory
    use stays bounded. Keys are compared using null-safe equality.
    """
    # Equal numbers of different widths hash differently, so cast both sides to their common type before hashing.
    common_schema = df.select(*keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    ).alias("sieve_hash")
    word_index = pmod(shiftright("sieve_hash", 12), lit(SIEVE_WORDS))
    mask = expr(
        "shiftleft(1L, int(sieve_hash & 63)) | shiftleft(1L, int(shiftright(sieve_hash, 6) & 63))"
    )
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("sieve_word"))
        .agg(bit_or(mask).alias("sieve_bits"))
    )
    probed = df.select("*", key_hash).join(
        broadcast(bloom_filter), word_index == col("sieve_word"), "left"
    )
    might_match = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on the latter's columns, using a Bloom filter to avoid shuffling most non-matches."""
    return null_safe_join(
        split_by_bloom_filter(df, keys_df)[0], keys_df, keys_df.columns, "left_semi"
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`. Scans `df` twice, but shuffles only possible matches."""
    candidates, non_matches = split_by_bloom_filter(df, keys_df)
    return non_matches.union(
        null_safe_join(candidates, keys_df, keys_df.columns, "left_anti")
    )
