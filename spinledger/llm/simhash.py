"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku, Jain and Das Sarma, 2007).

Everything here is built from DataFrame functions and runs in the JVM.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    forall,
    inline,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from spinledger.llm.frames import StepScratch, keyed_texts
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

BITS = 64
# Each 64-bit sum packs the weighted counts for two bit positions into two 32-bit lanes.
_LANE_BITS = 32
_BUCKET_KEY = ("table", "key")


def length_weight(term: Column) -> Column:
    """Weight a term by its capped length, a proxy for rarity that needs no corpus statistics."""
    return least(length(term), lit(12))


def fingerprints(
    documents: DataFrame, weight_fn: Callable[[Column], Column] = length_weight
) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint`. Texts with similar terms differ in few bits.

    Terms are the distinct lowercase words, split on whitespace and ASCII punctuation. Each fingerprint bit is the
    weighted majority of that bit across the term hashes; a tie gives 0. `weight_fn` must return non-negative integers
    that sum to less than 2**31 per text. Weights are aggregated map-side, so only one row per document is shuffled.

    Null, empty and term-free texts have fingerprint 0, and long texts are never truncated. Rows with a null id are
    dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty input gives empty output.
    """
    terms = array_distinct(split(lower("text"), r"[\s\p{Punct}]+"))
    weighted_terms = (
        keyed_texts(documents)
        .select("doc_id", explode_outer(terms).alias("term"))
        .select(
            "doc_id",
            xxhash64("term").alias("hash"),
            when(col("term") != "", weight_fn(col("term")))
            .otherwise(0)
            .cast("long")
            .alias("weight"),
        )
    )
    lane_lsb_mask = (1 << _LANE_BITS) + 1
    low_lane_mask = (1 << _LANE_BITS) - 1
    bit_sums = [
        expr(f"sum((shiftright(hash, {bit}) & {lane_lsb_mask}) * weight) AS ayes_{bit}")
        for bit in range(_LANE_BITS)
    ]
    bits = (
        f"if(2 * (shiftright(ayes_{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {low_lane_mask}) > total, {_long_literal(1 << bit)}, 0L)"
        for bit in range(BITS)
    )
    weight_totals = weighted_terms.groupBy("doc_id").agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    return weight_totals.select("doc_id", expr(" | ".join(bits)).alias("fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_duplicates(
    fingerprints_df: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    chunk_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `n_near` and `first_near_id` for each output row of `fingerprints`.

    `n_near` counts all other documents within `radius` bits, and `first_near_id` is the smallest id among them
    and the document itself. `num_blocks` and `chunk_size` only affect performance: more blocks mean more tables
    with longer keys, and a task compares two chunks of about `chunk_size` fingerprints at a time.
    """
    with StepScratch(fingerprints_df.sparkSession) as scratch:
        fingerprints_df = scratch.keep(fingerprints_df.select("doc_id", "fingerprint"))
        distinct_df = _collapse_duplicates(fingerprints_df)
        neighbour_stats = _find_neighbours(
            distinct_df, radius, num_blocks, chunk_size, scratch.keep
        ).select(
            "fingerprint",
            aggregate(
                "near.copies", lit(0).cast("long"), lambda acc, copies: acc + copies
            ),
            array_min("near.first_id"),
        )
        totals = (
            distinct_df.union(neighbour_stats)
            .groupBy("fingerprint")
            .agg(
                (F.sum("copies") - 1).alias("n_near"),
                F.min("first_id").alias("first_near_id"),
            )
        )
        return scratch.result(null_safe_join(fingerprints_df, totals, ["fingerprint"]))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    chunk_size: int = 256,
) -> DataFrame:
    """Return `doc_id`, `other_id` and `distance` for each pair of distinct fingerprints within `radius` bits.

    Each pair appears once, with `doc_id < other_id`. Documents with identical fingerprints are represented by
    their smallest id.
    """
    with StepScratch(fingerprints_df.sparkSession) as scratch:
        neighbours = _find_neighbours(
            scratch.keep(_collapse_duplicates(fingerprints_df)),
            radius,
            num_blocks,
            chunk_size,
            scratch.keep,
        )
        pairs = neighbours.select(
            "fingerprint", "first_id", explode("near").alias("other")
        ).select(
            col("first_id").alias("doc_id"),
            col("other.first_id").alias("other_id"),
            hamming_distance(col("fingerprint"), col("other.fingerprint")).alias(
                "distance"
            ),
        )
        return scratch.result(pairs.filter("doc_id < other_id"))


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{bits - (bits >> 63 << 64)}L"


def _long_array_literal(values: list[int]) -> str:
    return f"cast(array({', '.join(map(_long_literal, values))}) AS array<long>)"


def _collapse_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    return fingerprints_df.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )


def _table_masks(radius: int, num_blocks: int) -> tuple[Column, Column]:
    """Return each table's key mask (the leading blocks of its permutation) and the masks of the blocks it skips.

    Two fingerprints within the radius differ in at most `radius` blocks, so they share a key in some table.
    They differ in every block that the first such table skips, which lets only that table emit the pair.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    key_blocks = list(combinations(masks, num_blocks - radius))
    skipped_masks = [
        [mask for mask in masks if mask < leading[-1] and mask not in leading]
        for leading in key_blocks
    ]
    return expr(_long_array_literal(list(map(sum, key_blocks)))), expr(
        f"array({', '.join(map(_long_array_literal, skipped_masks))})"
    )


def _find_neighbours(
    distinct_df: DataFrame,
    radius: int,
    num_blocks: int,
    chunk_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return fingerprints with `near` arrays of neighbours. Each neighbour is in exactly one of a fingerprint's arrays.

    Each table bucket is split into chunks and self-joined, giving one row per pair of chunks. This spreads a
    skewed bucket across many tasks and avoids creating a row per pair of fingerprints.
    """
    key_masks, skipped_masks = _table_masks(radius, num_blocks)
    entries = distinct_df.select("*", posexplode(key_masks).alias("table", "mask"))
    entries = entries.withColumn(
        "key", col("fingerprint").bitwiseAND(col("mask"))
    ).drop("mask")
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).count().filter("count > 1")
    chunks = materialize(
        null_safe_join(
            entries,
            bucket_sizes.select(
                *_BUCKET_KEY, ceil(col("count") / chunk_size).alias("chunks")
            ),
            _BUCKET_KEY,
        )
        .groupBy(
            *_BUCKET_KEY,
            "chunks",
            pmod(xxhash64("fingerprint"), "chunks").alias("chunk"),
        )
        .agg(collect_list(struct(*distinct_df.columns)).alias("members"))
    )
    replicated = chunks.select(
        *_BUCKET_KEY, "chunk", explode(sequence(lit(0), col("chunks") - 1)), "members"
    )
    chunk_pairs = replicated.toDF(*_BUCKET_KEY, "own", "other", "members").join(
        replicated.toDF(*_BUCKET_KEY, "other", "own", "others"),
        [*_BUCKET_KEY, "own", "other"],
    )

    def should_emit_pair(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        is_first_table = forall(
            "passed_over", lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        return bit_count(diff_bits).between(1, radius) & is_first_table

    probes = chunk_pairs.select(
        inline("members"), "others", skipped_masks[col("table")].alias("passed_over")
    )
    return probes.select(
        "fingerprint", "first_id", F.filter("others", should_emit_pair).alias("near")
    )
