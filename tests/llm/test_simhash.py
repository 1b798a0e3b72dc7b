import random
import re

import pytest
import xxhash

from spinledger.llm.simhash import (
    fingerprints,
    find_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import (
    apply_random_edits,
    build_edge_case_corpus,
    generate_words,
    table,
)
from tests.support import collect_sorted_rows


def to_signed_int64(unsigned: int) -> int:
    return unsigned - (unsigned >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    terms = set(re.findall(r"[^\t-\r -/:-@\[-`{-~]+", (text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), seed=42), min(len(term), 12))
        for term in terms
    ]
    bit_sums = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_simhash_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    base_words = generate_words(rng, 2000)
    texts = build_edge_case_corpus(
        map(
            " ".join,
            [
                base_words,
                apply_random_edits(rng, base_words, 3),
                generate_words(rng, 2000, "pe qui zu"),
            ],
        )
    )
    table(spark, texts).write.parquet(path := str(tmp_path / "documents"))
    fingerprints_df = fingerprints(spark.read.parquet(path))
    assert collect_sorted_rows(fingerprints_df) == [
        (doc_id, simhash(text)) for doc_id, text in texts.items()
    ]
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    base_hash, edited_hash, unrelated_hash = map(simhash, list(texts.values())[:3])
    assert (
        hamming_distance(base_hash, edited_hash) <= 3
        and hamming_distance(base_hash, unrelated_hash) > 16
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "chunk_size"), [(3, 6, 256), (4, 5, 16), (0, 1, 16)]
)
def test_hamming_radius_search_matches_brute_force(spark, radius, blocks, chunk_size):
    rng = random.Random(radius)
    base_hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    )
    hashes = {
        doc_id: to_signed_int64(
            rng.choice([base_hashes[2], rng.choice(base_hashes)]) ^ mask
        )
        for doc_id, mask in enumerate(flip_masks)
    }
    fingerprints_df = spark.createDataFrame(
        list(hashes.items()), "doc_id long, fingerprint long"
    )

    neighbors = {
        doc_id: [
            other_id
            for other_id in hashes
            if hamming_distance(doc_hash, hashes[other_id]) <= radius
        ]
        for doc_id, doc_hash in hashes.items()
    }
    result_df = find_near_duplicates(
        fingerprints_df, radius, blocks, chunk_size
    ).select("doc_id", "n_near", "first_near_id")
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(neighbor_ids) - 1, min(neighbor_ids))
        for doc_id, neighbor_ids in neighbors.items()
    ]

    canonical_ids = set(
        {doc_hash: doc_id for doc_id, doc_hash in reversed(hashes.items())}.values()
    )
    expected_pairs = [
        (a, b, hamming_distance(hashes[a], hashes[b]))
        for a in canonical_ids
        for b in neighbors[a]
        if a < b and b in canonical_ids
    ]
    assert collect_sorted_rows(
        find_near_duplicate_pairs(fingerprints_df, radius, blocks, chunk_size)
    ) == sorted(expected_pairs)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(fingerprints(table(spark, {}))).count() == 0
