import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import linking, queries, queries_sql
from spinledger.llm.batches import lengths_to_offsets
from spinledger.llm.jaccard import SkippingJoin, drop_near_duplicates, jaccard_join
from spinledger.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    apply_random_edits,
    build_edge_case_corpus,
    generate_words,
    table,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def cluster_by_brute_force(texts: dict, width: int, threshold: Fraction) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    sets = {doc_id: build_shingles(words_of(text)) for doc_id, text in texts.items()}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    labels = find_connected_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id], degrees[doc_id]) for doc_id in sets
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-threshold duplicates of many lengths, a dense cluster, a chain and boilerplate-only overlaps."""
    rng, texts = random.Random(seed), []
    for length in [3, 5, 8, 12, 20, 30, 45, 70, 110, 200, 400]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(9)
        ]
    cluster_words = generate_words(rng, 150)
    chain_words = generate_words(rng, 300)
    boilerplate = generate_words(rng, 40)
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 5)]
    texts += [boilerplate + generate_words(rng, rng.randint(1, 30)) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(4, "0.85", 400_000), (5, "0.8", 6000), (1, "0.5", 9000)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, block):
    texts = build_edge_case_corpus(generate_near_duplicates(width))
    joined_df = jaccard_join(table(spark, texts), width, float(threshold), block)
    assert collect_sorted_rows(joined_df) == cluster_by_brute_force(
        texts, width, Fraction(threshold)
    )


def test_components_are_exact_without_counting_links(spark):
    texts = build_edge_case_corpus(generate_near_duplicates(7))
    joined_df = jaccard_join(
        table(spark, texts), 4, 0.85, block_shingles=900, count_links=False
    )
    assert collect_sorted_rows(joined_df) == [
        row[:3] for row in cluster_by_brute_force(texts, 4, Fraction("0.85"))
    ]


def test_large_near_duplicate_cluster_is_connected_with_linear_work(spark):
    original = " ".join(generate_words(random.Random(2), 100))
    documents_df = table(
        spark, {doc_id: f"{original} {doc_id}" for doc_id in range(2000)}, untidy=False
    )
    rows_processed = spark.sparkContext.accumulator(0)
    link_tile = linking._link_tile
    with mock.patch.object(
        linking,
        "_link_tile",
        lambda tile, compare: rows_processed.add(len(tile)) or link_tile(tile, compare),
    ):
        joined_df = jaccard_join(documents_df, block_shingles=10_000, count_links=False)
    assert joined_df.filter("component_id = 0").count() == 2000
    assert 2000 <= rows_processed.value <= 4 * 2000


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    words = generate_words(random.Random(1), 104)
    documents_df = table(
        spark,
        {
            5: " ".join(words),
            3: " ".join(words[:84]),
            9: " ".join(words[21:]),
            1: None,
            2: None,
        },
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "count")) == [
        (1, "count"),
        (2, "count"),
        (3, "count"),
        (9, "count"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, {})).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    actual_df = queries.near_duplicate_documents(spark, sample_tables)
    assert_matches_sql(actual_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_tables)


@pytest.mark.parametrize("seed", range(12))
def test_skipping_join_matches_brute_force(seed):
    rng = random.Random(seed)
    threshold = Fraction(rng.choice([30, 50, 80, 85, 100]), 100)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(4)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randint(0, 4))) or {0}
        for _ in range(80)
    ]
    join = SkippingJoin(
        np.uint64([token for s in sets for token in s]),
        lengths_to_offsets(list(map(len, sets))),
        threshold,
    )
    assert {int(probe): matches.tolist() for probe, matches in join.answers(50)} == {
        probe: [
            candidate
            for candidate, s in enumerate(sets)
            if len(sets[probe] & s) >= threshold * len(sets[probe] | s)
        ]
        for probe in range(50)
    }


def test_near_duplicate_cluster_needs_one_candidate_lookup():
    sets = [[*range(100), 1000 + i] for i in range(30)]
    join = SkippingJoin(
        np.uint64(sets).ravel(), lengths_to_offsets([101] * 30), Fraction(4, 5)
    )
    find_candidates, probes = join._candidates, []
    join._candidates = lambda probe: probes.append(probe) or find_candidates(probe)
    assert [len(matches) for _, matches in join.answers(30)] == [30] * 30
    assert len(probes) == 1


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 a\x00\x00 abcdefgh abcdefghi ABCDEFGHI abcdefgh12345678 12345678abcdefgh É é",
    ]
    tokenized = split_words(pa.array(texts))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(tokenized.offsets).tolist() == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )
