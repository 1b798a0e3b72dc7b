import math

import numpy as np

from spinledger.llm import queries, queries_sql
from spinledger.llm.semantic import deduplicate_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows


def create_embeddings_df(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id long, embedding array<{element_type}>"
        ).coalesce(3)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_probing_all_cells_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))[np.minimum(rng.integers(18, size=300), 11)]
    vectors = (centroids + rng.normal(scale=0.33, size=centroids.shape)) * rng.uniform(
        0.1, 9, (300, 1)
    )
    vectors = vectors[rng.integers(300, size=400)]
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        400, dtype=bool
    )
    component_ids = find_connected_components(range(400), zip(*np.nonzero(adjacency)))
    result_df = deduplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        cells=3,
        probes=3,
        block_size=90,
    )
    assert collect_sorted_rows(result_df) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(400)
    ]


def test_finds_pairs_just_above_threshold_among_random_vectors(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(2000) < 1500, 0.901, 0.899)[:, None]
    vectors = np.concatenate(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    duplicates = (
        deduplicate_vectors(
            create_embeddings_df(spark, enumerate(vectors.tolist()), "float")
        )
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.vec_id - 2000 == row.component_id < 1500 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.95 * 1500


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, -1.0]),
        (24, [1.0, 1.0, 0.0]),
    ]
    valid_vector_rows += [
        (25, [0.0, 0.0, 2.0]),
        (26, [0.0, 0.0, 3.0]),
        (20, [1.0, 1.0]),
        (20, [-5.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    assert collect_sorted_rows(
        deduplicate_vectors(
            create_embeddings_df(
                spark, [*enumerate(invalid_vectors), *valid_vector_rows]
            )
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
            (23, 0, 23, True),
            (24, 0, 24, True),
        ],
        *[(25, 1, 25, True), (26, 1, 25, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_vectors(create_embeddings_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.near_duplicate_vectors(spark, sample_tables)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_VECTORS, sample_tables)
