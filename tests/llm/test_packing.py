import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest

from spinledger.llm import queries
from spinledger.llm.packing import (
    CutCosts,
    find_optimal_cuts,
    pack_sequences,
    explode_pieces,
)
from spinledger.llm.queries import WORD_TOKENIZER
from spinledger.llm.tokens import ID, get_tokenizer_path
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    build_edge_case_corpus,
    table,
)


@pytest.mark.parametrize("seed", range(25))
def test_find_optimal_cuts_minimises_total_cost(seed):
    rng = random.Random(seed)
    capacity = rng.randint(6, 30)
    positions = list(accumulate(rng.randint(1, 6) for _ in range(rng.randint(1, 60))))
    costs = {position: rng.choice([0, 2, 9, 40]) for position in positions}
    min_costs = {0: 0}
    for end in positions:
        min_costs[end] = costs[end] + min(
            cost + capacity - end + start
            for start, cost in min_costs.items()
            if end - start <= capacity
        )
    cuts = find_optimal_cuts(positions, list(costs.values()), capacity)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= capacity
    assert (
        sum(capacity - end + start + costs[end] for start, end in pairwise(cuts))
        == min_costs[positions[-1]]
    )


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    texts = {1: "a b c d e f", 2: "a b c d e. f g h", 3: "a b c"}
    sequences_df = pack_sequences(
        table(spark, texts),
        get_tokenizer_path(WORD_TOKENIZER),
        1,
        8,
        costs=CutCosts(stride=1),
    )
    pieces_df = explode_pieces(sequences_df).select(
        "sequence_id", "offset", "doc_id", "start", "length"
    )
    assert sorted(map(tuple, pieces_df.collect())) == [
        (0, 0, 1, 0, 7),
        (1, 0, 2, 0, 6),
        (2, 0, 2, 6, 4),
        (2, 4, 3, 0, 4),
    ]


def test_sequences_preserve_corpus_order_regardless_of_partitioning(spark):
    texts = build_edge_case_corpus(["One sentence. And another!"] * 30)

    def pack_and_collect(documents_df) -> list:
        return sorted(
            pack_sequences(
                documents_df,
                get_tokenizer_path(WORD_TOKENIZER),
                1,
                24,
                7,
                stretch_bytes=300,
            ).collect()
        )

    sequences = pack_and_collect(table(spark, texts))
    token_stream = []
    for row in sequences:
        ids = np.frombuffer(row.ids, ID).tolist()
        assert ids[row.n_tokens :] == [7] * (
            0 if row.n_tokens in (1, 2, 4, 8, 16) else 24 - row.n_tokens
        )
        assert 0 < row.n_tokens == sum(piece.length for piece in row.pieces) <= 24
        token_stream += ids[: row.n_tokens]
    assert token_stream == [
        token
        for _, ids in sorted(
            encode_with_reference_tokenizer(WORD_TOKENIZER, texts).items()
        )
        for token in (*ids, 1)
    ]
    assert sequences == pack_and_collect(
        table(spark, texts, untidy=False).repartition(5)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(table(spark, {})).count() == 0


def test_query_packs_every_token_once_with_little_padding(
    spark, sample_tables, sample_texts
):
    expected = {
        doc_id: [*ids, 1]
        for doc_id, ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, sample_texts
        ).items()
    }
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    pieces.sort(key=lambda row: (row.sequence_id, row.offset))
    packed_counts = dict.fromkeys(expected, 0)
    num_sequences = 0
    for num_sequences, (_, sequence_pieces) in enumerate(
        groupby(pieces, lambda row: row.sequence_id), 1
    ):
        offset = 0
        for piece in sequence_pieces:
            ids = expected[piece.doc_id]
            assert (piece.offset, piece.start, piece.doc_tokens) == (
                offset,
                packed_counts[piece.doc_id],
                len(ids),
            )
            assert piece.ids_crc32 == zlib.crc32(
                np.array(ids[piece.start : piece.start + piece.length], ID)
            )
            offset, packed_counts[piece.doc_id] = (
                offset + piece.length,
                piece.start + piece.length,
            )
        assert offset <= 2048
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(packed_counts.values()) > 0.99 * 2048 * num_sequences
