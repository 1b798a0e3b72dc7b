import zlib
from itertools import accumulate

import numpy as np
import pytest

from spinledger.llm import queries
from spinledger.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from spinledger.llm.queries import BYTE_TOKENIZER
from spinledger.llm.token_store import TokenStore, write_token_store
from spinledger.llm.tokens import ID, get_tokenizer_path
from spinledger.llm.words import mix64
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    build_edge_case_corpus,
    table,
)
from tests.support import collect_sorted_rows


def build_expected_token_stream(
    texts: dict, end_id: int
) -> list[tuple[int, int, list[int]]]:
    """Return each document's ID, start offset and token IDs (ending in `end_id`), ordered by document ID."""
    tokens_by_doc = {
        doc_id: [*ids, end_id]
        for doc_id, ids in sorted(
            encode_with_reference_tokenizer(BYTE_TOKENIZER, texts).items()
        )
    }
    return list(
        zip(
            tokens_by_doc,
            accumulate(map(len, tokens_by_doc.values()), initial=0),
            tokens_by_doc.values(),
        )
    )


@pytest.mark.parametrize("keys", [*range(12), 100, 70_000])
def test_hash_is_minimal_and_perfect(keys):
    hashes = mix64(np.arange(keys, dtype=np.uint64))
    slots = slot_indices(
        hashes, find_pilots(hashes)[bucket_indices(hashes, keys)], keys
    )
    assert np.array_equal(np.sort(slots), np.arange(keys))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_by_key_and_as_raw_stream(
    spark, tmp_path, end_id, id_type
):
    texts = build_edge_case_corpus()
    store_dir = tmp_path / "a store"
    write_token_store(
        table(spark, texts),
        str(store_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id,
        150,
        keys_per_part=2,
    )
    store = TokenStore.open(str(store_dir))
    expected_stream = build_expected_token_stream(texts, end_id)

    shards = sorted(store_dir.glob("ids/*.bin"))
    raw_tokens = np.frombuffer(
        b"".join(shard.read_bytes() for shard in shards), id_type
    )
    assert len(shards) > 2 and raw_tokens.tolist() == [
        token for _, _, ids in expected_stream for token in ids
    ]
    assert all(store.get(doc_id).tolist() == ids for doc_id, _, ids in expected_stream)
    assert all(
        store.get(doc_id) is None for doc_id in set(range(-50, 50)) - texts.keys()
    )

    requested_docs = [*expected_stream[:2], *expected_stream[3::2]]
    keys_df = spark.createDataFrame(
        [
            (None,),
            (1,),
            (-(2**63),),
            *[(doc_id,) for doc_id, _, _ in requested_docs] * 2,
        ],
        "doc_id long",
    )
    assert collect_sorted_rows(store.fetch(keys_df)) == [
        (doc_id, offset, len(ids), np.array(ids, ID).tobytes())
        for doc_id, offset, ids in requested_docs
    ]

    shards[-1].write_bytes(shards[-1].read_bytes()[:-4])
    with pytest.raises(ValueError):
        store.get(max(texts))


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        table(spark, {}),
        str(tmp_path / "store"),
        get_tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    store = write_token_store(*args)
    assert store.get(1) is None and store.fetch(store.keys(spark)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_query_matches_reference_tokenizer(spark, sample_tables, sample_texts):
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, ID)))
        for doc_id, offset, ids in build_expected_token_stream(sample_texts, 2)
    ]
    assert (
        collect_sorted_rows(queries.stored_token_ids(spark, sample_tables)) == expected
    )
