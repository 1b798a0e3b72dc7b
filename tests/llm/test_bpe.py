import random
from hashlib import sha256
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from spinledger.llm import bpe, queries, tokens
from spinledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spinledger.llm.tokens import ID, Encoder, get_tokenizer_path
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    build_edge_case_corpus,
    generate_words,
    table,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'sA1é漢 \u0085 　́ !",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "Σ",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def coders(path):
    return (
        Tokenizer.from_file(path),
        Encoder(path),
        bpe.BacktrackingEncoder(path),
        bpe.Decoder(path),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(max_size=3)
        ).map("".join)
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(coders, texts):
    reference, *encoders, decoder = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected
    assert decoder.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encode_matches_reference_for_latin_characters(coders):
    reference, *encoders, _ = coders
    text = "".join(
        f" {char} a{char}B {char}{char}.{char}" for char in map(chr, range(0x250))
    )
    for encoder in encoders:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_full_cache_evicts_least_recently_used_words_without_changing_ids(path):
    rng, encoder = random.Random(0), Encoder(path)
    texts = [
        " stale",
        *(" ".join(["", "steady", *generate_words(rng, 30)]) for _ in range(10)),
        " stale steady",
    ]
    with (
        mock.patch.object(tokens, "_MOST_REMEMBERED", 50),
        mock.patch.object(
            encoder, "encode_words", wraps=encoder.encode_words
        ) as encode_words_spy,
    ):
        for text in texts:
            expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(pa.array([text]))[0].tolist() == expected
    cache_misses = " ".join(
        word for call in encode_words_spy.call_args_list for word in call.args[0]
    )
    assert (cache_misses.count("steady"), cache_misses.count("stale")) == (1, 2)


@pytest.mark.parametrize("seed", range(15))
def test_backtracking_matches_reference_bpe_for_random_merges(seed):
    """Random merge rules over three letters overlap far more than real ones, and many are unreachable."""
    rng = random.Random(seed)
    symbols = list("abc")
    merges = []
    while len(merges) < 40:
        if (
            "".join(
                pair := tuple(
                    rng.choices(
                        symbols, [1 / len(symbol) ** 2 for symbol in symbols], k=2
                    )
                )
            )
            not in symbols
        ):
            merges.append(pair)
            symbols.append("".join(pair))
    vocabulary = {symbol: token_id for token_id, symbol in enumerate(sorted(symbols))}
    merge_tables = bpe.MergeTables(vocabulary, merges, "")
    reference = models.BPE(vocabulary, merges)
    for word in (
        "".join(rng.choices("aabc", k=rng.randint(1, 40))) for _ in range(300)
    ):
        assert merge_tables.encode(word) == [
            token.id for token in reference.tokenize(word)
        ]


def test_encodes_and_decodes_each_row_independently(spark, path):
    reference = Tokenizer.from_file(path)
    documents_df = table(spark, build_edge_case_corpus())
    rows = documents_df.select("doc_id", "text").collect()
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_df = bpe.encode(documents_df, path)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        (doc_id, len(ids), np.array(ids, ID).tobytes()) for doc_id, ids in expected
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, path)) == collect_sorted_rows(
        (doc_id, reference.decode(ids, False)) for doc_id, ids in expected
    )


def test_decode_matches_reference_for_edge_case_ids(spark, path):
    id_lists = [
        [],
        [2**32 - 1, 70, 60_000],
        [127],
        [158, 224, 64],
        list(range(90, 260)),
    ]
    rows = [(0, None), *((0, np.array(ids, ID).tobytes()) for ids in id_lists)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    expected = Tokenizer.from_file(path).decode_batch(
        [[], *id_lists], skip_special_tokens=False
    )
    assert [row.text for row in bpe.decode(encoded_df, path).collect()] == expected


def test_unsupported_tokenizer_encodes_unsplit_text_and_rejects_backtracking(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert Encoder(path).encode(pa.array(["a a"]))[0].tolist() == [2, 0]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BacktrackingEncoder(path)


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            table(spark, {}), get_tokenizer_path(WORD_TOKENIZER), decoded=True
        ).count()
        == 0
    )


def test_query_digests_match_reference_tokenizer(spark, sample_tables, sample_texts):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, sample_tables)
    ) == collect_sorted_rows(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, ID)).hexdigest(),
            sha256(reference.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, sample_texts
        ).items()
    )
