import random
from collections import Counter

import pytest

import corpus_pipeline
from spinledger.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    generate_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ren tu sha", "bb": "vél dor in os pfu ge"}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)

    def generate_text(num_words: int, lang: str = "aa") -> str:
        return " ".join(generate_words(rng, num_words, SYLLABLES[lang]))

    rows = [
        (doc_id, generate_text(120, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [(40, generate_text(30_000), None)]
    clean_texts = {doc_id: content for doc_id, content, _ in rows}
    unique_text = generate_text(90)
    invalid_rows = [(50, None, "aa"), (51, "", None), (52, "404 !!!", "bb")]
    duplicate_rows = [
        (60, clean_texts[0], "aa"),
        (61, clean_texts[2] + " kalo", None),
        rows[4],
        (None, generate_text(80), "aa"),
    ]
    overlapping_rows = [
        (70, f"{unique_text} {' '.join(clean_texts[6].split()[:70])}", "aa"),
        (71, " ".join(clean_texts[8].split()[:60]), "aa"),
    ]
    rows = [
        (*row, None, len(row[1] or ""))
        for row in rows + invalid_rows + duplicate_rows + overlapping_rows
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )

    input_dtypes = documents_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(documents_df.collect())

    language_filtered, deduplicated, passage_deduplicated, pieces = stage_outputs
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*clean_texts, 60, 61, 4, None, 70, 71]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 70, 71]
    expected_texts = clean_texts | {70: f"{unique_text} "}
    assert sorted((row.doc_id, row.text) for row in passage_deduplicated) == list(
        expected_texts.items()
    )
    assert all(row.n_chars == len(row.text) for row in passage_deduplicated)
    assert {row.doc_id: row.doc_tokens - 1 for row in pieces} == {
        doc_id: len(ids)
        for doc_id, ids in encode_with_reference_tokenizer(
            WORD_TOKENIZER, expected_texts
        ).items()
    }


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    documents_df = spark.createDataFrame(
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["a", "1", None])
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.text
        for row in corpus_pipeline.filter_languages(spark, documents_df, "").collect()
    ] == ["a"]


@pytest.mark.parametrize(
    "rows", [[], [(1, "kalo mi", "aa", "a", 7)]], ids=["no documents", "one document"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [row[0] for row in rows]
