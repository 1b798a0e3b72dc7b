import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spinledger.llm import language, queries
from spinledger.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import (
    build_edge_case_corpus,
    generate_words,
    table,
    with_conflicting_columns,
)

# Three synthetic languages that share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha",
    "bb": "ka lo mi ren tu vél",
    "cc": "ka lo mi ren dor sha",
}
TRAINING = TrainingConfig(examples_per_language=500)


def generate_examples(
    seed: int, count: int, max_words: int = 6
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (
            " ".join(generate_words(rng, rng.randint(1, max_words), SYLLABLES[lang])),
            lang,
        )
        for lang in languages
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        *generate_examples(0, 2400),
        (None, "aa"),
        ("", "bb"),
        ("kalo", None),
        *[("kalo sha", "aa")] * 50,
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TRAINING)


def test_predictions_on_unseen_texts_are_accurate_and_calibrated(spark, model):
    unseen = generate_examples(1, 3000)
    rows = identify_languages(
        table(spark, {doc_id: row[0] for doc_id, row in enumerate(unseen)}, False),
        model,
    ).collect()
    is_correct, scores = np.array(
        [(row.lang_pred == unseen[row.doc_id][1], row.score) for row in rows]
    ).T
    assert is_correct.mean() > 0.8
    for bin_mask in (scores < 0.8, scores >= 0.8):
        assert abs(is_correct[bin_mask].mean() - scores[bin_mask].mean()) < 0.07


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(3), TRAINING)
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = fit_language_model(
        labelled, TrainingConfig(examples_per_language=500, l1=0.01)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 1.5
    )
    assert np.array_equal(sparse_model.idf, model.idf)


def test_scores_every_row_and_marks_texts_without_letters_undetermined(spark, model):
    texts = build_edge_case_corpus()
    documents_df = table(spark, texts)
    rows = identify_languages(documents_df, model).collect()
    assert len(rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    for row in identify_languages(table(spark, texts, untidy=False), model).collect():
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


@pytest.mark.parametrize("characters", [1, 2, 7])
def test_logits_are_independent_of_chunk_size(model, characters):
    texts = [text for text, _ in generate_examples(3, 5)]
    with mock.patch.object(language, "_CHARACTERS_AT_ONCE", characters):
        chunked_logits = model.logits(texts)
    assert np.array_equal(chunked_logits, model.logits(texts))


def test_filter_uses_full_text_and_keeps_rows_unchanged(spark, model):
    rng = random.Random(2)
    aa_text, bb_text = (
        " ".join(generate_words(rng, count, SYLLABLES[lang]))
        for count, lang in ((40, "aa"), (40, "bb"))
    )
    prefixed_bb_text = "kalo " * 20_000 + bb_text
    documents_df = table(
        spark,
        {1: aa_text, 2: bb_text, 3: prefixed_bb_text, 4: None, 5: "123", 6: "kalo"},
        untidy=False,
    )
    assert sorted(keep_languages(documents_df, model).collect()) == sorted(
        documents_df.filter("doc_id <= 3").collect()
    )
    assert sorted(
        row.doc_id for row in keep_languages(documents_df, model, ["bb"]).collect()
    ) == [2, 3]


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents_df = table(spark, {1: "kalo"}, untidy=False)
    model = fit_language_model(documents_df.withColumn("lang", lit(None)))
    assert identify_languages(documents_df, model).collect() == [(1, "und", 0.0)]
    assert identify_languages(table(spark, {}), model).count() == 0


def test_fits_model_on_single_labelled_example(spark):
    documents_df = table(spark, {1: "kalo"}, untidy=False).withColumn("lang", lit("aa"))
    model = fit_language_model(documents_df, TrainingConfig(epochs=1))
    assert identify_languages(documents_df, model).collect() == [(1, "aa", 1.0)]


def test_query_is_accurate_on_holdout_set(spark, sample_tables):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, sample_tables)
        .join(documents_df.drop("text"), "doc_id")
        .collect()
    )
    holdout_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == documents_df.count()
        and 0.2 < len(holdout_correct) / len(rows) < 0.3
    )
    assert np.mean(holdout_correct) > 0.97
