"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., 2013),
and the probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, row_number, xxhash64

from spinledger.llm.batches import (
    Batches,
    CachedBroadcast,
    as_bytes,
    run_starts,
    slice_batches,
)
from spinledger.llm.frames import StepScratch, temp_column_name

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
# Small enough for a slice to fit in the CPU cache, and for row and feature indices to pack into a 32-bit key.
_SLICE_BYTES = 1 << 16
# Longer texts are processed in chunks to bound the memory used by their n-grams.
_CHARACTERS_AT_ONCE = 1 << 20
# Odd multipliers for hashing n-grams to feature indices.
_ROLL, _SPREAD = np.uint32([0x9E3779B1, 0x85EBCA6B])
_LETTER = regex.compile(r"\p{L}")
_MOST_LANGUAGES = 256
_EXAMPLES_PER_STEP = 8
# Approximate number of examples per language in each learner's shard.
_EXAMPLES_PER_LEARNER = 250
# Added in quadrature to each row's L2 norm, so that short texts give weaker evidence than long ones.
_PIVOT = 30.0
# Every nth example is held out from training for temperature calibration.
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the language classifier.

    Training and calibration together use at most `examples_per_language` distinct texts per language. `l1` and `l2`
    are scaled by the number of examples per language that each learner processes, so they suit any sample size.
    """

    examples_per_language: int = 2000
    epochs: int = 3
    learning_rate: float = 3.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.00001


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier. `weights` has one row per language and, like `idf`, one column per hashed n-gram."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return logits of shape (n_languages, n_texts)."""
        features, values, offsets = _tf_idf(texts, self.idf)
        return np.array(
            [
                np.add.reduceat(row.take(features) * values, offsets[:-1])
                for row in self.weights
            ],
            float,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        texts = _decode_texts(texts)
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = [row for row, text in enumerate(texts) if _LETTER.search(text)]
        if valid_rows and self.languages:
            probabilities = _softmax(
                self.logits([texts[row] for row in valid_rows]) / self.temperature
            )
            labels[valid_rows], scores[valid_rows] = probabilities.argmax(
                axis=0
            ), probabilities.max(axis=0)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on rows with non-null `text` and `lang`. If there are none, the model has no languages.

    Document frequencies are computed over all such rows. Examples are sampled by text hash, so the model is
    independent of ids and partitioning. Up to 256 languages are supported, each taking 1 MB of weights.
    """
    labelled = labelled.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    language_counts = dict(labelled.groupBy("lang").count().take(_MOST_LANGUAGES + 1))
    if len(language_counts) > _MOST_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MOST_LANGUAGES} values")
    idf = (
        np.log(
            (1 + sum(language_counts.values())) / (1 + _document_frequencies(labelled))
        ).astype(np.float32)
        + 1
    )
    model = LanguageModel(
        sorted(language_counts),
        idf,
        np.zeros((len(language_counts), _FEATURES), np.float32),
    )
    if not language_counts:
        return model
    with StepScratch(labelled.sparkSession) as scratch:
        examples = scratch.keep(
            _sample_examples(labelled, language_counts, config.examples_per_language)
        )
        is_holdout = col("turn") % _CALIBRATION_EVERY == 0
        model = replace(
            model, weights=_fit_weights(examples.filter(~is_holdout), model, config)
        )
        return replace(
            model, temperature=_fit_temperature(examples.filter(is_holdout), model)
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its calibrated probability `score` for every row.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Texts are never truncated, and ties go to the first language by name. Rows with null or duplicate ids are
    scored individually, and other columns are ignored. Empty input produces empty output.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)

    def predict(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            language, score = broadcast_model.get().predict(batch["text"]).flatten()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": language, "score": score}
            )

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all the model's languages, and rows are returned unchanged. Edge cases are handled as in
    `identify_languages`, so texts that are null or contain no letters are dropped.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    allowed_languages = pa.array(
        set(model.languages if languages is None else languages) - {UNDETERMINED},
        pa.string(),
    )
    text_index = [name.lower() for name in documents.columns].index("text")
    temp_names = [temp_column_name() for _ in documents.columns]

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, temp_names[text_index], _SLICE_BYTES):
            language, score = broadcast_model.get().predict(batch[text_index]).flatten()
            yield batch.filter(
                pc.and_(
                    pc.is_in(language, allowed_languages),
                    pc.greater_equal(score, min_score),
                )
            )

    renamed = documents.toDF(*temp_names)
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*documents.columns)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text as CSR (features, counts, offsets). Texts are padded with a space at each end."""
    texts = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], list(map(len, texts)))
    keys, counts = _count_keys(code_points, char_row_keys)
    for start in range(_CHARACTERS_AT_ONCE, len(code_points), _CHARACTERS_AT_ONCE):
        chunk_keys, chunk_counts = _count_keys(
            code_points[start:], char_row_keys[start:]
        )
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
    return (keys % _FEATURES).astype(np.intp), counts, keys.searchsorted(row_keys)


def _count_keys(
    code_points: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, packed (row, feature) keys and counts of the n-grams that start in the first chunk."""
    code_points, row_keys = (
        values[: _CHARACTERS_AT_ONCE + _LONGEST_NGRAM]
        for values in (code_points, row_keys)
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for end_offset in range(_LONGEST_NGRAM):
        hashes = hashes[:-1] * _ROLL + code_points[end_offset:]
        is_valid = row_keys[: len(hashes)] == row_keys[end_offset:]
        is_valid[_CHARACTERS_AT_ONCE:] = False
        keys.append(
            (row_keys[end_offset:] | (hashes * _SPREAD >> 32 - _FEATURE_BITS))[is_valid]
        )
    keys = np.concatenate(keys)
    keys.sort()
    first_indices = np.flatnonzero(run_starts(keys))
    return keys[first_indices], np.diff(first_indices, append=len(keys))


def _tf_idf(
    texts: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return approximately L2-normalised TF-IDF vectors with sublinear TF, as CSR (features, values, offsets)."""
    features, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]) + _PIVOT**2)
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(_FEATURES, np.int64)
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            np.add.at(counts, _count_ngrams(_decode_texts(batch["text"]))[0], 1)
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "texts": counts[features]})

    totals = (
        labelled.select("text")
        .mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    features, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(features, counts, _FEATURES)


def _sample_examples(
    labelled: DataFrame, language_counts: dict[str, int], most: int
) -> DataFrame:
    """Sample up to `most` distinct texts per language, as `text`, `label` and `turn` (1-based rank per language).

    A hash-based prefilter slightly oversamples, so the window does not have to sort every row of a large language.
    """
    languages = sorted(language_counts)
    fractions = lit([1.2 * most / language_counts[language] for language in languages])
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    hashed = labelled.select(
        "text", label.alias("label"), (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    sampled = hashed.filter(col("draw") <= fractions[col("label")])
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return (
        sampled.distinct()
        .select("text", "label", rank.alias("turn"))
        .filter(col("turn") <= most)
    )


def _ftrl_weights(
    grad_sums: np.ndarray, squared_sums: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights minimising the cumulative linearised loss plus penalties. L1 zeroes small gradient sums."""
    soft_thresholded = grad_sums - np.clip(grad_sums, -config.l1, config.l1)
    return -soft_thresholded / (
        (config.smoothing + np.sqrt(squared_sums)) / config.learning_rate + config.l2
    )


def _fit_weights(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    """Fit weights by parameter averaging: each epoch trains all shards from one state and averages their deltas."""
    examples_per_language = examples.count() / len(model.languages)
    n_shards = max(math.ceil(examples_per_language / _EXAMPLES_PER_LEARNER), 1)
    penalty_scale = config.epochs * examples_per_language / n_shards
    config = replace(config, l1=config.l1 * penalty_scale, l2=config.l2 * penalty_scale)
    shards = examples.withColumn(
        "learner", pmod(xxhash64("turn"), lit(n_shards))
    ).groupBy("learner")
    # Sum as decimals so the result does not depend on aggregation order.
    delta_sum = F.sum(col("change").cast("decimal(18, 9)")).cast("double")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(config.epochs):
        train_shard = _make_learner(
            CachedBroadcast(examples.sparkSession, (model.idf, state)), config
        )
        totals = (
            shards.applyInArrow(train_shard, "cell long, change float")
            .groupBy("cell")
            .agg(delta_sum)
        )
        indices, deltas = (column.to_numpy() for column in totals.toArrow().columns)
        state.ravel()[indices] += deltas / n_shards
    return _ftrl_weights(*state, config)


def _make_learner(
    start: CachedBroadcast, config: TrainingConfig
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(examples: pa.Table) -> pa.Table:
        idf, global_state = start.get()
        local_state = global_state.copy()
        for batch in examples.sort_by(
            [("turn", "ascending"), ("label", "ascending")]
        ).to_batches(_EXAMPLES_PER_STEP):
            _ftrl_update(
                local_state,
                *_tf_idf(_decode_texts(batch["text"]), idf),
                batch["label"].to_numpy(),
                config,
            )
        deltas = (local_state - global_state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    return train_shard


def _ftrl_update(
    state, features, values, offsets, labels, config: TrainingConfig
) -> None:
    """Apply one FTRL-Proximal step in place to the gradient and squared-gradient sums of a mini-batch's features."""
    active_features, column_indices = np.unique(features, return_inverse=True)
    inputs = np.zeros((len(labels), len(active_features)), np.float32)
    inputs[np.repeat(np.arange(len(labels)), np.diff(offsets)), column_indices] = values
    grad_sums, squared_sums = state[:, :, active_features]
    weights = _ftrl_weights(grad_sums, squared_sums, config)
    errors = _softmax(weights @ inputs.T)
    errors[labels, np.arange(len(labels))] -= 1
    gradient = errors @ inputs
    new_squared_sums = squared_sums + gradient * gradient
    sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / config.learning_rate
    state[:, :, active_features] = (
        grad_sums + gradient - sigma * weights,
        new_squared_sums,
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Grid-search the temperature that minimises log loss on held-out examples. Return 1 if there are none.

    As in Platt scaling, targets are smoothed by one pseudo-error to avoid overconfidence on an error-free sample.
    """
    temperatures = np.geomspace(0.05, 20, 121)
    n_examples = examples.count()
    if not n_examples:
        return 1.0
    broadcast_model = CachedBroadcast(examples.sparkSession, model)
    smoothing = 1 / (n_examples + 2)

    def compute_losses(batches: Batches) -> Batches:
        totals = np.zeros(len(temperatures))
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            logits = broadcast_model.get().logits(_decode_texts(batch["text"]))
            logits -= logits.max(axis=0)
            target_logits = (1 - smoothing) * logits[
                batch["label"].to_numpy(), np.arange(len(batch))
            ] + smoothing * logits.mean(axis=0)
            totals += np.log(
                np.exp(logits / temperatures[:, None, None]).sum(axis=1)
            ).sum(axis=1)
            totals -= target_logits.sum() / temperatures
        yield pa.record_batch({"temperature": temperatures, "loss": totals})

    totals = (
        examples.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min((loss, temperature) for temperature, loss in totals.collect())[1]
