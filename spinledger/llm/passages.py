"""Detect exact and near-duplicate passages across documents using compact windows.

For a given hash function, all spans of a text that share the same min-hash shingle form a *compact window*: a
node of the Cartesian tree of the shingle hashes, with its range (Feng and Deng, 2021). Only a few percent of the
nodes are wide enough to contain a passage, and together they represent every span of the text.

1. Pair each window with the first window in the corpus that has the same min-hash, so the number of pairs grows
   linearly rather than quadratically with the number of documents containing a passage.
2. Use an interval join to find the positions in each document where enough hash functions collide.
3. Verify those candidates against the first occurrences, span by span.
4. Group by content the spans that collide under all hash functions but equal none of the first occurrences. A
   first occurrence may share only a single shingle, so this step ensures that no exact duplicate is missed.
5. Compare the remaining unmatched spans with all distinct earlier spans that share their min-hashes (see
   `variants`), because a near duplicate may be similar only to other duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spinledger.llm.batches import (
    Batches,
    flatten,
    lengths_to_offsets,
    parent_indices,
    pack,
    run_starts,
    slice_batches,
)
from spinledger.llm.cartesian import compact_windows
from spinledger.llm.frames import (
    StepScratch,
    keyed_texts,
    deduplicate_by_id,
    quoted_columns,
    temp_column_name,
)
from spinledger.llm.stretches import (
    WORD,
    PassageDedupConfig,
    covered_intervals,
    similar_spans,
)
from spinledger.llm.variants import match_variants
from spinledger.llm.words import mix64, shingles, sliding_hashes, split_words
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

_WINDOWS_SCHEMA = "doc_id long, function int, min_hash long, centre int, first int, stop int, leads boolean"
_CANDIDATES_SCHEMA = (
    "doc_id long, source_id long, source_first long, first long, length long"
)
_SPAN_COLUMNS = ("start_word", "end_word", "start_byte", "end_byte", "source_id")
_LABEL_COLUMNS = ("source_id", "content", "copies")
_PASSAGES_SCHEMA = "doc_id long, start_word long, end_word long, start_byte long, end_byte long, source_id long"
_VERIFICATION_SCHEMA = f"{_PASSAGES_SCHEMA}, content long, copies long"


def find_duplicate_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    variants_per_block: int = 1024,
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id, excluding the first occurrence.

    A passage covers words [`start_word`, `end_word`) and bytes [`start_byte`, `end_byte`) of the UTF-8 text of
    `doc_id`, and starts and ends on matched words. Overlapping and adjacent passages are merged, and `source_id`
    is the smallest id they matched. Passages repeated only within a single document are ignored.

    Null, empty and short texts have no passages, and long texts are not truncated. For identical texts, each copy
    after the first is a single passage. Rows with a null id are dropped, duplicate ids resolve to the maximum
    text, other columns are ignored, and empty input returns an empty result.

    Passage variants are compared in blocks of about `variants_per_block`, which does not affect the words matched.
    """
    texts = keyed_texts(documents)
    with StepScratch(documents.sparkSession) as scratch:
        with StepScratch(documents.sparkSession) as candidate_scratch:
            windows = scratch.keep(
                _shared_windows(texts, config, candidate_scratch.keep)
            )
            candidates = candidate_scratch.keep(_candidates(windows, config))
            verified = scratch.keep(
                _verify_candidates(texts, candidates, config, candidate_scratch.keep)
            )
        unresolved = verified.filter("content IS NOT NULL").drop("source_id")
        first_occurrences = unresolved.groupBy("content").agg(
            F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
        )
        exact_matches = null_safe_join(
            unresolved, first_occurrences.filter("source_id < last_id"), ["content"]
        )
        passages = verified.select("doc_id", *_SPAN_COLUMNS).union(
            exact_matches.select("doc_id", *_SPAN_COLUMNS)
        )
        passages = scratch.keep(passages.filter("source_id < doc_id"))
        copies = verified.filter("copies IS NOT NULL")
        variant_matches = match_variants(
            texts, windows, passages, copies, config, variants_per_block, scratch.keep
        )
        return scratch.result(
            _merged(passages.union(_with_byte_offsets(texts, variant_matches)))
        )


def remove_duplicate_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    report: str | None = None,
) -> DataFrame:
    """Deduplicate documents by id and remove the passages found by `find_duplicate_passages` from `text`.

    All other columns and bytes are preserved, as are nulls. `report` optionally names a column of removed passages.
    """
    documents = deduplicate_by_id(documents)
    passages_col = temp_column_name()
    passages_by_doc = (
        find_duplicate_passages(documents, config)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct(*_SPAN_COLUMNS))))
    )
    joined = documents.join(
        passages_by_doc.toDF("doc_id", passages_col), "doc_id", "left"
    ).select(*quoted_columns(documents), passages_col)
    joined = joined.withColumn(
        "text", coalesce(_strip_passages(col("text"), col(passages_col)), "text")
    )
    return (
        joined.withColumn(report, coalesce(passages_col, array())) if report else joined
    ).drop(passages_col)


def _shared_windows(
    texts: DataFrame, config: PassageDedupConfig, materialize: Materializer
) -> DataFrame:
    """Collect the `windows` whose min-hash is in multiple documents, with `source_id` and `shift` to its first occurrence."""

    def generate_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes, offsets = shingles(split_words(batch["text"]), config.shingle_words)
            for hash_index in range(config.hashes):
                hashes = mix64(hashes)
                yield _build_window_batch(
                    batch["doc_id"].to_numpy(),
                    hash_index,
                    hashes,
                    offsets,
                    config.width,
                )

    windows = texts.mapInArrow(generate_windows, _WINDOWS_SCHEMA)
    first_occurrences = (
        windows.filter("leads")
        .groupBy("min_hash")
        .agg(F.min("doc_id"), min_by("centre", "doc_id"), count("*"))
        .toDF("min_hash", "source_id", "source_centre", "documents")
    )
    return (
        windows.join(
            materialize(first_occurrences.filter("documents > 1").drop("documents")),
            "min_hash",
        )
        .withColumn("shift", col("source_centre") - col("centre"))
        .select(
            "doc_id",
            struct("source_id", "shift", "first", "stop", "centre", "function").alias(
                "window"
            ),
        )
        .groupBy("doc_id")
        .agg(collect_list("window").alias("windows"))
        .filter(size("windows") >= config.min_collisions)
    )


def _candidates(windows: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return candidate runs of `length` words, starting at `first` in `doc_id` and `source_first` in `source_id`.

    Rows with a null `source_id` are runs in which every span collides under all hash functions.
    """
    return windows.mapInArrow(
        lambda batches: (
            runs for batch in batches for runs in _join_intervals(batch, config)
        ),
        _CANDIDATES_SCHEMA,
    )


def _build_window_batch(
    doc_ids: np.ndarray,
    hash_index: int,
    hashes: np.ndarray,
    offsets: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build windows whose shortest passages start in [`first`, `stop`). `leads` flags one window per text and min-hash."""
    lefts, centres, rights = compact_windows(hashes, offsets, width)
    doc_indices = offsets.searchsorted(centres, "right") - 1
    min_hashes = hashes[centres].view(np.int64)
    order = np.argsort(min_hashes, kind="stable")
    is_first = np.empty(len(centres), bool)
    is_first[order] = run_starts(min_hashes[order], doc_indices[order])
    positions = {
        "centre": centres,
        "first": np.maximum(lefts, centres - width + 1),
        "stop": np.minimum(centres, rights - width + 1) + 1,
    }
    positions = {
        name: (position - offsets[doc_indices]).astype(np.int32)
        for name, position in positions.items()
    }
    key_columns = {
        "doc_id": doc_ids[doc_indices],
        "function": np.full(len(doc_indices), hash_index, np.int32),
        "min_hash": min_hashes,
    }
    return pa.record_batch({**key_columns, **positions, "leads": is_first})


def _join_intervals(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Run a sweep line over a batch's collisions, mapping each document or alignment to its own range of one axis.

    Windows of the same hash function never share a start position, so the overlap depth counts hash functions.
    """
    windows, offsets = flatten(batch["windows"])
    columns = [
        windows.field(name).to_numpy().astype(np.int64)
        for name in ("source_id", "shift", "first", "stop")
    ]
    doc_ids, doc_indices = batch["doc_id"].to_numpy(), parent_indices(offsets)
    is_collision = (columns[0] != doc_ids[doc_indices]) | (columns[1] != 0)
    doc_indices, source_ids, shifts, window_starts, window_stops = (
        column[is_collision] for column in (doc_indices, *columns)
    )
    packed_intervals = (
        doc_indices << 32 | window_starts,
        doc_indices << 32 | window_stops,
    )

    def build_candidate_batch(
        doc_ids, source_ids, shifts, starts, ends
    ) -> pa.RecordBatch:
        start_word = starts & 0xFFFFFFFF
        length = ends - starts + config.min_words - 1
        positions = {
            "source_first": start_word + shifts,
            "first": start_word,
            "length": length,
        }
        return pa.record_batch(
            {"doc_id": doc_ids, "source_id": source_ids, **positions}
        )

    starts, ends = covered_intervals(*packed_intervals, config.hashes)
    yield build_candidate_batch(
        doc_ids[starts >> 32], pa.nulls(len(starts), pa.int64()), 0, starts, ends
    )

    starts, ends = covered_intervals(*packed_intervals, config.min_collisions)
    has_overlap = starts.searchsorted(packed_intervals[1]) > ends.searchsorted(
        packed_intervals[0], "right"
    )
    # A span needs a source span of equal length to compare with, so it cannot start before the source text does.
    window_starts = np.maximum(window_starts, -shifts)
    selected = np.flatnonzero(has_overlap & (window_starts < window_stops))
    selected = selected[
        np.lexsort((shifts[selected], source_ids[selected], doc_indices[selected]))
    ]
    is_new_alignment = run_starts(
        doc_indices[selected], source_ids[selected], shifts[selected]
    )
    alignment_ids = is_new_alignment.cumsum() - 1
    starts, ends = covered_intervals(
        alignment_ids << 32 | window_starts[selected],
        alignment_ids << 32 | window_stops[selected],
        1,
    )
    representatives = selected[is_new_alignment][starts >> 32]
    yield build_candidate_batch(
        doc_ids[doc_indices[representatives]],
        source_ids[representatives],
        shifts[representatives],
        starts,
        ends,
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    config: PassageDedupConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return passages with their `source_id`, unresolved spans with their `content` hash, and runs of exact `copies`.

    Only the requested source words are shuffled, once per target document, however often they repeat in it.
    """

    def hash_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            yield batch.append_column(
                "words", pack(words.hashes.astype(WORD), words.offsets)
            )

    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            hashes_by_doc = np.split(words.hashes.astype(WORD), words.offsets[1:-1])
            results = [
                _verify_document(
                    doc_id, hashes_by_doc[row], words.byte_spans(row), runs, config
                )
                for row, (doc_id, runs) in enumerate(
                    zip(batch["doc_id"].to_pylist(), batch["runs"].to_pylist())
                )
            ]
            for label_column, span_arrays in zip(_LABEL_COLUMNS, zip(*results)):
                *span_fields, labels = np.concatenate(span_arrays).T
                nulls = pa.nulls(len(labels), pa.int64())
                columns = dict(
                    zip(("doc_id", *_SPAN_COLUMNS), span_fields)
                ) | dict.fromkeys(_LABEL_COLUMNS, nulls)
                yield pa.record_batch(columns | {label_column: labels})

    candidate_ids = candidates.select(
        explode(array_compact(array("doc_id", "source_id"))).alias("doc_id")
    )
    candidate_docs = texts.join(candidate_ids.distinct(), "doc_id", "semi")
    candidate_docs = materialize(
        candidate_docs.mapInArrow(hash_words, "doc_id long, text string, words binary")
    )
    requests = candidates.groupBy("doc_id", "source_id", "source_first", "length").agg(
        collect_list("first").alias("firsts")
    )
    source_words = col("words").substr(
        col("source_first") * WORD.itemsize + 1, col("length") * WORD.itemsize
    )
    runs = (
        requests.join(
            candidate_docs.select(col("doc_id").alias("source_id"), "words"),
            "source_id",
        )
        .withColumn("words", source_words)
        .unionByName(requests.filter("source_id IS NULL"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(struct("source_id", "words", "firsts", "length")).alias("runs")
        )
    )
    return (
        candidate_docs.select("doc_id", "text")
        .join(runs, "doc_id")
        .mapInArrow(verify_batches, _VERIFICATION_SCHEMA)
    )


def _verify_document(
    doc_id: int,
    words: np.ndarray,
    byte_spans: np.ndarray,
    runs: list[dict],
    config: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passages, unresolved spans and runs of exact matches, as rows of id, word range, byte range and label."""
    min_words, passages = config.min_words, []
    all_hashes_collide, has_exact_match = np.zeros(
        (2, len(words) - min_words + 1), bool
    )
    for run in runs:
        # The source slice is shorter than requested if the source text ends early.
        length = (
            run["length"]
            if run["words"] is None
            else len(run["words"]) // WORD.itemsize
        )
        comparison_cache = {}
        for run_start in run["firsts"] if length >= min_words else ():
            target, starts = words[run_start : run_start + length].tobytes(), slice(
                run_start, run_start + length - min_words + 1
            )
            if run["source_id"] is None:
                all_hashes_collide[starts] = True
                continue
            if target not in comparison_cache:
                comparison_cache[target] = _compare_aligned_runs(
                    target, run["words"], config
                )
            is_exact, matches = comparison_cache[target]
            has_exact_match[starts] |= is_exact
            passages += [
                (run_start + start, run_start + end, run["source_id"])
                for start, end in matches
            ]

    def merge_spans(
        starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge overlapping spans with the same label, so that repetitive text produces few rows."""
        if len(starts) > 1:
            labels, label_indices = np.unique(labels, return_inverse=True)
            starts, ends = covered_intervals(
                label_indices << 32 | starts, label_indices << 32 | ends, 1
            )
            starts, ends, labels = (
                starts & 0xFFFFFFFF,
                ends & 0xFFFFFFFF,
                labels[starts >> 32],
            )
        return to_rows(starts, ends, labels)

    def to_rows(starts: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> np.ndarray:
        byte_offsets = byte_spans[starts, 0], byte_spans[ends - 1, 1]
        return np.array(
            [np.full(len(starts), doc_id), starts, ends, *byte_offsets, labels]
        ).T

    unresolved = content_hashes = np.flatnonzero(all_hashes_collide & ~has_exact_match)
    if len(unresolved):
        content_hashes = sliding_hashes(mix64(words.astype(np.uint64)), min_words)[
            unresolved
        ].view(np.int64)
    exact_starts, exact_stops = (
        np.flatnonzero(np.diff(np.concatenate([[False], has_exact_match, [False]])))
        .reshape(-1, 2)
        .T
    )
    return (
        merge_spans(*np.array(passages, np.int64).reshape(-1, 3).T),
        merge_spans(unresolved, unresolved + min_words, content_hashes),
        to_rows(exact_starts, exact_stops + min_words - 1, exact_stops - exact_starts),
    )


def _compare_aligned_runs(
    target: bytes, source: bytes, config: PassageDedupConfig
) -> tuple[np.ndarray | bool, list[tuple[int, int]]]:
    """Compare two aligned runs of words and return an exact-match mask and the similar spans."""
    if target == source:
        return True, [(0, len(target) // WORD.itemsize)]
    target = np.frombuffer(target, WORD)
    source = np.frombuffer(source, WORD)
    cum_mismatches = lengths_to_offsets(target != source)
    return cum_mismatches[config.min_words :] == cum_mismatches[
        : -config.min_words
    ], similar_spans(target, source, config)


def _with_byte_offsets(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert word spans to passages by adding their byte offsets in the text."""

    def add_byte_offsets(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words, (spans, offsets) = split_words(batch["text"]), flatten(
                batch["spans"]
            )
            starts, ends, source_ids = (column.to_numpy() for column in spans.flatten())
            byte_spans = np.concatenate(
                [words.byte_spans(row) for row in range(len(batch))]
            )
            doc_indices = parent_indices(offsets)
            doc_offsets = words.offsets[doc_indices]
            columns = (
                starts,
                ends,
                byte_spans[doc_offsets + starts, 0],
                byte_spans[doc_offsets + ends - 1, 1],
                source_ids,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    **dict(zip(_SPAN_COLUMNS, columns)),
                }
            )

    spans = matches.groupBy("doc_id").agg(
        collect_set(struct("start_word", "end_word", "source_id")).alias("spans")
    )
    return texts.join(spans, "doc_id").mapInArrow(add_byte_offsets, _PASSAGES_SCHEMA)


def _merged(passages: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = passages.withColumn(
        "opens", coalesce(col("start_word") > prev_max_end, lit(True))
    )
    return (
        flagged.withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(
            *(
                (F.max if name.startswith("end") else F.min)(name).alias(name)
                for name in _SPAN_COLUMNS
            )
        )
        .drop("passage")
    )


def _strip_passages(text: Column, passages: Column) -> Column:
    """Remove the byte ranges of the sorted `passages` from `text`. Return null if `passages` is null."""
    starts = array_prepend(passages["end_byte"], lit(0).cast("long"))
    ends = array_append(passages["start_byte"], octet_length(text).cast("long"))

    def extract_gaps(encoded: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
        )

    # The one-element array binds the bytes to a lambda variable, so they are copied once rather than per passage.
    return when(
        passages.isNotNull(),
        array_join(transform(array(text.cast("binary")), extract_gaps)[0], ""),
    )
