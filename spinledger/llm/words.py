"""Vectorized tokenization and word shingling of text batches into 64-bit hashes.

Words are delimited by ASCII whitespace. Only the ASCII letters A to Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spinledger.llm.batches import as_bytes, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts. Text `n` maps to `hashes[offsets[n] : offsets[n + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    _byte_spans: np.ndarray
    _text_starts: np.ndarray

    def byte_spans(self, text_index: int) -> np.ndarray:
        """Return the start and end UTF-8 byte offsets within the given text, one row per word."""
        return (
            self._byte_spans[self.offsets[text_index] : self.offsets[text_index + 1]]
            - self._text_starts[text_index]
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize each text and hash its words. Null texts produce no words."""
    encoded = as_bytes(texts)
    buffer = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_values = np.frombuffer(buffer, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        byte_values - np.uint8(0x09) <= 0x0D - 0x09
    )
    spans = (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2)
    starts = np.ascontiguousarray(spans[:, 0])
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
    hashes = _hash_words(buffer, starts, spans[:, 1] - starts)
    return Words(hashes, np.searchsorted(starts, text_starts), spans, text_starts)


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte lanes, mixing each lane with its byte offset in the word."""
    lanes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = (
        mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_lane_counts)
    lane_offsets = 8 * concat_ranges(np.ones_like(extra_lane_counts), extra_lane_counts)
    extra_lanes = (
        lanes[starts[word_indices] + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - lane_offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(extra_lanes + lane_offsets.view(np.uint64) * GOLDEN)
    )
    return hashes


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].astype(np.uint64)
    for step in range(1, width):
        combined *= GOLDEN
        combined += hashes[step : step + num_windows]
    return mix64(combined)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes in order, with per-text offsets. Non-empty texts under `width` words yield one shingle."""
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padding = np.where(shingle_counts, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    starts = lengths_to_offsets(word_counts + padding)[:-1]
    return sliding_hashes(padded, width)[
        concat_ranges(starts, shingle_counts)
    ], lengths_to_offsets(shingle_counts)
