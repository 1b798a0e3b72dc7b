"""Order-preserving packing of documents into training sequences, with cut points chosen by dynamic programming."""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from spinledger.llm.batches import lengths_to_offsets, pack, concat_ranges
from spinledger.llm.tokens import ID, Encoder, TokenStream

_SEQUENCES_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_TOKENS_PER_BATCH = 1 << 19
# Matches tokens that end a sentence or a line. Byte-level vocabularies encode a newline as Ċ.
_SENTENCE_END = re.compile(r"""([.!?]["')\]]*|[\nĊ])(</w>)?$""")


@dataclass(frozen=True)
class CutCosts:
    """Penalties for splitting a document, measured in padding tokens. Cuts at document boundaries have no penalty.

    Sentences longer than `stride` tokens may also be split every `stride` tokens, so any text can be packed.
    """

    between_sentences: int = 8
    inside_sentence: int = 32
    stride: int = 32


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    costs: CutCosts = CutCosts(),
    stretch_bytes: int = 1 << 22,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `n_tokens`, padded `ids` and document `pieces`.

    Ordered by `sequence_id`, which is not contiguous, the sequences contain every document once, in `doc_id` order
    and terminated by `end_id`. A sequence is padded to `capacity` unless its length is a power of two. Within each
    chunk of about `stretch_bytes` of text, padding plus cut costs is minimised, with ties going to the later cut.
    Chunks are packed independently, which wastes about half a sequence per chunk.

    A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Rows with a null
    id are dropped, duplicate ids resolve to the maximum text, and other columns are ignored. Empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(tokenizer_path)
    packer = _Packer(capacity, pad_id, costs, _sentence_ends(encoder.tokenizer, end_id))
    return TokenStream(documents, encoder, end_id, stretch_bytes).map_stretches(
        packer.pack, _SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its token `ids`, its `start` in the document and its `offset` in the sequence."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    token_ids = col("ids").substr(
        col("offset") * ID.itemsize + 1, col("length") * ID.itemsize
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], costs: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the ascending `positions`, at most `capacity` apart.

    Total padding up to a cut is `capacity` times the number of sequences, minus the cut's position. The best
    predecessor is therefore the one within `capacity` tokens with the lowest sum of capacities and cut costs.
    A monotonic queue tracks this sliding-window minimum.
    """
    queue = deque([(0, 0, None)])
    for position, cost in zip(positions, costs):
        while queue[0][1] + capacity < position:
            queue.popleft()
        predecessor = queue[0]
        total_cost = predecessor[0] + capacity + cost
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, predecessor))
    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _sentence_ends(tokenizer: Tokenizer, end_id: int) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    is_sentence_end = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
    is_sentence_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if _SENTENCE_END.search(token)
        ]
    ] = True
    return is_sentence_end


@dataclass(frozen=True)
class _Packer:
    capacity: int
    pad_id: int
    costs: CutCosts
    ends_sentence: np.ndarray

    def pack(
        self,
        chunk_id: int,
        doc_ids: np.ndarray,
        token_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        cuts = np.array(
            find_optimal_cuts(*self._possible_cuts(token_ids, offsets), self.capacity)
        )
        batch_size = _TOKENS_PER_BATCH // self.capacity + 1
        for batch_start in range(0, len(cuts) - 1, batch_size):
            bounds = cuts[batch_start : batch_start + batch_size + 1]
            yield pa.record_batch(
                {
                    "sequence_id": (chunk_id << 32)
                    + batch_start
                    + np.arange(len(bounds) - 1),
                    "n_tokens": np.diff(bounds),
                    "ids": self._padded(token_ids, bounds),
                    "pieces": _build_pieces(doc_ids, offsets, bounds),
                }
            )

    def _possible_cuts(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return candidate cut positions and their costs.

        A sentence boundary just before an end-of-document token is ignored to keep that token with its text.
        """
        cost = np.full(len(token_ids) + 1, -1, np.int32)
        cost[1:][self.ends_sentence[token_ids]] = self.costs.between_sentences
        cost[offsets[1:] - 1] = -1
        cost[offsets] = 0
        boundaries = np.flatnonzero(cost >= 0)
        stride = min(self.costs.stride, self.capacity)
        counts = (np.diff(boundaries) - 1) // stride
        cost[
            np.repeat(boundaries[:-1], counts)
            + stride * concat_ranges(np.ones_like(counts), counts)
        ] = self.costs.inside_sentence
        positions = np.flatnonzero(cost >= 0)[1:]
        return positions.tolist(), cost[positions].tolist()

    def _padded(self, token_ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        lengths = np.diff(bounds)
        padding = np.where(lengths & (lengths - 1), self.capacity - lengths, 0)
        unpadded = token_ids[bounds[0] : bounds[-1]].astype(ID)
        padded = np.insert(
            unpadded, np.repeat(bounds[1:] - bounds[0], padding), self.pad_id
        )
        return pack(padded, lengths_to_offsets(lengths + padding))


def _build_pieces(
    doc_ids: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Return the document spans in each sequence, given the document `offsets` and sequence `bounds`."""
    piece_bounds = np.union1d(
        bounds, offsets[slice(*offsets.searchsorted(bounds[[0, -1]]))]
    )
    starts = piece_bounds[:-1]
    doc_indices = offsets.searchsorted(starts, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts - offsets[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": offsets[doc_indices + 1] - offsets[doc_indices],
            "offset": starts - bounds[bounds.searchsorted(starts, "right") - 1],
        }
    )
    return pa.ListArray.from_arrays(
        piece_bounds.searchsorted(bounds), pieces.to_struct_array()
    )
