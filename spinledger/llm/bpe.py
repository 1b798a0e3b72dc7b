"""Linear-time byte-pair encoding (BPE) by backtracking, and decoding through an offset table.

A token sequence matches the output of the merge rules if and only if every adjacent pair is *compatible*, meaning
that encoding their concatenated text gives the same two tokens (van Antwerpen and Neubeck, 2024). The encoder
therefore never applies merges. It takes the longest matching token and backtracks if no compatible token follows.
"""

import json
import re
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.llm.batches import (
    Batches,
    CachedBroadcast,
    as_bytes,
    pack,
    slice_batches,
    unpack,
)
from spinledger.llm.tokens import BYTE_SYMBOLS, ID, SLICE_BYTES, Encoder, flatten_steps

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip")
_MAX_PAIRS = 600_000
# Code point offset that maps a word-final character to its own end-of-word symbol.
_WORD_END = 0x1000
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def encode(
    documents: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Encode each row as `doc_id`, `n_tokens` and `ids`, matching the `tokenizers` library for a byte-level BPE file.

    No special tokens are added, but any that appear in the text map to their ids. If `decoded` is true, the same pass
    adds a `decoded` column with the text that `decode` would return. No shuffle is required.

    Null text is treated as empty and has no token ids. Texts and words are never truncated. Rows with a null or
    duplicate `doc_id` are each encoded separately. Other columns are ignored. Empty input gives empty output.
    """
    broadcast = CachedBroadcast(
        documents.sparkSession,
        (BacktrackingEncoder(tokenizer_path), Decoder(tokenizer_path)),
    )

    def encode_batches(batches: Batches) -> Batches:
        encoder, decoder = broadcast.get()
        for batch in slice_batches(batches, size=SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": pack(ids, offsets),
            }
            yield pa.record_batch(
                {**columns, "decoded": decoder.decode(ids, offsets)}
                if decoded
                else columns
            )

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`, keeping special tokens in the text.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast = CachedBroadcast(encoded.sparkSession, Decoder(tokenizer_path))

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids", SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast.get().decode(*unpack(batch["ids"], ID)),
                }
            )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class BacktrackingEncoder(Encoder):
    """Backtracking BPE encoder that uses the `tokenizers` library only for normalisation and pre-tokenisation."""

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added_tokens = config["added_tokens"]
        is_byte_level = any(
            step["type"] == "ByteLevel"
            for step in flatten_steps(config["pre_tokenizer"])
        )
        flags = _UNSUPPORTED_FLAGS + (("normalized",) if config["normalizer"] else ())
        unsupported = chain(
            map(model.get, _UNSUPPORTED_OPTIONS),
            (token[flag] for token in added_tokens for flag in flags),
        )
        if model.get("type") != "BPE" or not is_byte_level or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._merges = MergeTables(
            model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return list(map(self._merges.encode, words))

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        encoded = []
        for piece in pieces:
            ids = []
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    ids.append(self._added[part])
                elif part:
                    for word, _ in pre_tokenize(normalize(part)):
                        ids += self._merges.encode(word)
            encoded.append(ids)
        return encoded


class MergeTables:
    """Encoder lookup tables. Tokens are indexed in creation order: base symbols first, then merges by rank."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str] | str],
        word_suffix: str,
    ):
        self._end_shift = _WORD_END if word_suffix else 0
        base_symbols = {name: name for name in vocabulary if len(name) == 1}
        base_symbols |= {
            name + word_suffix: chr(ord(name) + self._end_shift)
            for name in base_symbols
        }
        token_indices = {name: token for token, name in enumerate(base_symbols)}
        token_strings = list(base_symbols.values())
        self._symbols = len(token_strings)
        self._stride = len(token_strings) + len(merges)
        self._parts: list[tuple[int, int] | None] = [None] * self._symbols
        self._merged: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        missing_tokens = set()
        for merge in merges:
            names = merge.split(" ") if isinstance(merge, str) else merge
            left, right = map(token_indices.get, names)
            missing_tokens.update(name for name in names if name not in token_indices)
            # Skip unreachable rules, whose two tokens are never adjacent after the earlier merges.
            if left is not None and right is not None and self._stay_apart(left, right):
                token_indices["".join(names)] = self._merged[
                    left * self._stride + right
                ] = len(token_strings)
                token_strings.append(token_strings[left] + token_strings[right])
                self._parts.append((left, right))
        if missing_tokens & token_indices.keys():
            raise ValueError(
                "a merge rule comes before the rule that makes one of its parts"
            )

        self._ids = [vocabulary[name] for name in token_indices]
        self._lengths = list(map(len, token_strings))
        self._matcher = ahocorasick.Automaton()
        for token, symbols in enumerate(token_strings):
            self._matcher.add_word(symbols, token)
        self._shorter = [
            self._longest_prefix(symbols[:-1]) for symbols in token_strings
        ]
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token ids. Dead-end positions are memoised and never retried."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        longest_matches = [0] * len(word)
        for last_index, token in self._matcher.iter(
            word[:-1] + chr(ord(word[-1]) + self._end_shift)
        ):
            longest_matches[last_index + 1 - lengths[token]] = token
        tokens, dead_ends, position, token = [], set(), 0, longest_matches[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or self._are_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return [self._ids[token] for token in tokens]
                position, token = end, longest_matches[end]
                continue
            while prefix_tokens[token] is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = prefix_tokens[token]

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check compatibility using a bounded cache of recent pairs. A full table would have billions of entries."""
        pair_key = left * self._stride + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing boundary merges latest first."""
        rank_limit = self._stride
        while self._merged.get(left * self._stride + right, rank_limit) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _longest_prefix(self, symbols: str) -> int | None:
        while symbols and symbols not in self._matcher:
            symbols = symbols[:-1]
        return self._matcher.get(symbols) if symbols else None


class Decoder:
    """Decoder that stores all token bytes in one buffer with offsets indexed by id, so decoding is a single gather.

    If the tokenizer defines no decoder, token strings are joined with spaces, as in the `tokenizers` library.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        self._spaced = config["decoder"] is None
        if not self._spaced and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"{path} has a decoder other than the byte-level one")
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # All unknown ids map to an empty sentinel entry at the end.
        entries = [b""] * (max(vocabulary.values()) + 2)
        for name, token_id in vocabulary.items():
            if self._spaced:
                entries[token_id] = f"{name} ".encode()
            else:
                entries[token_id] = (
                    bytes(map(_SYMBOL_TO_BYTE.get, name))
                    if _SYMBOL_TO_BYTE.keys() >= set(name)
                    else name.encode()
                )
        self._table = pa.array(entries, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        data, token_offsets = unpack(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        texts = pack(data, token_offsets[offsets])
        if self._spaced:
            return pc.binary_replace_slice(texts, -1, len(data) + 1, b"").cast(
                pa.string()
            )
        return pa.array(
            [text.decode(errors="replace") for text in as_bytes(texts)], pa.string()
        )
