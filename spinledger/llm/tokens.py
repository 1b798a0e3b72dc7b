"""Turning many texts into token ids quickly, and laying a tokenised corpus out in id order.

Columns of ids are binary: unsigned little-endian 32-bit integers, which `numpy.frombuffer(ids, "<u4")` reads.
"""

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, zeroifnull
from tokenizers import Tokenizer

from spinledger.llm.batches import (
    Batches,
    CachedBroadcast,
    as_bytes,
    group_batches,
    lengths_to_offsets,
    pack,
    release_unused_memory,
    slice_batches,
    unpack,
)
from spinledger.llm.frames import StepScratch, keyed_texts, running_total

ID = np.dtype("<u4")
SLICE_BYTES = 1 << 21

_MOST_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 48
_PIECES_PER_CALL = 2048
_MOST_STRETCHES = 1 << 22

# Steps of a tokenizer file that never look across the end of a word, and the word pattern that goes with them.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Under those steps, Latin-1 letters after at most one space are a single word, changed only by lower-casing.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies write these bytes as the character of the same number, and the rest as 256 and up.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHER_BYTES = sorted(set(range(256)) - _VISIBLE_BYTES)
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _VISIBLE_BYTES else 256 + _OTHER_BYTES.index(byte))
    for byte in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def flatten_steps(section: dict | None) -> list[dict]:
    """The single steps of a tokenizer file's normalizer or pre-tokenizer."""
    if section and section["type"] == "Sequence":
        return section.get("normalizers") or section.get("pretokenizers") or []
    return [section] if section else []


class Encoder:
    """Gives the ids of the `tokenizers` library without added special tokens, truncation or padding.

    Most words of a corpus have been seen before. Texts are therefore cut at word ends that no token can span,
    and each distinct piece is encoded once and remembered. A piece that is one plain word goes straight to the
    library's model. A tokenizer that is not known to allow either gets whole texts.
    """

    def __init__(self, path: str):
        source = Path(path).read_text("utf-8")
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        definition = json.loads(source)
        self._may_cut = _respects_word_ends(definition)
        self._lowers = {"type": "Lowercase"} in flatten_steps(definition["normalizer"])
        self._dropped = (
            " " if _WORD_SPLIT in flatten_steps(definition["pre_tokenizer"]) else ""
        )
        # Latest first. In Arrow arrays a piece and its ids take far less memory than they would in a dict.
        self._remembered = pa.record_batch(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offset in them. Null is empty."""
        release_unused_memory()
        data, text_offsets = unpack(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[text_offsets] = True
        if self._may_cut:
            is_cut[:-1] |= _word_ends(data)
        cuts = np.flatnonzero(is_cut)
        pieces = pack(data, cuts).dictionary_encode()
        distinct = self._look_up(pieces.dictionary).cast(pa.large_binary())
        ids, piece_offsets = unpack(distinct.take(pieces.indices), ID)
        return ids, piece_offsets[cuts.searchsorted(text_offsets)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of single words that are normalised and written in `BYTE_SYMBOLS`."""
        return [
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, words)
        ]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of any texts."""
        # A task has one core, so the library's threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    def _look_up(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of distinct pieces. To remember them, those that were not met for the longest time are forgotten."""
        places = pc.index_in(self._remembered["piece"], pieces)
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(pieces)), known)
        parts = [self._remembered["ids"].filter(places.is_valid())]
        self._remembered = self._remembered.filter(places.is_null())
        for start in range(0, len(new), _PIECES_PER_CALL):
            parts.append(
                self._encode_new(pieces.take(new[start : start + _PIECES_PER_CALL]))
            )
        ids = pa.concat_arrays(parts).take(np.argsort(np.concatenate([known, new])))

        is_short = pc.less_equal(pc.binary_length(pieces), _LONGEST_REMEMBERED)
        latest = pa.record_batch({"piece": pieces, "ids": ids}).filter(is_short)
        self._remembered = pa.concat_batches([latest, self._remembered])[
            :_MOST_REMEMBERED
        ]
        return ids

    def _encode_new(self, new: pa.BinaryArray) -> pa.BinaryArray:
        pieces = [piece.decode(errors="replace") for piece in as_bytes(new)]
        is_word = [self._may_cut and _PLAIN_WORD.fullmatch(piece) for piece in pieces]
        joined = "/".join(
            piece.lstrip(self._dropped)
            for piece, plain in zip(pieces, is_word)
            if plain
        )
        spelled, _ = codecs.charmap_decode(
            (joined.lower() if self._lowers else joined).encode(), None, BYTE_SYMBOLS
        )
        words = iter(self.encode_words(spelled.split("/") if spelled else []))
        others = iter(
            self.encode_pieces(
                [piece for piece, plain in zip(pieces, is_word) if not plain]
            )
        )
        encoded = [next(words if plain else others) for plain in is_word]
        return pack(
            np.fromiter(chain.from_iterable(encoded), ID),
            lengths_to_offsets(list(map(len, encoded))),
        )


def _respects_word_ends(definition: dict) -> bool:
    """Whether the tokenizer gives the same ids for a text as for its pieces between `_word_ends`."""
    *splits, last = flatten_steps(definition["pre_tokenizer"]) or [{"type": None}]
    if last["type"] != "ByteLevel" or last["add_prefix_space"]:
        return False
    if splits != ([] if last.get("use_regex", True) else [_WORD_SPLIT]):
        return False
    for token in definition["added_tokens"]:
        is_contained = not re.search(
            r"[ \n.,]", token["content"]
        ) and not _PLAIN_WORD.fullmatch(token["content"])
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not is_contained
        ):
            return False
    return all(
        step in _LOCAL_NORMALIZERS for step in flatten_steps(definition["normalizer"])
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """True at a space or line break after a visible character, and at `.` or `,` after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]

    def within(codes: np.ndarray, low: int, high: int) -> np.ndarray:
        return codes - np.uint8(low) <= high - low

    # Beyond ASCII, all white space starts with the byte C2, E1, E2 or E3.
    visible = (
        within(last, 0x21, 0x7E)
        | within(second_last, 0xC3, 0xDF)
        | within(third_last, 0xE4, 0xEF)
    )
    visible |= third_last == 0xE0
    blank = (data == ord(" ")) | (data == ord("\n"))
    mark = (data == ord(".")) | (data == ord(","))
    return blank & visible | mark & within(last | 0x20, ord("a"), ord("z"))


class TokenStream:
    """A corpus as one stream of ids, in ascending `doc_id` with `end_id` after each document.

    The stream is cut between documents into *stretches* of about `stretch_bytes` of text, numbered in order.
    The cuts follow from the data alone, so they are the same on any cluster. Texts are encoded where they are
    read, and their ids are shuffled once, as 16-bit numbers if they fit.
    """

    def __init__(
        self, documents: DataFrame, encoder: Encoder, end_id: int, stretch_bytes: int
    ):
        largest_id = max(end_id, *encoder.tokenizer.get_vocab().values())
        self.id_type = id_type = np.dtype("<u2") if largest_id < 1 << 16 else ID
        texts = keyed_texts(documents)
        shared = CachedBroadcast(
            documents.sparkSession,
            (encoder, _partition_start_ids(texts, stretch_bytes)),
        )

        def encode(batches: Batches) -> Batches:
            encoder, first_ids = shared.get()
            for rows in slice_batches(batches, size=SLICE_BYTES):
                ids, offsets = encoder.encode(rows["text"])
                ended = pack(
                    np.insert(ids.astype(id_type), offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                stretch = first_ids.searchsorted(rows["doc_id"].to_numpy(), "right") - 1
                yield pa.record_batch(
                    {"stretch": stretch, "doc_id": rows["doc_id"], "ids": ended}
                )

        encoded = texts.mapInArrow(encode, "stretch long, doc_id long, ids binary")
        self._rows = encoded.repartition("stretch").sortWithinPartitions(
            "stretch", "doc_id"
        )

    def map_stretches(self, function, schema: str) -> DataFrame:
        """The batches that `function(number, doc_ids, ids, offsets)` yields for each stretch."""
        id_type = self.id_type

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in group_batches(batches, ["stretch"]):
                number = rows["stretch"][0].as_py()
                doc_ids = rows["doc_id"].to_numpy()
                yield from function(number, doc_ids, *unpack(rows["ids"], id_type))

        return self._rows.mapInArrow(apply, schema)


def _partition_start_ids(texts: DataFrame, stretch_bytes: int) -> np.ndarray:
    """The first `doc_id` of each stretch. Stretches grow where there would be too many to broadcast."""
    with StepScratch(texts.sparkSession) as steps:
        sizes = steps.keep(
            texts.select(
                "doc_id", (zeroifnull(octet_length("text")) + 16).alias("size")
            )
        )
        total = sizes.agg(F.sum("size")).first()[0] or 0
        stretch = expr(f"before div {max(stretch_bytes, total // _MOST_STRETCHES + 1)}")
        firsts = (
            running_total(sizes, ["doc_id"], "size", steps.keep)
            .groupBy(stretch)
            .agg(F.min("doc_id"))
        )
        return np.sort(firsts.toArrow().column(1).to_numpy())
