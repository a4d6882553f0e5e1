"""Encode and decode text columns with a BPE tokenizer file.

Output matches the tokenizers library without added special tokens, truncation or padding.
Encoding uses the `backtracking` module, and decoding gathers bytes from an offset table.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.functions.names import ColumnOrName, column
from cohortlens.llm.arrays import (
    build_binary_array,
    iter_text_chunks,
    sizes_to_offsets,
    get_data_and_offsets,
    find_run_offsets,
)
from cohortlens.llm.backtracking import BacktrackingEncoder
from cohortlens.llm.corpus import shared, sanitize_text
from cohortlens.llm.pieces import CHUNK_BYTES, PieceCache, is_byte_level, stands_alone

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)}
_BYTE_TO_UNICODE |= {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}
# Code point offset that distinguishes an end-of-word symbol from its plain form.
_END_OF_WORD_OFFSET = 0x400

# Pre-tokenizer patterns for byte-level BPE and for lowercase BPE with end-of-word suffixes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NON_LATIN_PATTERN = "[^\t\n\r -~\u00a1-\u024f]"
_WORD_CACHE_SIZE = 1 << 17
_IDS_PER_CHUNK = 1 << 17


class BpeTokenizer:
    """Byte-level BPE, or lowercase BPE with end-of-word suffixes. Other configs are rejected."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text("utf-8"))
        self._splitter = shared(spark, _PreTokenizer.of(config))
        self._encoder = shared(spark, _build_encoder(config["model"]))
        self._table = shared(spark, _OffsetTable.of(config))

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode each full text. Null yields an empty array; special tokens map to their ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: ColumnOrName = "ids") -> Column:
        """Decode each array of token ids to text, including special tokens.

        Null arrays decode to "", null and unknown ids are skipped, and invalid UTF-8 gives U+FFFD.
        """

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._table().decode, _iter_id_chunks(batches))

        return bpe_decode(F.coalesce(column(ids), F.array()).cast("array<int>"))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of `ids` and `decoded` text, using one Python worker instead of two."""

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = self._table()
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, table.decode(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(sanitize_text(text))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encode_word = lru_cache(_WORD_CACHE_SIZE)(self._encoder().encode)
        cache = PieceCache(partial(_encode_pieces, self._splitter(), encode_word))
        return _iter_id_chunks(
            map(cache.text_ids, iter_text_chunks(batches, CHUNK_BYTES))
        )


@dataclass(frozen=True)
class _PreTokenizer:
    """Splits text into special token ids and words of base symbols.

    Normalization, case mapping and character classes differ between Unicode versions, so only Latin
    text is split here. Other text uses the tokenizer file's own normalizer and pre-tokenizer.
    """

    specials: dict[str, int]
    around_specials: re.Pattern
    unusual: re.Pattern
    pattern: regex.Pattern
    lower_case: bool
    word_ends: bool
    steps: Tokenizer

    @classmethod
    def of(cls, config: dict) -> _PreTokenizer:
        lower_case = _is_lowercase_tokenizer(config)
        if not lower_case and not is_byte_level(config):
            raise ValueError(
                "this way of normalising and splitting text is not supported"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        return cls(
            special_tokens,
            re.compile(f"({special_pattern})"),
            re.compile(f"{_NON_LATIN_PATTERN}|{special_pattern}"),
            regex.compile(_LOWERCASE_PATTERN if lower_case else _BYTE_LEVEL_PATTERN),
            lower_case,
            bool(config["model"]["end_of_word_suffix"]),
            Tokenizer.from_str(json.dumps(empty_model_config | {"added_tokens": []})),
        )

    def split(self, text: str) -> list[str | int]:
        if not self.unusual.search(text):
            if self.lower_case and (word := text.lstrip().lower()).isalpha():
                return [self._ended(_to_byte_level(word))]
            words = self.pattern.findall(text.lower() if self.lower_case else text)
            return [self._ended(_to_byte_level(word)) for word in words]
        pre_tokens: list[str | int] = []
        for part in self.around_specials.split(text):
            if part in self.specials:
                pre_tokens.append(self.specials[part])
                continue
            normalized = (
                self.steps.normalizer.normalize_str(part) if self.lower_case else part
            )
            pre_tokens += (
                self._ended(w)
                for w, _ in self.steps.pre_tokenizer.pre_tokenize_str(normalized)
            )
        return pre_tokens

    def _ended(self, word: str) -> str:
        return _mark_end_of_word(word) if self.word_ends else word


@dataclass(frozen=True)
class _OffsetTable:
    """Decoding table: id i maps to `data[offsets[i]:offsets[i + 1]]`, ending in `separator`."""

    data: np.ndarray
    offsets: np.ndarray
    separator: bytes

    @classmethod
    def of(cls, config: dict) -> _OffsetTable:
        decoder = config["decoder"]
        vocab = config["model"]["vocab"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the {decoder['type']} decoder is not supported")
        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        separator = b"" if decoder else b" "
        token_bytes = {
            token_id: (
                token.translate(_UNICODE_TO_BYTE).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        }
        token_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # All unknown ids map to one empty sentinel entry at the end.
        entries = [
            token_bytes[i] + separator if i in token_bytes else b""
            for i in range(max(token_bytes) + 2)
        ]
        offsets = sizes_to_offsets(np.array([len(entry) for entry in entries]))
        return cls(np.frombuffer(b"".join(entries), np.uint8), offsets, separator)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self.offsets) - 2
        ids = (
            pc.fill_null(id_lists.flatten(), unknown_id)
            .to_numpy()
            .view(np.uint32)
            .clip(max=unknown_id)
        )
        data, byte_offsets = get_data_and_offsets(
            build_binary_array(self.data, self.offsets).take(ids)
        )
        row_offsets = id_lists.offsets.to_numpy()
        texts = (
            data[a:b].tobytes()
            for a, b in pairwise(byte_offsets[row_offsets - row_offsets[0]].tolist())
        )
        decoded = [
            text.removesuffix(self.separator).decode(errors="replace") for text in texts
        ]
        return pa.array(decoded, pa.string())


def _iter_id_chunks(batches: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    for id_lists in batches:
        chunk_offsets = find_run_offsets(
            id_lists.offsets.to_numpy()[:-1] // _IDS_PER_CHUNK
        ).tolist()
        yield from (id_lists[start:end] for start, end in pairwise(chunk_offsets))


def _is_lowercase_tokenizer(config: dict) -> bool:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers") or [{}]
    split_options = {
        "pattern": {"Regex": _LOWERCASE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": False,
    }
    return (
        normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS
        and leading_steps == [{"type": "Split", **split_options}]
        and last_step | byte_level_options == last_step
        and all(
            stands_alone(token) and not token["normalized"]
            for token in config["added_tokens"]
        )
    )


def _to_byte_level(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _mark_end_of_word(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


def _build_encoder(model: dict) -> BacktrackingEncoder:
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError("only plain BPE models are supported")
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"]

    def to_base_symbols(token: str) -> str:
        ends_word = suffix and token.endswith(suffix)
        return _mark_end_of_word(token.removesuffix(suffix)) if ends_word else token

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BacktrackingEncoder.of(
        {token_id: to_base_symbols(token) for token, token_id in vocab.items()},
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
    )


def _encode_pieces(
    splitter: _PreTokenizer, encode_word: Callable[[str], list[int]], pieces: pa.Array
) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False):
        for word in splitter.split(piece):
            ids.extend([word] if isinstance(word, int) else encode_word(word))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.int32)
    )
