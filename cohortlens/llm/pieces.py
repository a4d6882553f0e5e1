"""Split texts at safe token boundaries so that each distinct piece is encoded only once.

A pre-token never spans a transition from non-whitespace to whitespace, so splitting there does not
change the tokenization. Most of the resulting pieces are words that the task has already cached.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortlens.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    get_data_and_offsets,
)
from cohortlens.llm.words import SPACE, is_whitespace

CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_PIECES_PER_STRING = 256
_STRINGS_PER_CALL = 64
# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes that follow a known non-whitespace character."""
    is_non_space = data > SPACE
    is_non_space[1:] &= (data[1:] < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[:-1]]
    mask = np.zeros(len(data), bool)
    mask[1:] = is_whitespace(data[1:]) & is_non_space[:-1]
    return mask


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of pieces and return it with per-text offsets."""
    data, offsets = get_data_and_offsets(texts)
    is_boundary = np.append(safe_split_mask(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class PieceCache:
    """Cache of `encode` results by piece, cleared whenever it exceeds its size limit."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._forget()

    def piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding only the cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        num_cached = len(self._pieces)
        # Dictionary indices follow first occurrence, so cached pieces keep their indices.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._pieces[num_cached:])]
        )
        return self._ids.take(dict_array.indices[num_cached:])

    def text_ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text."""
        pieces, offsets = split_pieces(texts)
        ids = self.piece_ids(pieces)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A Hugging Face byte-level tokenizer with the byte length of each token, indexed by id."""

    tokenizer: Tokenizer
    token_bytes: np.ndarray

    @classmethod
    def load(cls, path: str) -> "ByteLevelTokenizer":
        """Load a tokenizer file, raising ValueError unless it is a plain byte-level tokenizer."""
        content = Path(path).read_text("utf-8")
        config = json.loads(content)
        if not is_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        return cls(
            tokenizer, np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids without adding the post-processor's special tokens."""
        # Spark already runs one task per core, so tokenizer parallelism is off by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated batches, then recover each piece's ids by byte length."""
        data, offsets = get_data_and_offsets(pieces)
        is_string_boundary = ~np.append(safe_split_mask(data), False)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = True
        texts = (
            build_binary_array(data, offsets[is_string_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        batch_starts = range(0, len(texts), _STRINGS_PER_CALL)
        encoded = (
            ids
            for i in batch_starts
            for ids in self.encode(texts[i : i + _STRINGS_PER_CALL])
        )
        ids = np.concatenate(
            [np.empty(0, np.int32), *(np.array(seq, np.int32) for seq in encoded)]
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def is_byte_level(config: dict) -> bool:
    """Return whether a tokenizer applies standard byte-level pre-tokenization to the raw text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(stands_alone, config["added_tokens"]))
    )


def stands_alone(added_token: dict) -> bool:
    """Return whether an added token has no whitespace and matches regardless of adjacent text."""
    content = added_token["content"]
    return content.split() == [content] and not any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
