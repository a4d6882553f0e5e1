"""Vectorised word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortlens.llm.arrays import get_data_and_offsets

SPACE = 0x20
# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]+"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64s. Different seeds give unrelated results."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling polynomial hash over each window of `window_size` consecutive hashes."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_GOLDEN, -1, 2**64), np.uint64)
    )
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of one byte buffer.

    Word i is `data[starts[i]:ends[i]]`, and text j has the words `offsets[j]:offsets[j + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalising them."""
        return cls._split(texts, None)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, or characters for unspaced scripts."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
        return cls._split(texts, _PUNCTUATION_AS_SPACE)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes | None) -> "Words":
        buffer, offsets = get_data_and_offsets(texts)
        # Delimit texts with a space, and pad with eight more to keep 64-bit reads in bounds.
        data = (np.insert(buffer, offsets[1:], SPACE).tobytes() + b" " * 8).translate(
            translation
        )
        bounds = np.flatnonzero(
            np.diff(is_whitespace(np.frombuffer(data, np.uint8)), prepend=True)
        )
        starts = bounds[0::2].copy()
        ends = bounds[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words at indices `[start, stop)`."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if stop > start
            else []
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to `prefix_bytes` bytes if given."""
        sizes = (self.ends - self.starts).clip(max=prefix_bytes)
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            lanes[self.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        ) + sizes.view(np.uint64)
        pending_idx = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending_idx] - offset
            lane = (
                lanes[self.starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ lane)
            pending_idx = pending_idx[remaining > 8]
        spans = zip(
            self.starts[pending_idx].tolist(), sizes[pending_idx].tolist(), strict=True
        )
        hashes[pending_idx] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + size])
            for start, size in spans
        ]
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of `window_size` words within a single text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(len(self)) + window_size <= text_ends)
