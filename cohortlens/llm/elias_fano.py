"""Elias-Fano encoding of non-decreasing integers (Elias 1974; Fano 1971), with sampled select.

For n values up to u, the low log2(u / n) bits of each are stored verbatim. The high part of the
i-th value is the number of zeros before the i-th set bit of a bit vector. Each value takes about
2 + log2(u / n) bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
# Header fields: value count, low bits per value, and bit vector length in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing uint64 sequence. `samples` holds the position of every 256th set bit."""

    count: int
    low_bits: int
    lows: bytes
    highs: bytes
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode sorted values. Requires fewer than 2 ** 30, so bit positions fit in 32 bits."""
        values, count = np.ascontiguousarray(values, "<u8"), len(values)
        if count >= 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError("expected fewer than 2 ** 30 values in ascending order")
        low_bits = max(
            0, (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1
        )
        lows = _unpack_bits(values.view(np.uint8)).reshape(count, 64)[:, :low_bits]
        set_bits = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_bits.max(initial=-1) + 1, bool)
        highs[set_bits] = True
        samples = set_bits[::SAMPLE_INTERVAL].astype("<u4")
        return cls(count, low_bits, _pack_bits(lows), _pack_bits(highs), samples)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes`."""
        count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        lows_start = struct.calcsize(_HEADER_FORMAT)
        highs_start = lows_start + (count * low_bits + 7) // 8
        samples_start = highs_start + high_bytes
        samples = np.frombuffer(data[samples_start:], "<u4")
        return cls(
            count,
            low_bits,
            data[lows_start:highs_start],
            data[highs_start:samples_start],
            samples,
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and samples, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return header + self.lows + self.highs + self.samples.tobytes()

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices [start, end), reading only between the enclosing samples."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(f"there are no values {start} to {end} among {self.count}")
        if start == end:
            return np.empty(0, np.uint64)
        start_sample, num_skipped = divmod(start, SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_sample = (end - 1) // SAMPLE_INTERVAL + 1
        stop_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = np.flatnonzero(_unpack_bit_range(self.highs, start_bit, stop_bit))[
            num_skipped:
        ][: end - start]
        highs = (start_bit + set_bits - np.arange(start, end)).astype(np.uint64)
        lows = np.zeros((end - start, 64), np.uint8)
        stored_lows = _unpack_bit_range(
            self.lows, start * self.low_bits, end * self.low_bits
        )
        lows[:, : self.low_bits] = stored_lows.reshape(end - start, self.low_bits)
        return highs << self.low_bits | np.frombuffer(_pack_bits(lows), "<u8")


def _unpack_bits(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data, bitorder="little")


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack_bit_range(data: bytes, start: int, stop: int) -> np.ndarray:
    whole_bytes = np.frombuffer(data[start // 8 : (stop + 7) // 8], np.uint8)
    return _unpack_bits(whole_bytes)[start % 8 :][: stop - start]
