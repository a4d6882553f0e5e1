"""Hamming radius search over 64-bit fingerprints using multi-index hashing (Norouzi et al. 2012).

Fingerprints are split into m blocks. Two that differ in at most r bits differ in at most r // m
bits of some block, so indexing each block's neighbours guarantees full recall within the radius.
"""

from itertools import combinations

import numpy as np

from cohortlens.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets

NUM_BLOCKS = 4
_BLOCK_BITS = 16
_CANDIDATES_PER_BATCH = 1 << 20


class HammingIndex:
    """Four lookup tables, one per 16-bit block, mapping block values to candidate fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_counts = range(radius // NUM_BLOCKS + 1)
        bit_flips = (
            bits
            for count in flip_counts
            for bits in combinations(range(_BLOCK_BITS), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint16
        )
        self._tables = []
        for block in _blocks(fingerprints):
            neighbours = (block[:, None] ^ masks).ravel()
            sizes = np.bincount(neighbours, minlength=1 << _BLOCK_BITS)
            entries = (np.argsort(neighbours, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        index_size = len(self._fingerprints)
        matches = [np.empty(0, np.int64)]
        for block, (occupied, offsets, entries) in zip(
            _blocks(queries), self._tables, strict=True
        ):
            hit_indices = np.flatnonzero(occupied[block])
            values = block[hit_indices].astype(np.intp)
            starts = offsets[values]
            counts = offsets[values + 1] - starts
            batch_offsets = find_run_offsets(np.cumsum(counts) // _CANDIDATES_PER_BATCH)
            for batch in map(slice, batch_offsets, batch_offsets[1:]):
                query_ids = np.repeat(hit_indices[batch], counts[batch])
                entry_ids = entries[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(queries[query_ids] ^ self._fingerprints[entry_ids])
                    <= self._radius
                )
                matches.append(query_ids[is_match] * index_size + entry_ids[is_match])
        return np.divmod(np.unique(np.concatenate(matches)), index_size)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
