"""A distributed count-min sketch (Cormode and Muthukrishnan 2005), too wide for a single machine.

A fixed-width sketch saturates as the corpus grows, until it reports every item as a duplicate. This
one scales its width with the input and is never held on one machine. Each partition builds a sparse
sketch of the cells it updates. Cells are sharded into stripes, each stripe is merged by one task,
and each partition receives those of its cells whose count exceeds one. Counters saturate at two.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortlens.llm.arrays import (
    build_binary_array,
    isin_sorted,
    sizes_to_offsets,
    segment_ids,
    find_run_offsets,
    unpack,
)
from cohortlens.llm.words import mix64

SKETCH_SCHEMA = "block long, stripe long, cells binary"
MAX_STRIPE_CELLS = 1 << 25
# Each gap between cells is one 16-bit unit. A long gap has an extra prefix unit with this bit set.
_LONG_GAP = 1 << 15


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: `depth` rows, each with `stripes` stripes of `stripe_cells` counters."""

    depth: int
    stripes: int
    stripe_cells: int

    def of_block(self, block: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's sketch by stripe, listing each cell once per count, at most twice."""
        cells = np.concatenate(
            [np.sort(self._cells(hashes, row)) for row in range(self.depth)]
        )
        within_cap = np.ones(len(cells), bool)
        within_cap[2:] = cells[2:] != cells[:-2]
        stripes, cells = np.divmod(cells[within_cap], self.stripe_cells)
        offsets = find_run_offsets(stripes)
        stripes = stripes[offsets[:-1]]
        return _encode_sketch_rows(
            np.full(len(stripes), block), stripes, cells, offsets
        )

    def merge_stripe(self, sketches: pa.Table) -> pa.Table:
        """Sum a stripe's counters across blocks and return each block's cells that exceed one."""
        cells, rows = _decode_sketch_rows(sketches)
        sorted_cells = np.sort(cells)
        exceeds_one = np.zeros(self.stripe_cells, bool)
        exceeds_one[sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]] = True
        output_mask = exceeds_one[cells]
        output_mask[1:] &= (cells[1:] != cells[:-1]) | (rows[1:] != rows[:-1])
        cells, rows = cells[output_mask], rows[output_mask]
        offsets = find_run_offsets(rows)
        key_columns = (
            sketches[name].to_numpy()[rows[offsets[:-1]]]
            for name in ("block", "stripe")
        )
        return _encode_sketch_rows(*key_columns, cells, offsets)

    def estimated_repeated(self, hashes: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return indices of a block's items with a minimum count above one (no false negatives)."""
        cells, rows = _decode_sketch_rows(merged)
        repeated_cells = np.sort(
            merged["stripe"].to_numpy()[rows] * self.stripe_cells + cells
        )
        candidates = np.arange(len(hashes))
        for row in range(self.depth):
            candidates = candidates[
                isin_sorted(self._cells(hashes[candidates], row), repeated_cells)
            ]
        return candidates

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.stripes * self.stripe_cells
        return (mix64(hashes, row) % width).view(np.int64) + row * width


def _encode_sketch_rows(
    blocks: np.ndarray, stripes: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Delta-encode each segment of ascending cells into one row."""
    gaps = np.diff(cells, prepend=0)
    gaps[offsets[:-1]] = cells[offsets[:-1]]
    long_indices = np.flatnonzero(gaps >= _LONG_GAP)
    units = np.insert(
        (gaps % _LONG_GAP).astype("<u2"),
        long_indices,
        gaps[long_indices] // _LONG_GAP + _LONG_GAP,
    )
    packed = build_binary_array(units, offsets + np.searchsorted(long_indices, offsets))
    return pa.table({"block": blocks, "stripe": stripes, "cells": packed})


def _decode_sketch_rows(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode sketch rows into cells and the source row index of each cell."""
    units, offsets = unpack(sketches["cells"], "<u2")
    long_indices = np.flatnonzero(units >= _LONG_GAP)
    gaps = np.delete(units, long_indices).astype(np.int64)
    gaps[long_indices - np.arange(len(long_indices))] += (
        units[long_indices].astype(np.int64) - _LONG_GAP
    ) * _LONG_GAP
    offsets = offsets - np.searchsorted(long_indices, offsets)
    prefix_sums = sizes_to_offsets(gaps)
    rows = segment_ids(offsets)
    return prefix_sums[1:] - prefix_sums[offsets[:-1]][rows], rows
