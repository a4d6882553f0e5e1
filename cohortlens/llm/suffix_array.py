"""Build a suffix array over integer tokens and find substrings shared across pages."""

import numpy as np

from cohortlens.llm.arrays import segment_ids, find_run_offsets


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of `tokens` by prefix doubling (Manber and Myers 1993).

    Each iteration doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    suffixes = np.argsort(tokens)
    rank = np.full(size + 1, -1)
    unresolved = np.arange(size)
    keys = tokens[suffixes]
    prefix_len = 1
    while len(unresolved):
        run_offsets = find_run_offsets(keys)
        group_ids = segment_ids(run_offsets)
        rank[suffixes[unresolved]] = unresolved[run_offsets[group_ids]]
        unresolved = unresolved[(np.diff(run_offsets) > 1)[group_ids]]
        tied = suffixes[unresolved]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_len, size)] + 1
        order = np.argsort(keys)
        suffixes[unresolved], keys = tied[order], keys[order]
        prefix_len *= 2
    return suffixes


def find_shared_substrings(
    tokens: np.ndarray, offsets: np.ndarray, length: int, min_pages: float = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Find substrings of `length` tokens that occur on at least `min_pages` pages.

    Returns one start index and the page count for each substring. `offsets` holds the page
    boundaries. Suffixes with a common prefix are adjacent in the suffix array, and every longer
    repeat is covered by repeats of this length.
    """
    page_ids = segment_ids(offsets)
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= offsets[page_ids[suffixes] + 1]]
    matches = np.arange(1, len(suffixes))
    for i in range(length):
        matches = matches[
            tokens[suffixes[matches] + i] == tokens[suffixes[matches - 1] + i]
        ]
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[matches] = False
    group_page_keys = np.sort(
        (np.cumsum(is_group_start) - 1) * len(offsets) + page_ids[suffixes]
    )
    counts = np.bincount(
        group_page_keys[find_run_offsets(group_page_keys)[:-1]] // len(offsets)
    )
    return suffixes[is_group_start][counts >= min_pages], counts[counts >= min_pages]
