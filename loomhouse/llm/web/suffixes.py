"""Suffix array utilities for finding substrings shared by multiple pages."""

from __future__ import annotations

import numpy as np

from loomhouse.llm.arrays import group_start_mask, parent_row_indices


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first `depth` tokens (prefix doubling, Manber and Myers)."""
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        if prefix_length >= min(depth, len(tokens)):
            return order
        ranks = np.empty(len(tokens), dtype=np.int64)
        ranks[order] = np.cumsum(group_start_mask(keys[order]))
        keys = ranks * (len(tokens) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor, capped at `depth`."""
    lcp = np.zeros(len(suffix_array), dtype=np.int32)
    matching = np.arange(1, len(suffix_array))
    for offset in range(depth):
        matching = matching[
            tokens[suffix_array[matching] + offset]
            == tokens[suffix_array[matching - 1] + offset]
        ]
        lcp[matching] += 1
    return lcp


def find_shared_substrings(
    tokens: np.ndarray,
    page_offsets: np.ndarray,
    copies: np.ndarray,
    length: int,
    min_pages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the page count of each `length`-token substring found on at least `min_pages` pages.

    `tokens` holds the pages' concatenated token streams. Each page counts once per substring, weighted by `copies`.
    Longer repeats appear as a sequence of overlapping substrings.
    """
    token_pages = parent_row_indices(np.diff(page_offsets))
    remaining_tokens = page_offsets[token_pages + 1] - np.arange(len(tokens))
    suffix_array = build_suffix_array(tokens, length)
    # Exclude substrings that cross a page boundary.
    suffix_array = suffix_array[remaining_tokens[suffix_array] >= length]
    # Suffixes that start with the same substring form a contiguous interval of the suffix array.
    is_interval_start = build_lcp_array(tokens, suffix_array, length) < length
    occurrences = np.sort(
        (np.cumsum(is_interval_start) - 1) * len(page_offsets)
        + token_pages[suffix_array]
    )
    interval_ids, page_indices = np.divmod(
        occurrences[group_start_mask(occurrences)], len(page_offsets)
    )
    page_counts = np.bincount(interval_ids, copies[page_indices]).astype(np.int64)
    return (
        suffix_array[is_interval_start][page_counts >= min_pages],
        page_counts[page_counts >= min_pages],
    )
