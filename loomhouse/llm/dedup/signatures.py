"""Shingle sets, MinHash signatures and LSH bands, using one-permutation hashing with optimal densification.

One hash per shingle serves as the permutation: its top bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own probe sequence, which
is the same for all documents (Shrivastava, ICML 2017).
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loomhouse.llm.arrays import (
    lengths_to_offsets,
    group_start_mask,
    parent_row_indices,
    positions_in_row,
)
from loomhouse.llm.words import hash_words, rabin_karp, splitmix64, split_words

_BIN_BITS = 8
NUM_BINS = 1 << _BIN_BITS


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text shorter than `width` has one shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    doc_indices = parent_row_indices(shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    starts = word_offsets[doc_indices] + positions_in_row(shingle_counts)
    hashes = splitmix64(
        rabin_karp(
            hash_words(words)[0],
            starts,
            starts + np.minimum(word_counts, width)[doc_indices],
        )
    )
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = group_start_mask(doc_indices, hashes)
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS` MinHash values per set. The per-bin collision probability is the Jaccard similarity."""
    sizes = np.diff(offsets)
    slots = parent_row_indices(sizes) * NUM_BINS + _bin_index(shingles)
    is_min = group_start_mask(slots)
    signatures = np.zeros(len(sizes) * NUM_BINS, np.uint64)
    is_filled = np.zeros(len(sizes) * NUM_BINS, bool)
    signatures[slots[is_min]], is_filled[slots[is_min]] = shingles[is_min], True

    empty_slots = np.flatnonzero(~is_filled & np.repeat(sizes > 0, NUM_BINS))
    for attempt in count(1):
        if not len(empty_slots):
            break
        probes = _bin_index(
            splitmix64(
                np.arange(attempt * NUM_BINS, (attempt + 1) * NUM_BINS, dtype=np.uint64)
            )
        )
        bin_indices = empty_slots & (NUM_BINS - 1)
        source_slots = empty_slots - bin_indices + probes[bin_indices]
        is_hit = is_filled[source_slots]
        signatures[empty_slots[is_hit]] = signatures[source_slots[is_hit]]
        empty_slots = empty_slots[~is_hit]
    return signatures.reshape(-1, NUM_BINS)


def choose_lsh_params(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, bins per band) that misses at most `miss_rate` of pairs at `similarity`."""
    for bins_per_band in range(NUM_BINS, 0, -1):
        for num_bands in range(1, NUM_BINS // bins_per_band + 1):
            if math.pow(1 - similarity**bins_per_band, num_bands) <= miss_rate:
                return num_bands, bins_per_band
    raise ValueError(
        f"{NUM_BINS} bins cannot find pairs of similarity {similarity} that reliably"
    )


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, bins_per_band: int
) -> np.ndarray:
    """Hash each band of each signature to a bucket key, salted so that different bands do not share buckets."""
    salted = splitmix64(
        signatures[:, : num_bands * bins_per_band]
        + np.arange(num_bands * bins_per_band, dtype=np.uint64)
    )
    return salted.reshape(-1, num_bands, bins_per_band).sum(axis=2).view(np.int64)


def _bin_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BIN_BITS)).view(np.int64)
