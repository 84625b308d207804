"""Vectorised word tokenisation and n-gram hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loomhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    parent_row_indices,
    positions_in_row,
)

# The Rabin-Karp polynomial is computed modulo 2^64, so any odd base works.
_HASH_BASE = 0x9E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets. Null texts yield no words."""
    tokens, lengths = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(lengths)],
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    hash_pairs = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .take(encoded.indices.to_numpy(), axis=0)
    )
    return hash_pairs[:, 0], hash_pairs[:, 1]


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and flattened start offset of every `width`-word window that fits within one text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    text_indices = parent_row_indices(window_counts)
    return text_indices, offsets[text_indices] + positions_in_row(window_counts)


def rabin_karp(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial rolling hash of every word span at once, using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), len(hashes)
    )[starts]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))
