"""Extract sparse features from documents: hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loomhouse.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    flatten_lists,
    parent_row_indices,
    text_bytes,
)
from loomhouse.llm.words import (
    hash_words,
    rabin_karp,
    splitmix64,
    split_words,
    sliding_windows,
)

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)],
    dtype=np.float64,
)

# Feature index layout: statistics first, then metadata, then words.
_NUM_KNOTS = 9
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_METADATA_FROM = _NUM_STATISTICS * _NUM_KNOTS
_METADATA_BUCKETS = 1 << 10
WORDS_FROM = _METADATA_FROM + _METADATA_BUCKETS
_WORD_BITS = 14
NUM_FEATURES = WORDS_FROM + (1 << _WORD_BITS)
_KEY_BITS = 40


class SparseFeatures(NamedTuple):
    """A CSR matrix with one row per document. Feature indices are unique within a row."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Build sparse features from each document's full text and list of metadata tokens."""
    words, word_offsets = split_words(texts)
    hashes = hash_words(words)[0]
    word_rows = parent_row_indices(np.diff(word_offsets))
    tokens, counts = flatten_lists(metadata)
    rows, indices, values = map(
        np.concatenate,
        zip(
            _encode_piecewise_linear(
                _compute_text_statistics(texts, hashes, word_offsets)
            ),
            _build_hashed_features(
                parent_row_indices(counts),
                hash_words(tokens)[0],
                _METADATA_FROM,
                _METADATA_BUCKETS.bit_length() - 1,
            ),
            _build_hashed_features(word_rows, hashes, WORDS_FROM, _WORD_BITS),
            strict=True,
        ),
    )
    order = np.argsort(rows, kind="stable")
    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseFeatures(
        indices[order].astype(np.int32), values[order].astype(np.float32), row_offsets
    )


def _count_hash_buckets(
    rows: np.ndarray, hashes: np.ndarray, bits: int = _KEY_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs and their counts, bucketing by the top `bits` bits of each hash."""
    keys = np.sort(rows << bits | (hashes >> (64 - bits)).view(np.int64))
    offsets = group_offsets(keys)
    return (
        keys[offsets[:-1]] >> bits,
        keys[offsets[:-1]] & ((1 << bits) - 1),
        np.diff(offsets),
    )


def _build_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, base_index: int, bits: int
) -> tuple[np.ndarray, ...]:
    """Weight each bucket by the square root of its relative frequency, giving rows of any length unit L2 norm."""
    row, bucket, count = _count_hash_buckets(rows, hashes, bits)
    return row, base_index + bucket, np.sqrt(count / np.bincount(rows)[row])


def _encode_piecewise_linear(statistics: np.ndarray) -> tuple[np.ndarray, ...]:
    """Interpolate each statistic between its two nearest knots, so the model can learn a piecewise linear effect."""
    position = statistics.clip(0, 1) * (_NUM_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
    indices = lower_knot + np.arange(_NUM_STATISTICS) * _NUM_KNOTS
    fraction = position - lower_knot
    rows = np.repeat(np.arange(len(statistics)), 2 * _NUM_STATISTICS)
    return (
        rows,
        np.hstack([indices, indices + 1]).ravel(),
        np.hstack([1 - fraction, fraction]).ravel(),
    )


def _compute_text_statistics(
    texts: pa.Array, hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute composition and repetition statistics for each text, scaled to roughly [0, 1]."""
    data, byte_offsets = text_bytes(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(byte_offsets)
        ]
    )
    byte_counts = np.maximum(np.diff(byte_offsets), 1)
    word_counts = np.diff(word_offsets)
    term_rows, _, term_freqs = _count_hash_buckets(
        parent_row_indices(word_counts), hashes
    )
    bigram_rows, bigram_starts = sliding_windows(word_offsets, 2)
    lines, line_counts = flatten_lists(pc.split_pattern(texts, "\n"))

    def rate_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)) / np.maximum(word_counts, 1)

    def duplicate_ratio(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        row, _, count = _count_hash_buckets(rows, keys)
        return np.bincount(row, count - 1, len(texts)) / np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )

    statistics = {
        "length": np.log2(1 + word_counts) / 14,
        "bytes per word": byte_counts / np.maximum(word_counts, 1) / 16,
        "distinct words": rate_per_word(term_rows),
        "concentration of words": np.sqrt(
            rate_per_word(term_rows, term_freqs * (term_freqs - 1))
            / np.maximum(word_counts, 1)
        ),
        "stutter": np.sqrt(
            rate_per_word(
                bigram_rows, hashes[bigram_starts] == hashes[bigram_starts + 1]
            )
        ),
        "repeated pairs": duplicate_ratio(
            bigram_rows,
            splitmix64(rabin_karp(hashes, bigram_starts, bigram_starts + 2)),
        ),
        "repeated lines": duplicate_ratio(
            parent_row_indices(line_counts), hash_words(lines)[0]
        ),
        "words per line": np.log2(1 + word_counts / np.maximum(line_counts, 1)) / 10,
    }
    return np.column_stack(
        [
            np.sqrt(histograms @ _BYTE_CLASS_MASK / byte_counts[:, None]),
            *statistics.values(),
        ]
    )
