"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

A document is split into maximum-length chunks, and the remainder into one chunk per set bit of its length. Each
chunk is a separate sequence, so none crosses a document boundary or needs padding. Sequences are bucketed by
length, and each bucket is divided into batches with a fixed token count. Token data is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_row_indices,
    iter_slices,
)
from loomhouse.llm.frames import CompressedScratch, long_id, sanitize_text
from loomhouse.llm.training.tokens import Encoder
from loomhouse.operators.frames import create_small_df

_CHUNKS_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, bucket int, writer int, place bigint"


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into sequences whose lengths are powers of two.

    Returns one row per sequence with its `doc_id`, `start` within the document, `length`, the document's
    `doc_tokens`, and `ids` as little-endian uint32 values. `sequence_id` is contiguous from 0 and ordered by
    bucket. Sequences with the same `batch_id` have equal length and total `batch_tokens` tokens, except in a
    bucket's last batch. Executors do not need access to `tokenizer_file`.

    Null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    buckets = max_length.bit_length()
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"))
    chunk_fn = partial(_pieces, encoder=encoder, buckets=buckets, end_id=end_id)
    # Derive ids from materialised positions so that task retries cannot produce duplicate sequence ids.
    chunks = CompressedScratch(docs.sparkSession).table(
        docs.select(long_id(), sanitize_text()).mapInArrow(chunk_fn, _CHUNKS_SCHEMA)
    )

    writers, counts = _count_chunks_per_writer(chunks, buckets)
    offset_rows = zip(
        writers, (np.cumsum(counts, axis=0) - counts).tolist(), strict=True
    )
    writer_offsets = create_small_df(
        docs.sparkSession, "writer int, before array<bigint>", list(offset_rows)
    )
    bucket_sizes = counts.sum(axis=0)
    lengths = 1 << np.arange(buckets)
    batch_counts = -(-bucket_sizes * lengths // batch_tokens)

    index_in_bucket = F.get("before", F.col("bucket")) + F.col("place")
    batch_index = F.floor(index_in_bucket * _lookup_by_bucket(lengths) / batch_tokens)
    return chunks.join(F.broadcast(writer_offsets), "writer").select(
        (_lookup_by_bucket(lengths_to_offsets(bucket_sizes)) + index_in_bucket).alias(
            "sequence_id"
        ),
        (_lookup_by_bucket(lengths_to_offsets(batch_counts)) + batch_index).alias(
            "batch_id"
        ),
        "doc_id",
        "start",
        _lookup_by_bucket(lengths).alias("length"),
        "doc_tokens",
        "ids",
    )


def _count_chunks_per_writer(
    chunks: DataFrame, buckets: int
) -> tuple[list[int], np.ndarray]:
    """Count chunks per writer task and bucket, collecting one small row per task to the driver."""
    bucket_counts = F.array(
        [F.count_if(F.col("bucket") == bucket) for bucket in range(buckets)]
    )
    counts = dict(sorted(chunks.groupBy("writer").agg(bucket_counts).collect()))
    return list(counts), np.array(list(counts.values()), dtype=np.int64).reshape(
        -1, buckets
    )


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.get(F.lit(values.tolist()), F.col("bucket")).cast("bigint")


def _pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, buckets: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    bucket_counts = np.zeros(buckets, dtype=np.int64)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        ids, doc_offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_tokens = np.diff(doc_offsets) + 1
        doc_indices, bucket_ids = decompose_lengths(doc_tokens, buckets)
        chunk_offsets = lengths_to_offsets(1 << bucket_ids)

        positions = np.empty(len(doc_indices), dtype=np.int64)
        for bucket, count in enumerate(np.bincount(bucket_ids)):
            positions[bucket_ids == bucket] = bucket_counts[bucket] + np.arange(count)
            bucket_counts[bucket] += count
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[doc_indices],
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids.astype("<u4", copy=False), chunk_offsets),
                "bucket": bucket_ids.astype(np.int32),
                "writer": np.full(
                    len(doc_indices), TaskContext.get().partitionId(), dtype=np.int32
                ),
                "place": positions,
            }
        )


def decompose_lengths(
    doc_tokens: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and bucket (log2 of its length), longest first within a document."""
    powers = np.arange(buckets)[::-1]
    counts = doc_tokens[:, None] >> powers
    counts[:, 1:] &= 1
    return parent_row_indices(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_tokens)), counts.ravel()
    )
