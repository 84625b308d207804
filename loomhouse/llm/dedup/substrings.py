"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Every fixed-size sliding window of words gets a Rabin-Karp fingerprint. Spark partitions the fingerprints into
buckets of bounded size and finds the duplicates in each. These are repartitioned by document and merged into
maximal intervals, which are removed from the text.

A corpus has about as many windows as words, so they are shuffled as compressed payloads (the `parcel` column)
rather than one row each. Each task flags its local duplicates first and sends only one copy to the
fingerprint's bucket, so frequent passages cannot cause skew. With millions of buckets a payload would hold a
single window, so above `FAN_OUT` buckets the shuffle runs in two stages.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    interval_mask,
    group_offsets,
    group_start_mask,
    flatten_lists,
    row_sums,
)
from loomhouse.llm.frames import CompressedScratch, long_id, map_slices, text_variant
from loomhouse.llm.words import (
    hash_words,
    rabin_karp,
    splitmix64,
    split_words,
    sliding_windows,
)
from loomhouse.operators.frames import get_shuffle_partitions

BUCKET_TEXT_BYTES = 8 << 20
FAN_OUT = 8192

# Windows are considered equal if their `hash`, `check` and bucket match. The bucket count grows with the corpus,
# so the probability of any collision stays near 1e-5 at 100 TB.
_FINGERPRINT_FIELDS = [("hash", "<u8"), ("check", "<u2"), ("column", "<u2")]
_WINDOW_DTYPE = np.dtype(
    [
        *_FINGERPRINT_FIELDS,
        ("key", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("repeated", "?"),
    ]
)
_PAYLOAD_SCHEMA = "bucket int, parcel binary"
_INTERVALS_TYPE = "array<struct<start:int,end:int>>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_INTERVALS_TYPE}, kept_text string"


class _BucketGrid(NamedTuple):
    """Row-major grid of buckets. A window is routed to any bucket in its target row, then to its column."""

    rows: int
    columns: int

    @classmethod
    def of(cls, buckets: int) -> _BucketGrid:
        columns = math.ceil(buckets / FAN_OUT)
        return cls(math.ceil(buckets / columns), columns)


def remove_duplicate_substrings(docs: DataFrame, window_size: int = 50) -> DataFrame:
    """Remove every sequence of `window_size` words that occurs at more than one position in `docs`.

    All occurrences are removed, including those within a single document. Returns one row per input row:
    `doc_id`, `n_words`, `n_removed`, the maximal `removed` word intervals (end exclusive) and `kept_text`
    (the remaining words joined by single spaces).

    Null and blank texts have no words, and texts shorter than the window keep all their words. Each row is a
    separate document, even if its id is null or duplicated, so text is removed from all copies of a duplicate
    row. Other columns are ignored, and empty input produces an empty result.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one word")
    num_rows, num_ids, total_bytes = docs.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    grid = _BucketGrid.of(
        max(get_shuffle_partitions(docs), (total_bytes or 0) // BUCKET_TEXT_BYTES)
    )
    # Unique ids need no variant, and a constant compresses to almost nothing in the payloads.
    variant_col = (
        F.lit(0).cast("bigint").alias("variant")
        if num_ids == num_rows
        else text_variant()
    )
    keyed_docs = docs.select(
        long_id(), F.coalesce(long_id(), F.lit(0)).alias("key"), variant_col, "text"
    )

    # Sort so that the payloads are deterministic across task retries.
    sorted_docs = keyed_docs.sortWithinPartitions("key", "variant")
    window_payloads = map_slices(
        sorted_docs,
        partial(_fingerprint_windows, width=window_size, grid=grid),
        _PAYLOAD_SCHEMA,
    )
    duplicate_payloads = _shuffle_to_target_buckets(window_payloads, grid).applyInArrow(
        lambda bucket: _find_duplicate_windows(bucket, grid), _PAYLOAD_SCHEMA
    )
    intervals = _shuffle_to_target_buckets(duplicate_payloads, grid).applyInArrow(
        lambda bucket: _merge_intervals(bucket, window_size),
        f"key bigint, variant bigint, removed {_INTERVALS_TYPE}",
    )
    # Avoid a broadcast join: the intervals grow with the corpus, and their file size understates their real size.
    intervals = CompressedScratch(docs.sparkSession).table(intervals).hint("merge")
    return map_slices(
        keyed_docs.join(intervals, ["key", "variant"], "left"),
        _remove_intervals,
        _RESULT_SCHEMA,
    )


def _shuffle_to_target_buckets(payloads: DataFrame, grid: _BucketGrid) -> GroupedData:
    """Group windows by target bucket, given payloads keyed by that bucket's grid row."""
    if grid.columns > 1:
        staging_bucket = F.col("bucket") * grid.columns + F.pmod(
            F.hash("parcel"), F.lit(grid.columns)
        )
        staging_groups = _group_by_bucket(payloads.withColumn("bucket", staging_bucket))
        payloads = staging_groups.applyInArrow(
            lambda bucket: _route_to_grid_column(bucket, grid), _PAYLOAD_SCHEMA
        )
    return _group_by_bucket(payloads)


def _group_by_bucket(payloads: DataFrame) -> GroupedData:
    """Group payloads by bucket. Buckets are equally sized, so round-robin assignment balances better than hashing."""
    return payloads.repartitionById(get_shuffle_partitions(payloads), "bucket").groupBy(
        "bucket"
    )


def _fingerprint_windows(
    docs: pa.RecordBatch, width: int, grid: _BucketGrid
) -> pa.RecordBatch:
    words, offsets = split_words(docs["text"])
    doc_indices, starts = sliding_windows(offsets, width)
    primary_hash, secondary_hash = (
        rabin_karp(hashes, starts, starts + width) for hashes in hash_words(words)
    )
    secondary_hash = splitmix64(secondary_hash)

    windows = np.empty(len(doc_indices), _WINDOW_DTYPE)
    windows["hash"], windows["check"], windows["start"] = (
        primary_hash,
        secondary_hash >> 48,
        starts - offsets[doc_indices],
    )
    windows["key"], windows["variant"] = (
        docs["key"].to_numpy()[doc_indices],
        docs["variant"].to_numpy()[doc_indices],
    )
    windows["repeated"], is_first = _flag_duplicates(windows)
    # Extra copies are already flagged and only pass through, so zero their hashes and route them by document.
    windows["hash"][~is_first] = windows["check"][~is_first] = 0
    return _route_to_grid_row(
        windows,
        np.where(
            is_first,
            secondary_hash,
            splitmix64((windows["key"] + doc_indices).view(np.uint64)),
        ),
        grid,
    )


def _route_to_grid_row(
    windows: np.ndarray, routing_keys: np.ndarray, grid: _BucketGrid
) -> pa.RecordBatch:
    grid_rows, windows["column"] = np.divmod(
        routing_keys % (grid.rows * grid.columns), grid.columns
    )
    return _build_payloads(windows, grid_rows.astype(np.uint16))


def _route_to_grid_column(bucket: pa.Table, grid: _BucketGrid) -> pa.Table:
    windows = _deserialize_windows(bucket)
    grid_row = bucket["bucket"][0].as_py() // grid.columns
    return pa.table(
        _build_payloads(windows, windows["column"], grid_row * grid.columns)
    )


def _build_payloads(
    windows: np.ndarray, relative_buckets: np.ndarray, first_bucket: int = 0
) -> pa.RecordBatch:
    order = np.argsort(relative_buckets, kind="stable")
    windows, bucket_ids = windows.take(order), first_bucket + relative_buckets[
        order
    ].astype(np.int32)
    offsets = group_offsets(bucket_ids)
    payloads = [
        _serialize_windows(windows[start:end]) for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]], "parcel": pa.array(payloads, pa.binary())}
    )


def _flag_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the windows that have a duplicate, and the first window of each fingerprint group."""
    order = np.argsort(windows["hash"])
    is_group_start = group_start_mask(windows["hash"][order])
    if (group_start_mask(windows["check"][order]) & ~is_group_start).any():
        order = np.lexsort((windows["check"], windows["hash"]))
        is_group_start = group_start_mask(
            windows["hash"][order], windows["check"][order]
        )
    is_duplicate, is_first = np.empty((2, len(windows)), dtype=bool)
    is_duplicate[order], is_first[order] = (
        ~(is_group_start & np.roll(is_group_start, -1)),
        is_group_start,
    )
    return is_duplicate, is_first


def _serialize_windows(windows: np.ndarray) -> bytes:
    """Transpose windows into byte planes and compress them. Ids and positions compress very well in this layout."""
    return zstandard.compress(
        windows.view(np.uint8).reshape(len(windows), -1).T.tobytes(), 1
    )


def _deserialize_windows(bucket: pa.Table) -> np.ndarray:
    buffers = (
        np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        for payload in bucket["parcel"]
    )
    return np.concatenate(
        [buffer.reshape(_WINDOW_DTYPE.itemsize, -1).T.ravel() for buffer in buffers]
    ).view(_WINDOW_DTYPE)


def _find_duplicate_windows(bucket: pa.Table, grid: _BucketGrid) -> pa.Table:
    """Return the bucket's duplicate windows, routed by document. Windows of duplicate rows are emitted once."""
    windows = _deserialize_windows(bucket)
    windows = _sort_and_deduplicate(
        windows.compress(windows["repeated"] | _flag_duplicates(windows)[0])
    )
    windows["hash"] = windows["check"] = windows["repeated"] = 0
    return pa.table(
        _route_to_grid_row(
            windows,
            splitmix64((windows["key"] ^ windows["variant"]).view(np.uint64)),
            grid,
        )
    )


def _sort_and_deduplicate(windows: np.ndarray) -> np.ndarray:
    windows = windows.take(
        np.lexsort((windows["start"], windows["variant"], windows["key"]))
    )
    return windows.compress(
        group_start_mask(windows["key"], windows["variant"], windows["start"])
    )


def _merge_intervals(bucket: pa.Table, width: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into maximal intervals."""
    windows = _sort_and_deduplicate(_deserialize_windows(bucket))
    starts = windows["start"]
    is_new_doc = group_start_mask(windows["key"], windows["variant"])
    is_new_interval = is_new_doc | (np.diff(starts, prepend=0) > width)
    intervals = pa.StructArray.from_arrays(
        [starts[is_new_interval], starts[np.roll(is_new_interval, -1)] + width],
        ["start", "end"],
    )
    docs = windows[is_new_doc]
    offsets = np.append(np.flatnonzero(is_new_doc[is_new_interval]), len(intervals))
    return pa.table(
        {
            "key": docs["key"],
            "variant": docs["variant"],
            "removed": to_list_array(intervals, offsets),
        }
    )


def _remove_intervals(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(docs["text"])
    intervals, interval_counts = flatten_lists(docs["removed"])
    doc_starts = np.repeat(offsets[:-1], interval_counts)
    is_removed = interval_mask(
        *(doc_starts + intervals.field(name).to_numpy() for name in ("start", "end")),
        len(words),
    )
    n_words = np.diff(offsets)
    n_removed = row_sums(is_removed, offsets)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": to_list_array(intervals, lengths_to_offsets(interval_counts)),
            "kept_text": pc.binary_join(
                to_list_array(
                    words.filter(~is_removed), lengths_to_offsets(n_words - n_removed)
                ),
                " ",
            ),
        }
    )
