"""Exact clustering of embeddings by cosine similarity, accelerated by an int8 prefilter.

Distinct vectors are partitioned into blocks, and each pair of blocks forms a tile. The first pass sends each
tile only int8 codes. Their dot product plus a proven bound on the quantisation error prunes nearly all pairs.
Only vectors in a candidate pair are shuffled again in full, and only those pairs are verified in float64.

Pairs are never materialised as rows: a tile emits each vector's link count and one edge of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    row_sums,
    text_bytes,
)
from loomhouse.llm.frames import CompressedScratch, min_per_component, long_id
from loomhouse.llm.vectors import deduplicate_vectors
from loomhouse.operators.components import connected_components
from loomhouse.operators.frames import replicate_rows, get_shuffle_partitions
from loomhouse.operators.joins import splittable_join
from loomhouse.storage.scratch import scratch_scope

_TILE_KEY = ["dimensions", "low", "high"]
_QUANTIZED_SCHEMA = (
    "node bigint, dimensions int, block bigint, code binary, scale double, error double"
)
_CHUNK_ROWS = 256
# Allows for floating-point rounding in the error bounds themselves.
_TOLERANCE = 1e-6


def cluster_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = 32_768
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) by linking all pairs with cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of similar rows), `component_id` (minimum id in
    its connected component) and `kept` (whether the row has that id). A task holds at most two blocks of
    `block_rows` vectors.

    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing. Vectors of
    different dimensions never match. Duplicate rows match each other. `component_id` is null only if every id
    in the component is null. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0 and at most 1")
    spark = vectors.sparkSession
    vectors = vectors.select(long_id("vec_id"), "embedding")
    result_scratch = CompressedScratch(spark)
    with scratch_scope(spark):
        scratch = CompressedScratch(spark)
        nodes, num_nodes = deduplicate_vectors(vectors)
        num_blocks = max(
            math.ceil(num_nodes / block_rows),
            math.isqrt(2 * get_shuffle_partitions(vectors)),
        )
        links = scratch.table(
            _compute_tile_links(nodes, num_blocks, threshold, scratch)
        )

        min_ids = min_per_component(
            nodes,
            connected_components(links.select("node", "root").toDF("a", "b")),
            "least_id",
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.join(min_ids, "node").join(degrees, "node", "left")
        labelled = splittable_join(vectors, node_stats, ["embedding"], "left")
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        clusters = labelled.select(
            "vec_id",
            n_links.alias("n_links"),
            F.coalesce("least", "vec_id").alias("component_id"),
        )
        return result_scratch.table(
            clusters.withColumn("kept", F.equal_null("vec_id", "component_id"))
        )


def _compute_tile_links(
    nodes: DataFrame, num_blocks: int, threshold: float, scratch: CompressedScratch
) -> DataFrame:
    """Return, per tile and matched `node`, its number of similar rows (`links`) and its union-find `root`."""
    blocked = nodes.select(
        "node", "dimensions", (F.col("node") % num_blocks).alias("block"), "embedding"
    )
    codes = scratch.table(blocked.mapInArrow(partial(map, quantise), _QUANTIZED_SCHEMA))
    tiles = replicate_rows(codes, "other", num_blocks).select(
        *codes.columns,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    candidates = _group_by_tile(tiles).applyInArrow(
        lambda tile: _filter_candidates(tile, threshold), tiles.schema
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "embedding", "copies"), "node"
    )
    return _group_by_tile(candidate_vectors).applyInArrow(
        lambda tile: _verify_candidates(tile, threshold),
        "node bigint, links bigint, root bigint",
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    # An explicit partition count stops Spark from coalescing tiles, which are small but compute-intensive.
    return df.repartition(get_shuffle_partitions(df), *_TILE_KEY).groupBy(*_TILE_KEY)


def quantise(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each `embedding` with an int8 `code`, where `code * scale` is within `error` of the unit vector."""
    unit_vectors, lengths = _l2_normalize(vectors["embedding"])
    offsets = lengths_to_offsets(lengths)
    scale = np.maximum.reduceat(np.abs(unit_vectors), offsets[:-1]) / 127
    step_sizes = np.repeat(scale, lengths)
    codes = np.rint(unit_vectors / step_sizes).astype(np.int8)
    error = np.sqrt(row_sums((unit_vectors - codes * step_sizes) ** 2, offsets))
    other_columns = {
        name: vectors[name] for name in vectors.column_names if name != "embedding"
    }
    return pa.record_batch(
        {
            **other_columns,
            "code": to_binary_array(codes, offsets),
            "scale": scale,
            "error": error,
        }
    )


def _l2_normalize(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    values, lengths = flatten_lists(embeddings)
    values = values.to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    # Divide by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return values / np.repeat(np.sqrt(row_sums(values**2, offsets)), lengths), lengths


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, candidate rows) whose cosine similarity may reach the threshold. Each pair appears once.

    For unit vectors u, v with quantisation errors e, f, the dot product changes by at most e + f + e * f.
    """
    block, scale, error = (
        tile[name].to_numpy() for name in ("block", "scale", "error")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    if not len(right):
        return
    codes = (
        text_bytes(tile["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    # BLAS has no integer matrix multiplication, so use a float type that represents these integers exactly.
    exact_dtype = np.float32 if codes.shape[1] * 127**2 < 1 << 24 else np.float64
    right_codes = codes[right].T.astype(exact_dtype)
    right_scale = scale[right]
    right_error = error[right]
    for start in range(0, len(left), _CHUNK_ROWS):
        rows = left[start : start + _CHUNK_ROWS]
        right_start = start if low == high else 0
        products = codes[rows].astype(exact_dtype) @ right_codes[:, right_start:]
        products *= right_scale[right_start:].astype(exact_dtype)
        if low == high:
            products[np.tril_indices(len(rows))] = -np.inf
        cutoffs = threshold - _TOLERANCE - error[rows]
        max_bounds = products.max(axis=1) * scale[rows] + right_error.max() * (
            1 + error[rows]
        )
        for i in np.flatnonzero(max_bounds >= cutoffs):
            upper_bounds = products[i] * scale[rows[i]] + right_error[right_start:] * (
                1 + error[rows[i]]
            )
            if len(candidates := right[right_start:][upper_bounds >= cutoffs[i]]):
                yield rows[i], candidates


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    is_candidate = np.zeros(len(tile), dtype=bool)
    for row, candidates in _iter_candidate_pairs(tile, threshold):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _l2_normalize(tile["embedding"])[0].reshape(len(tile), -1)
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), dtype=np.int64)
    parents = np.arange(len(tile))
    for row, neighbours in _iter_candidate_pairs(tile, threshold):
        neighbours = neighbours[
            unit_vectors[neighbours] @ unit_vectors[row] >= threshold
        ]
        degrees[row] += copies[neighbours].sum()
        degrees[neighbours] += copies[row]
        connected_rows = np.append(neighbours, row)
        roots = _find_roots(parents, connected_rows)
        parents[roots] = parents[connected_rows] = roots.min()
    matched = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": node_ids[matched],
            "links": degrees[matched],
            "root": node_ids[_find_roots(parents, matched)],
        }
    )


def _find_roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    while (parents[rows] != rows).any():
        rows = parents[rows]
    return rows
