"""Exact search for the edges that star-graph candidate pairs miss, without materialising pairs as rows.

A bucket is unresolved if its members span multiple components. Buckets with the same largest component are
pooled, since they contain mostly the same nodes. Each pool's outsiders (nodes outside that component) are then
compared with all its members, in tiles of bounded size. A tile emits only the edges that merge two components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    lengths_to_offsets,
    value_indices_for_rows,
    flatten_lists,
    parent_row_indices,
)
from loomhouse.operators.frames import replicate_rows
from loomhouse.operators.joins import splittable_join
from loomhouse.storage.scratch import ScratchSpace

TILE_SHINGLES = 500_000
_TILE_KEY = ["pool", "row", "column"]


def find_bridging_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    scratch: ScratchSpace,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect all components that have a similar pair in a bucket.

    `members` has columns `bucket`, `node`, `component` and `size`; `shingle_sets` has `node` and `shingles`.
    """
    pools = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("pool"),
            F.count("*").alias("components"),
        )
        .where(F.col("components") > 1)
    )
    is_outsider = (F.col("component") != F.col("pool")).alias("is_outsider")
    pool_members = splittable_join(members, pools, ["bucket"]).select(
        "pool", "node", "size", is_outsider
    )
    pool_members = scratch.table(pool_members.distinct())
    grid_shapes = pool_members.groupBy("pool").agg(
        F.ceil(
            F.sum(F.when(F.col("is_outsider"), F.col("size"))) / tile_shingles
        ).alias("rows"),
        F.ceil(F.sum("size") / tile_shingles).alias("columns"),
    )
    tile_inputs = splittable_join(pool_members, grid_shapes, ["pool"]).join(
        shingle_sets, "node"
    )

    def group_by_tile(
        nodes: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        nodes = nodes.withColumn(hash_axis, F.pmod(F.xxhash64("node"), f"{hash_axis}s"))
        nodes = replicate_rows(nodes, replica_axis, F.col(f"{replica_axis}s")).select(
            *_TILE_KEY, "node", "is_outsider", "shingles"
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return nodes.toDF(*nodes.columns).groupBy(*_TILE_KEY)

    tiles = group_by_tile(tile_inputs.where("is_outsider"), "row", "column").cogroup(
        group_by_tile(tile_inputs, "column", "row")
    )
    return tiles.applyInArrow(
        lambda outsiders, candidates: _find_tile_edges(
            outsiders, candidates, threshold_pct
        ),
        "a bigint, b bigint",
    )


def _find_tile_edges(
    outsiders: pa.Table, candidates: pa.Table, threshold_pct: int
) -> pa.Table:
    tile = pa.concat_tables([outsiders, candidates], promote_options="default")
    shingles, sizes = flatten_lists(tile["shingles"])
    sizes = sizes.astype(np.int64)
    node_ids = tile["node"].to_numpy()
    row_indices, delta_ids = _delta_encode_sets(
        parent_row_indices(sizes), shingles.to_numpy(), len(tile)
    )
    delta_counts = np.bincount(row_indices, minlength=len(tile))
    delta_offsets = lengths_to_offsets(delta_counts)
    posting_offsets = lengths_to_offsets(np.bincount(delta_ids))
    postings = row_indices[np.argsort(delta_ids)]

    labels = np.where(tile["is_outsider"].to_numpy(), node_ids, -1)
    edges = []
    for row in range(len(outsiders)):
        row_deltas = delta_ids[delta_offsets[row] : delta_offsets[row + 1]]
        overlaps = np.bincount(
            postings[value_indices_for_rows(row_deltas, posting_offsets)],
            minlength=len(tile),
        )
        symmetric_diff_sizes = len(row_deltas) + delta_counts - 2 * overlaps
        matches = np.flatnonzero(
            (100 + threshold_pct) * symmetric_diff_sizes
            <= (100 - threshold_pct) * (sizes[row] + sizes)
        )
        matches = matches[labels[matches] != labels[row]]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [
                (node_ids[row], neighbour)
                for neighbour in node_ids[matches[first_indices]]
            ]
            labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _delta_encode_sets(
    row_indices: np.ndarray, shingles: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as the rare shingles it contains and the common ones it lacks, using zero-based ids.

    This preserves the symmetric difference of any two sets, but leaves near-duplicates very few ids to compare.
    """
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_common = 2 * frequencies > num_rows
    is_common_entry = is_common[shingle_ids]
    is_missing = np.ones((num_rows, is_common.sum()), dtype=bool)
    is_missing[
        row_indices[is_common_entry],
        (np.cumsum(is_common) - 1)[shingle_ids[is_common_entry]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    row_indices = np.append(row_indices[~is_common_entry], missing_rows)
    shingle_ids = np.append(
        shingle_ids[~is_common_entry], np.flatnonzero(is_common)[missing_cols]
    )
    order = np.argsort(row_indices, kind="stable")
    return row_indices[order], shingle_ids[order]
