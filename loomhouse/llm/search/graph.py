"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. Each iteration joins the forward
and reverse edges to the vectors to form each node's *neighbourhood*: its outgoing and incoming neighbours.
The members of a neighbourhood are compared pairwise, and each keeps its highest-scoring neighbours so far.

The graph is built in random *shards* of bounded size, so that one task can later search a whole shard in memory.
Neighbourhoods are batched into *cells* of about a thousand, so a vector is shuffled once per cell instead of
once per neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    group_offsets,
    flatten_lists,
    parent_row_indices,
    positions_in_row,
)
from loomhouse.llm.frames import CompressedScratch, long_id
from loomhouse.llm.vectors import deduplicate_vectors, to_matrix
from loomhouse.operators.frames import observe_metrics, get_shuffle_partitions
from loomhouse.operators.joins import splittable_join

_CELL_KEY = ["dimensions", "cell"]
_CELL_ROWS = 1024
_INITIAL_NEIGHBOURHOOD_ROWS = 256
_EDGES_TYPE = "array<struct<neighbour:bigint,score:double,fresh:boolean>>"


@dataclass(frozen=True)
class GraphConfig:
    """NN-descent settings. Each node keeps `degree` neighbours within a shard of at most `shard_rows` vectors.

    Iteration stops when the fraction of edges replaced in a pass is at most `settled`, or after `max_passes`.
    """

    degree: int = 24
    shard_rows: int = 16_384
    max_passes: int = 10
    settled: float = 0.1


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded nearest-neighbour graph index.

    `graph` has one row per distinct vector: `node`, `shard`, `dimensions`, `embedding` and `edges`.
    `members` maps each node to its `vec_id`s.
    """

    graph: DataFrame
    members: DataFrame

    def save(self, path: str) -> None:
        self.graph.write.parquet(f"{path}/graph")
        self.members.write.parquet(f"{path}/members")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        return cls(
            spark.read.parquet(f"{path}/graph"), spark.read.parquet(f"{path}/members")
        )


def build_index(
    vectors: DataFrame, config: GraphConfig = GraphConfig()
) -> NeighbourIndex:
    """Build an inner-product search index over (`vec_id`, `embedding`) rows.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have a null or non-finite
    component. Identical vectors share a node, and duplicate rows count once. Vectors of different dimensions
    are never neighbours. Other columns are ignored, and empty input produces an empty index.
    """
    scratch = CompressedScratch(vectors.sparkSession)
    vectors = vectors.select(long_id("vec_id"), "embedding").where(
        F.isnotnull("vec_id")
    )
    nodes, num_nodes = deduplicate_vectors(vectors)
    members = (
        splittable_join(vectors, nodes, ["embedding"])
        .select("node", "vec_id")
        .distinct()
    )

    # The number of cells is a multiple of the number of shards, so no cell spans two shards.
    num_shards = max(math.ceil(num_nodes / config.shard_rows), 1)
    num_cells = num_shards * max(math.ceil(num_nodes / num_shards / _CELL_ROWS), 1)
    graph = nodes.select(
        "node",
        "dimensions",
        (F.col("node") % num_cells).alias("cell"),
        "embedding",
        F.lit([]).cast(_EDGES_TYPE).alias("edges"),
    )
    neighbourhoods = _init_random_neighbourhoods(
        graph,
        num_shards,
        max(num_nodes // num_shards // _INITIAL_NEIGHBOURHOOD_ROWS, 1),
    )
    stale_tables = []
    for _ in range(config.max_passes + 1):
        refined, metrics = observe_metrics(
            _refine_graph(graph, neighbourhoods, num_cells, config.degree),
            edges=F.sum(F.size("edges")),
            fresh=F.sum(F.size(F.array_remove("edges.fresh", False))),
        )
        graph = scratch.table(refined)
        scratch.free(*stale_tables)
        if (
            not num_nodes
            or metrics.get["fresh"] <= config.settled * metrics.get["edges"]
        ):
            break
        neighbourhoods = _build_neighbourhoods(graph)
        stale_tables = [graph]
    graph = graph.withColumn("shard", F.col("node") % num_shards).drop("cell")
    return NeighbourIndex(graph, scratch.table(members))


def _init_random_neighbourhoods(
    graph: DataFrame, num_shards: int, groups_per_shard: int
) -> DataFrame:
    """Initialise NN-descent by assigning each node to two random neighbourhoods within its shard."""
    group_ids = F.array(
        [
            F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(groups_per_shard)) * 2 + salt
            for salt in (0, 1)
        ]
    )
    pivots = F.transform(
        group_ids, lambda group_id: group_id * num_shards + F.col("node") % num_shards
    )
    return graph.select(
        F.explode(pivots).alias("pivot"), "node", F.lit(True).alias("fresh")
    )


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Emit each edge in both directions, as rows that assign `node` to the neighbourhood of `pivot`."""
    edges = graph.select("node", F.inline("edges"))
    symmetric_edges = edges.select("node", "neighbour", "fresh").union(
        edges.select("neighbour", "node", "fresh")
    )
    return symmetric_edges.toDF("pivot", "node", "fresh")


def _refine_graph(
    graph: DataFrame, neighbourhoods: DataFrame, num_cells: int, degree: int
) -> DataFrame:
    memberships = neighbourhoods.groupBy(
        "node", (F.col("pivot") % num_cells).alias("cell")
    ).agg(F.collect_list(F.struct("pivot", "fresh")).alias("seats"))
    threshold = F.coalesce(F.get("edges", degree - 1)["score"], F.lit(-math.inf)).alias(
        "to_beat"
    )
    members = memberships.join(
        graph.select("node", "dimensions", "embedding", threshold), "node"
    )
    candidates = (
        members.repartition(get_shuffle_partitions(graph), *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInArrow(
            lambda cell: _propose_edges(cell, degree),
            f"node bigint, dimensions int, edges {_EDGES_TYPE}",
        )
        .withColumn("cell", F.col("node") % num_cells)
    )
    return (
        graph.groupBy(*_CELL_KEY)
        .cogroup(candidates.groupBy(*_CELL_KEY))
        .applyInArrow(
            lambda cell_nodes, cell_candidates: _merge_candidate_edges(
                cell_nodes, cell_candidates, degree
            ),
            f"node bigint, dimensions int, cell bigint, embedding {dict(graph.dtypes)['embedding']}, edges {_EDGES_TYPE}",
        )
    )


def _propose_edges(nodes: pa.Table, degree: int) -> pa.Table:
    """Score pairs within a cell's neighbourhoods and return each node's top candidates that beat its worst edge."""
    nodes = nodes.sort_by("node")
    vectors = to_matrix(nodes["embedding"])
    node_ids = nodes["node"].to_numpy()
    thresholds = nodes["to_beat"].to_numpy()
    candidates = []
    for members, is_new in _iter_neighbourhoods(nodes["seats"]):
        scores = vectors[members] @ vectors[members].T
        np.fill_diagonal(scores, -np.inf)
        # Pairs with no new member were already compared in a previous iteration.
        is_candidate = (scores > thresholds[members, None]) & (is_new[:, None] | is_new)
        if len(members) > 3 * degree:
            is_candidate &= scores >= np.partition(scores, -degree)[:, [-degree]]
        rows, columns = np.nonzero(is_candidate)
        candidates.append((members[rows], members[columns], scores[rows, columns]))
    sources, targets, edge_scores = map(np.concatenate, zip(*candidates, strict=True))
    top_k = _top_k_indices(sources, targets, edge_scores, degree)
    edges = _build_edge_lists(
        sources[top_k],
        len(nodes),
        node_ids[targets[top_k]],
        edge_scores[top_k],
        np.ones(len(top_k), bool),
    )
    return (
        nodes.select(["node", "dimensions"])
        .append_column("edges", edges)
        .take(np.unique(sources[top_k]))
    )


def _iter_neighbourhoods(
    memberships: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each neighbourhood's row indices and a mask of its new members. Oversized neighbourhoods are split."""
    memberships, counts = flatten_lists(memberships)
    pivots = memberships.field("pivot").to_numpy()
    is_new = memberships.field("fresh").to_numpy(zero_copy_only=False)
    rows = parent_row_indices(counts)
    order = np.lexsort((is_new, rows, pivots))
    order = order[group_offsets(pivots[order], rows[order])[:-1]]
    chunk_ids = positions_in_row(np.diff(group_offsets(pivots[order]))) // (
        2 * _INITIAL_NEIGHBOURHOOD_ROWS
    )
    for start, end in pairwise(group_offsets(pivots[order], chunk_ids)):
        yield rows[order[start:end]], is_new[order[start:end]]


def _merge_candidate_edges(
    nodes: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Merge a cell's existing and candidate edges, keeping the top `degree` per node and flagging new ones."""
    nodes = nodes.sort_by("node")
    (old_edges, old_counts), (new_edges, new_counts) = flatten_lists(
        nodes["edges"]
    ), flatten_lists(candidates["edges"])
    candidate_rows = np.searchsorted(
        nodes["node"].to_numpy(), candidates["node"].to_numpy()
    )
    sources = np.concatenate(
        [parent_row_indices(old_counts), np.repeat(candidate_rows, new_counts)]
    )
    neighbours, scores = (
        np.concatenate([old_edges.field(name), new_edges.field(name)])
        for name in ("neighbour", "score")
    )
    top_k = _top_k_indices(sources, neighbours, scores, degree)
    edges = _build_edge_lists(
        sources[top_k],
        len(nodes),
        neighbours[top_k],
        scores[top_k],
        top_k >= len(old_edges),
    )
    return nodes.drop_columns("edges").append_column("edges", edges)


def _top_k_indices(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the first index of each source's top `k` distinct targets, ordered by source and descending score."""
    _, first_indices = np.unique(
        sources * (targets.max(initial=0) + 1) + targets, return_index=True
    )
    ranked = first_indices[np.lexsort((-scores[first_indices], sources[first_indices]))]
    return ranked[positions_in_row(np.diff(group_offsets(sources[ranked]))) < k]


def _build_edge_lists(
    sources: np.ndarray, num_rows: int, *fields: np.ndarray
) -> pa.ListArray:
    edges = pa.StructArray.from_arrays(fields, ["neighbour", "score", "fresh"])
    return to_list_array(
        edges, lengths_to_offsets(np.bincount(sources, minlength=num_rows))
    )
