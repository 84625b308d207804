"""Approximate maximum inner product search using greedy beam search over a neighbour graph.

Each (query block, graph shard) pair, or *tile*, is searched independently. A query keeps a beam of the
highest-scoring nodes visited and expands their edges until the beam stops improving. The per-shard results are
then merged. A brute-force search over the same tiles provides the ground truth for measuring recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.llm.arrays import (
    group_offsets,
    flatten_lists,
    parent_row_indices,
    positions_in_row,
)
from loomhouse.llm.frames import long_id
from loomhouse.llm.search.graph import NeighbourIndex
from loomhouse.llm.vectors import is_valid_vector, to_matrix
from loomhouse.operators.frames import replicate_rows, get_shuffle_partitions
from loomhouse.operators.joins import splittable_join
from loomhouse.storage.scratch import materialize

_TILE_KEY = ["dimensions", "shard", "block"]
_BLOCK_QUERIES = 4096
_QUERY_BATCH_SIZE = 64
_EXPANSION_BATCH_SIZE = 8
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "node": pa.int64(),
        "score": pa.float64(),
    }
)

# Takes a shard and batches of queries, and yields the shard row indices and scores for each batch.
_SearchFn = Callable[
    [pa.Table, list[np.ndarray]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def find_nearest(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, beam: int = 192
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`).

    The output columns are `query_id`, `rank`, `vec_id` and `score`. The score is the double-precision inner
    product, and ties go to the smaller id. A wider `beam` improves recall but is slower. Rows with the query's
    own id are excluded. Queries are filtered as in `build_index`; queries with the same id but different
    embeddings are ranked separately.
    """
    return _search_index(
        index, queries, k, partial(_search_graph, beam=max(beam, 2 * k))
    )


def find_exact_nearest(
    index: NeighbourIndex, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return the exact `k` nearest neighbours by brute force, in the same format as `find_nearest`."""
    return _search_index(index, queries, k, _scan)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _search_index(
    index: NeighbourIndex, queries: DataFrame, k: int, search_fn: _SearchFn
) -> DataFrame:
    valid_queries = queries.select(long_id("vec_id"), "embedding").where(
        F.isnotnull("vec_id") & is_valid_vector()
    )
    queries = materialize(valid_queries.distinct().toDF("query_id", "query"))
    num_shards = (index.graph.agg(F.max("shard")).first()[0] or 0) + 1
    num_partitions = get_shuffle_partitions(queries)
    num_queries = queries.count()
    num_blocks = max(
        math.ceil(num_queries / _BLOCK_QUERIES),
        min(num_partitions // num_shards, num_queries // _QUERY_BATCH_SIZE),
        1,
    )

    keyed_queries = queries.withColumns(
        {"variant": F.xxhash64("query"), "dimensions": F.size("query")}
    )
    keyed_queries = keyed_queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id", "variant"), F.lit(num_blocks))
    )
    sides = (
        replicate_rows(keyed_queries, "shard", num_shards),
        replicate_rows(index.graph, "block", num_blocks),
    )
    keyed_queries, graph = (
        side.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for side in sides
    )
    # Fetch k + 1 candidates, since one of them may be the query's own row.
    candidates = keyed_queries.cogroup(graph).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k + 1, search_fn),
        "query_id bigint, variant bigint, node bigint, score double",
    )

    # Identical vectors tie on score, so only a node's k + 1 smallest ids can appear in a result.
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = index.members.withColumn("place", member_rank).where(
        F.col("place") <= k + 1
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return (
        splittable_join(candidates, members, ["node"])
        .where(F.col("vec_id") != F.col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, search_fn: _SearchFn
) -> pa.Table:
    """Return the shard's top `k` nodes for each query, including ties."""
    if not len(queries) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    batches = [
        queries.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    results = []
    for batch, (rows, scores) in zip(
        batches,
        search_fn(shard, [to_matrix(batch["query"]) for batch in batches]),
        strict=True,
    ):
        kth = -min(k, scores.shape[1])
        query_idx, candidate_idx = np.nonzero(
            scores >= np.partition(scores, kth)[:, [kth]]
        )
        query_keys = batch.select(["query_id", "variant"]).take(query_idx)
        node_ids = shard["node"].take(rows[query_idx, candidate_idx])
        results.append(
            pa.table(
                [*query_keys.columns, node_ids, scores[query_idx, candidate_idx]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _scan(
    shard: pa.Table, parts: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = to_matrix(shard["embedding"])
    for queries in parts:
        scores = queries @ vectors.T
        yield np.broadcast_to(np.arange(len(vectors)), scores.shape), scores


def _search_graph(
    shard: pa.Table, parts: list[np.ndarray], beam: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = to_matrix(shard["embedding"])
    adjacency = _build_adjacency(shard)
    for queries in parts:
        yield _beam_search(vectors, adjacency, queries, min(beam, len(vectors)))


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Build a fixed-width adjacency list for each row of the shard.

    The first half holds its forward neighbours and the second half the reverse neighbours that rank it
    highest. Unused slots are padded with the row's own index.
    """
    edges, counts = flatten_lists(shard["edges"])
    sources = parent_row_indices(counts)
    ranks = positions_in_row(counts)
    degree = counts.max()
    targets = np.searchsorted(
        shard["node"].to_numpy(), edges.field("neighbour").to_numpy()
    )
    adjacency = np.repeat(np.arange(len(shard))[:, None], 2 * degree, axis=1)
    adjacency[sources, ranks] = targets
    order = np.lexsort((ranks, targets))
    reverse_ranks = positions_in_row(np.diff(group_offsets(targets[order])))
    order = order[reverse_ranks < degree]
    reverse_ranks = reverse_ranks[reverse_ranks < degree]
    adjacency[targets[order], degree + reverse_ranks] = sources[order]
    return adjacency


def _beam_search(
    vectors: np.ndarray, adjacency: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each query's final beam.

    Nodes are in random order, so the first `beam` rows serve as entry points.
    """
    query_idx = np.arange(len(queries))[:, None]
    rows = np.tile(np.arange(beam), (len(queries), 1))
    scores = queries @ vectors[:beam].T
    is_unexpanded = np.ones(rows.shape, dtype=bool)
    visited = np.zeros((len(queries), len(vectors)), dtype=bool)
    visited[:, :beam] = True
    while is_unexpanded.any():
        to_expand = np.lexsort((-scores, ~is_unexpanded))[:, :_EXPANSION_BATCH_SIZE]
        is_unexpanded[query_idx, to_expand] = False
        neighbours = np.sort(
            adjacency[rows[query_idx, to_expand]].reshape(len(queries), -1)
        )
        is_new = ~visited[query_idx, neighbours] & (np.diff(neighbours, prepend=-1) > 0)
        visited[query_idx, neighbours] = True
        neighbour_scores = np.full(neighbours.shape, -np.inf)
        for i in np.flatnonzero(is_new.any(axis=1)):
            neighbour_scores[i, is_new[i]] = (
                vectors[neighbours[i, is_new[i]]] @ queries[i]
            )

        rows = np.hstack([rows, neighbours])
        scores = np.hstack([scores, neighbour_scores])
        top_k = np.argpartition(-scores, beam - 1)[:, :beam]
        rows = rows[query_idx, top_k]
        scores = scores[query_idx, top_k]
        is_unexpanded = np.hstack([is_unexpanded, is_new])[query_idx, top_k]
    return rows, scores
