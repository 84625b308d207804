"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes and merges every node into its lowest-hash neighbour, itself included. The
graph shrinks by a constant factor per iteration regardless of topology, so a chain takes O(log n) iterations,
and fully contracted components drop out. Neighbours are only aggregated, never collected into adjacency lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.frames import observe_metrics
from loomhouse.operators.joins import splittable_join
from loomhouse.storage.scratch import ScratchSpace, materialize

# Approximate limit on the number of edges a task holds in memory at once.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a `component` label for each `node` that has a neighbour, given edges (`a`, `b`).

    The label is an arbitrary node of the component. The graph is contracted until at most
    `max_edges_per_task` edges remain, which are then resolved in a single task.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        leader_mappings, tables_to_free = [], []
        for seed in count():
            edges, observation = observe_metrics(
                edges.select("a", "b").where(F.col("a") != F.col("b")),
                edges=F.count("*"),
            )
            edges = scratch.table(edges)
            scratch.free(*tables_to_free)
            if observation.get["edges"] <= max_edges_per_task:
                break
            star_edges = scratch.table(
                _flatten_local_components(edges, seed, max_edges_per_task)
            )
            scratch.free(edges)
            leaders = scratch.table(_select_leaders(star_edges, seed))
            leader_mappings.append(leaders)
            edges, tables_to_free = _contract_edges(star_edges, leaders), [star_edges]
        final_mapping = _flatten_local_components(
            edges.coalesce(1), seed, max_edges_per_task
        ).toDF("node", "leader")
        return materialize(
            reduce(
                _compose_leader_mappings, reversed(leader_mappings), final_mapping
            ).toDF("node", "component")
        )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def _hash_node(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(_hash_node(endpoint, seed).alias("rank"), F.col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("leader"))


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node in `earlier` to its final leader by looking up its current leader in `later`."""
    joined = splittable_join(earlier, later.toDF("leader", "final"), ["leader"], "left")
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))


def _flatten_local_components(
    edges: DataFrame, seed: int, max_edges_per_task: int
) -> DataFrame:
    """Replace each bounded chunk of a partition's edges with one edge from each node to its local root.

    This acts as a map-side combiner and avoids many extra iterations over a few long chains.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges_per_task:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def flatten_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            endpoints = pd.concat([chunk.a, chunk.b], ignore_index=True)
            rank_order = np.argsort(np.concatenate([chunk.a_rank, chunk.b_rank]))
            nodes = pd.Index(endpoints.take(rank_order).unique())
            a, b = nodes.get_indexer(endpoints).reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pd.DataFrame({"a": nodes, "b": nodes[parent]})

    ranked_edges = edges.withColumns(
        {"a_rank": _hash_node("a", seed), "b_rank": _hash_node("b", seed)}
    )
    return ranked_edges.mapInPandas(flatten_partition, edges.schema)
