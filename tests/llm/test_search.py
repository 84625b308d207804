from __future__ import annotations

import math

import numpy as np
import pytest

from loomhouse.llm.search.graph import GraphConfig, NeighbourIndex, build_index
from loomhouse.llm.search.nearest import (
    find_exact_nearest,
    find_nearest,
    compute_recall,
)
from tests.llm.support import create_embeddings_df
from tests.support import to_multiset

RNG = np.random.default_rng(1)
VECTORS = RNG.normal(size=(6000, 24)) * RNG.uniform(0.7, 1.3, (6000, 1))
QUERY_IDS = range(0, len(VECTORS), 50)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> NeighbourIndex:
    index_dir = str(tmp_path_factory.mktemp("index"))
    build_index(
        create_embeddings_df(spark, enumerate(VECTORS.tolist())),
        GraphConfig(degree=16, shard_rows=3000),
    ).save(index_dir)
    return NeighbourIndex.load(spark, index_dir)


@pytest.fixture(scope="module")
def queries(spark):
    return create_embeddings_df(
        spark, [(query_id, VECTORS[query_id].tolist()) for query_id in QUERY_IDS]
    )


def test_nn_descent_has_high_recall_within_shard(index):
    rows = index.graph.where("shard = 0").collect()
    vectors = np.array([row.embedding for row in rows])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = [
        {rows[i].node for i in top_k} for top_k in np.argsort(-scores)[:, :16]
    ]
    hits = [
        len(top_k & {edge.neighbour for edge in row.edges})
        for row, top_k in zip(rows, ground_truth, strict=True)
    ]
    assert index.members.count() == 2 * len(rows) == len(VECTORS)
    assert np.mean(hits) > 0.85 * 16


def test_exact_search_matches_brute_force(index, queries):
    expected = set()
    for query_id in QUERY_IDS:
        top_k = [
            int(vec_id)
            for vec_id in np.argsort(-VECTORS @ VECTORS[query_id])
            if vec_id != query_id
        ][:20]
        expected |= {
            (query_id, rank, vec_id) for rank, vec_id in enumerate(top_k, start=1)
        }
    assert set(to_multiset(find_exact_nearest(index, queries), ["score"])) == expected


def test_greedy_search_has_high_recall_and_exact_scores(index, queries):
    neighbours_df = find_nearest(index, queries, beam=48)
    assert compute_recall(neighbours_df, find_exact_nearest(index, queries)) >= 0.95
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    assert [row["rank"] for row in rows] == list(range(1, 21)) * len(QUERY_IDS)
    dot_products = [VECTORS[row.query_id] @ VECTORS[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(dot_products, abs=1e-12)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(
            [None, [], [0.0, 0.0], [9.0, None], [9.0, math.nan], [math.inf, 0.0]]
        ),
        *[
            (10, [1.0, 0.0]),
            (10, [1.0, 0.0]),
            (11, [2.0, 5.0]),
            (12, [3.0, 0.0, 0.0]),
            (None, [9.0, 9.0]),
        ],
        *((vec_id, [2.0, 1.0]) for vec_id in range(20, 400)),
    ]
    vectors_df = create_embeddings_df(spark, rows)
    neighbours_df = find_nearest(
        build_index(vectors_df),
        vectors_df.where("vec_id <= 20 AND vec_id != 11 OR vec_id IS NULL"),
        k=3,
    )
    assert sorted(neighbours_df.collect()) == [
        *[(10, 1, 11, 2.0), (10, 2, 20, 2.0), (10, 3, 21, 2.0)],
        *[(20, 1, 11, 9.0), (20, 2, 21, 5.0), (20, 3, 22, 5.0)],
    ]


def test_empty_index_returns_no_neighbours(spark, queries):
    assert (
        find_nearest(build_index(create_embeddings_df(spark, [])), queries).count() == 0
    )
