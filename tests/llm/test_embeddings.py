from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from loomhouse.llm.dedup.embeddings import quantise, cluster_similar_vectors
from tests.llm.support import find_connected_components, create_embeddings_df
from tests.support import to_multiset


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(1).standard_cauchy((300, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = quantise(pa.record_batch({"embedding": vectors.tolist()}))
    codes = np.array(
        [np.frombuffer(code, np.int8) for code in quantised["code"].to_pylist()]
    )
    decoded = codes * quantised["scale"].to_numpy()[:, None]
    error = quantised["error"].to_numpy()
    assert (
        np.abs(decoded @ decoded.T - unit_vectors @ unit_vectors.T)
        <= np.add.outer(error, error) + np.outer(error, error)
    ).all()
    assert error.max() < 0.02


def test_clusters_match_brute_force_near_cosine_threshold(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))[np.minimum(rng.integers(60, size=900), 39)]
    vectors = (centres + rng.normal(scale=0.26, size=centres.shape)) * rng.uniform(
        0.1, 9, (900, 1)
    )
    vectors[::9] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    assert (np.abs(similarities - 0.95) < 0.002).sum() > 500

    adjacency = similarities >= 0.95
    clusters = find_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = Counter(
        (i, int(adjacency[i].sum()), min(cluster), i == min(cluster))
        for i, cluster in enumerate(clusters)
    )
    assert (
        to_multiset(
            cluster_similar_vectors(
                create_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=130
            )
        )
        == expected
    )


def test_clustering_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (21, [1e300, -0.0]),
            (None, [1e-300, 0.0]),
        ],
        *[(22, [-1.0, 0.0]), (23, [1.0, 0.0, 0.0]), (None, [0.0, 1.0])],
    ]
    assert to_multiset(
        cluster_similar_vectors(create_embeddings_df(spark, rows))
    ) == Counter(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 22, 23, None]
            ),
            *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)),
        ]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_vectors(create_embeddings_df(spark, [])).count() == 0
