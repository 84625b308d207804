from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from loomhouse.llm.dedup.bridges import find_bridging_edges
from loomhouse.llm.dedup.minhash import drop_near_duplicates, cluster_near_duplicates
from loomhouse.llm.dedup.signatures import (
    NUM_BINS,
    choose_lsh_params,
    compute_shingle_sets,
    compute_signatures,
)
from loomhouse.operators.frames import create_small_df
from loomhouse.storage.scratch import ScratchSpace
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    get_min_id,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    shingle_sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_near_duplicates(rows, width: int, threshold_pct: int) -> Counter:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    cluster_ids = [
        get_min_id(rows[i][0] for i in cluster)
        for cluster in find_connected_components(
            len(rows), find_similar_pairs(shingle_sets, threshold_pct)
        )
    ]
    return Counter(
        (row[0], len(shingles), cluster_id, row[0] == cluster_id)
        for row, shingles, cluster_id in zip(
            rows, shingle_sets, cluster_ids, strict=True
        )
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    rng = Random(1)
    long_text = generate_text(rng, 50_000)
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    return [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[(5, "Two words"), (6, "two\tWORDS"), (7, "Élan"), (8, "élan")],
        *[
            (10, duplicate_text),
            (10, duplicate_text),
            (None, duplicate_text),
            (10, generate_text(rng, 40)),
            (None, null_id_text),
            (None, null_id_text),
        ],
        *[(12, long_text), (11, apply_random_edits(rng, long_text, 200))],
    ]


@pytest.mark.parametrize("length", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(length):
    spans = [
        (pair, range(shift, shift + length))
        for pair in range(200)
        for shift in (0, length // 4)
    ]
    texts = [" ".join(f"{pair}-{i}" for i in span) for pair, span in spans]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1))
    assert signatures.all()
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_lsh_params_fit_signature_and_bound_false_negative_rate(similarity):
    num_bands, bins_per_band = choose_lsh_params(similarity, 1e-4)
    assert num_bands * bins_per_band <= NUM_BINS
    assert (1 - similarity**bins_per_band) ** num_bands <= 1e-4


def test_clustering_matches_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    rng = Random(2)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(100)
    ]
    texts = [
        *variants,
        original,
        *chain,
        *shared_prefix_texts,
        *[generate_text(rng, 30)] * 150,
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts)), start=100),
        *make_edge_case_rows(),
    ]
    assert to_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows, 5, 80)


@pytest.mark.parametrize("tile_shingles", [10**6, 700])
def test_bridging_edges_yield_same_components_as_all_edges_in_bucket(
    spark, tile_shingles
):
    rng = Random(3)
    shingle_sets = [
        {*rng.sample(range(44), 39), *rng.sample(range(100, 999), rng.randrange(7))}
        for _ in range(150)
    ]
    rows = [
        (1, node, min(node, 100), len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    df = create_small_df(
        spark,
        "bucket long, node long, component long, size long, shingles array<long>",
        rows,
    )
    with ScratchSpace(spark) as scratch:
        bridging_edges = to_multiset(
            find_bridging_edges(
                df.drop("shingles"),
                df.select("node", "shingles"),
                80,
                scratch,
                tile_shingles,
            )
        )
    all_edges = find_similar_pairs(shingle_sets, 80)
    known_edges = [(100, node) for node in range(100, 150)]
    assert {tuple(sorted(edge)) for edge in bridging_edges} < set(all_edges)
    assert (
        find_connected_components(150, [*bridging_edges, *known_edges])
        == find_connected_components(150, all_edges + known_edges)
        != find_connected_components(150, known_edges)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 10, 10, None, 11]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
