"""Near-duplicate document clustering with MinHash LSH over word shingles.

1. Each document is sketched once. Documents with identical shingle sets collapse into one node.
2. Nodes whose signatures match in a band share a bucket. Each member is paired only with the bucket's centre,
   so a bucket of n nodes yields n - 1 candidate pairs. Every pair is verified against the full shingle sets.
3. Two members may be similar even if neither is similar to the centre. Buckets that still span multiple
   components are therefore searched exactly for edges between those components.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.arrays import to_list_array
from loomhouse.llm.dedup.bridges import find_bridging_edges
from loomhouse.llm.dedup.signatures import (
    compute_band_keys,
    choose_lsh_params,
    compute_shingle_sets,
    compute_signatures,
)
from loomhouse.llm.frames import (
    CompressedScratch,
    select_documents,
    min_per_component,
    long_id,
    map_slices,
    text_variant,
    with_component,
)
from loomhouse.operators.components import connected_components
from loomhouse.operators.joins import null_safe_join, splittable_join
from loomhouse.operators.numbering import with_new_ids
from loomhouse.storage.scratch import scratch_scope

_SKETCH_SCHEMA = "doc_id bigint, variant bigint, n_shingles bigint, digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings: words per shingle (`shingle_words`) and minimum Jaccard similarity (`percent`).

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no bucket. This false
    negative rate drops quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles hold at least one word, and the similarity is 1 to 100 percent"
            )


def cluster_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    `component_id` is the minimum id in the row's connected component, and `kept` marks rows with that id.

    Null and blank texts have no shingles and match nothing. Duplicate rows belong to the same cluster.
    Null ids sort last, so `component_id` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input produces an empty result.
    """
    component_id = F.col("keeper.doc_id")
    return _with_representatives(docs, likeness).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, preserving all columns of `docs`."""
    representatives = (
        _with_representatives(docs, likeness)
        .select("keeper.doc_id", "keeper.variant")
        .distinct()
    )
    return select_documents(docs, representatives)


def _with_representatives(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return each document with its cluster representative in the `keeper` column."""
    spark = docs.sparkSession
    texts = docs.select(long_id(), text_variant(), "text")
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "variant")
    result_scratch = CompressedScratch(spark)
    with scratch_scope(spark):
        scratch = CompressedScratch(spark)
        sketches = scratch.table(
            map_slices(texts, partial(_sketch_batch, likeness=likeness), _SKETCH_SCHEMA)
        )
        unique_sketches = sketches.where(F.col("n_shingles") > 0).groupBy(
            "digest", F.col("n_shingles").alias("size")
        )
        unique_sketches = unique_sketches.agg(
            F.min(doc_key).alias("document"), F.first("buckets").alias("buckets")
        )
        nodes, _ = with_new_ids(unique_sketches, "node", 0, scratch)
        members = scratch.table(_find_shared_buckets(nodes))
        shingle_sets = scratch.table(
            _build_shingle_sets(
                texts, nodes.join(members, "node", "semi"), likeness.shingle_words
            )
        )
        labels = _find_components(members, shingle_sets, likeness.percent, scratch)

        representatives = min_per_component(nodes, labels, "document").join(
            nodes.select("node", "digest"), "node"
        )
        labelled = splittable_join(sketches, representatives, ["digest"], "left")
        return result_scratch.table(
            labelled.select(
                "doc_id", "n_shingles", F.coalesce("least", doc_key).alias("keeper")
            )
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that has multiple nodes, with the minimum `node` as its `centre`."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    return splittable_join(
        members,
        node_ranges.where(F.col("centre") < F.col("last")).drop("last"),
        ["bucket"],
    )


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute full `shingles` for the given nodes only, since the sets take more space than the texts."""
    node_texts = null_safe_join(
        texts, nodes.select("node", "document.*"), ["doc_id", "variant"], "inner"
    )
    unique_texts = node_texts.select("node", "text").dropDuplicates(["node"])
    return map_slices(
        unique_texts,
        partial(_shingle_batch, width=width),
        "node bigint, shingles array<bigint>",
    )


def _find_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    scratch: CompressedScratch,
) -> DataFrame:
    leaves = members.where(F.col("node") != F.col("centre"))
    candidate_pairs = leaves.select("node", "centre").distinct().toDF("a", "b")
    labels = connected_components(
        _verify_pairs(candidate_pairs, shingle_sets, threshold_pct)
    )
    bridging_edges = scratch.table(
        find_bridging_edges(
            with_component(leaves, labels), shingle_sets, threshold_pct, scratch
        )
    )
    return (
        labels
        if bridging_edges.isEmpty()
        else connected_components(bridging_edges.union(labels))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    for side in ("a", "b"):
        pairs = splittable_join(pairs, shingle_sets.toDF(side, f"{side}_set"), [side])
    intersection_size = F.size(F.array_intersect("a_set", "b_set")).cast("bigint")
    total_size = F.size("a_set").cast("bigint") + F.size("b_set")
    return pairs.where(
        (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
    ).select("a", "b")


def _sketch_batch(docs: pa.RecordBatch, likeness: MinHashConfig) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(docs["text"], likeness.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingles, offsets),
        *choose_lsh_params(likeness.percent / 100, likeness.miss_rate),
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "variant": docs["variant"],
            "n_shingles": np.diff(offsets),
            "digest": [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ],
            "buckets": to_list_array(
                band_keys.ravel(), np.arange(len(band_keys) + 1) * band_keys.shape[1]
            ),
        }
    )


def _shingle_batch(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(docs["text"], width)
    return pa.record_batch(
        {
            "node": docs["node"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }
    )
