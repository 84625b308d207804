"""Trust and distrust propagation over the host graph, using only DataFrame functions.

Trust is personalised PageRank from trusted seeds along the links (Gyöngyi, Garcia-Molina and Pedersen, VLDB
2004). Distrust propagates the same way from blocked seeds along reversed links, reaching the hosts that link to
them (Krishnan and Raj, AIRWeb 2006).

A host's distrust is divided among its inbound links, so it is diluted as a link farm grows. Exposure uses the
same seeds, but each host takes the mean score of its link targets, regardless of their in-degree.
All three scores share one table, so each iteration costs one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.llm.frames import CompressedScratch
from loomhouse.llm.web.urls import (
    extract_host,
    extract_linked_hosts,
    extract_registered_domain,
)
from loomhouse.operators.joins import splittable_join

_SCORES = ("trust", "distrust", "exposure")
_LINK_WEIGHT = 1.0
_STEPS_PER_TABLE = 4


def build_host_edges(pages: DataFrame, site_weight: float = 0.25) -> DataFrame:
    """Build the host graph's edges (`source`, `target`, `weight`) from pages (`url`, `html`).

    All links from one host to another collapse into one edge of weight 1, so sitewide links add no weight. A subdomain
    and its registered domain usually share an owner, so they get an edge of `site_weight` in each direction.
    """
    hosts = pages.select(extract_host("url").alias("source"), "html")
    link_edges = hosts.select(
        "source",
        F.explode(extract_linked_hosts("html")).alias("target"),
        F.lit(_LINK_WEIGHT).alias("weight"),
    )
    site_edges = (
        hosts.select("source")
        .distinct()
        .select(
            "source",
            extract_registered_domain("source").alias("target"),
            F.lit(site_weight),
        )
    )
    edges = link_edges.union(site_edges).union(
        site_edges.select("target", "source", F.lit(site_weight))
    )
    is_valid = (
        (F.col("source") != "")
        & (F.col("target") != "")
        & (F.col("source") != F.col("target"))
    )
    return (
        edges.where(is_valid & (F.col("weight") > 0))
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


def propagate_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute `trust`, `distrust` and `exposure` for every host reachable from `seeds` (`host`, `trust`, `distrust`).

    In each iteration, a host retains 1 - `damping` of its seed score and distributes `damping` of its current score
    in proportion to its edge weights. Exposure is normalised by the receiver's edge weights instead. Scores that
    reach a dangling host are not redistributed.
    """
    scratch = CompressedScratch(edges.sparkSession)
    edges = scratch.table(edges)
    transitions = scratch.table(_compute_transition_weights(edges, damping))
    seeds = seeds.withColumn("exposure", F.col("distrust"))
    base_scores = scratch.table(
        seeds.select(
            "host", *(((1 - damping) * F.col(name)).alias(name) for name in _SCORES)
        )
    )

    scores, tables_to_free = base_scores, [edges]
    for step in range(1, steps + 1):
        contributions = splittable_join(transitions, scores, ["host"]).select(
            F.col("receiver").alias("host"),
            *((F.col(name) * F.col(f"{name}_share")).alias(name) for name in _SCORES),
        )
        scores = (
            contributions.union(base_scores)
            .groupBy("host")
            .agg(*(F.sum(name).alias(name) for name in _SCORES))
        )
        if step % _STEPS_PER_TABLE == 0 or step == steps:
            scores = scratch.table(scores)
            scratch.free(*tables_to_free)
            tables_to_free = [scores]
    scratch.free(transitions)
    return scores


def _compute_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the fractions of trust, distrust and exposure that each `host` propagates to each `receiver`."""
    with_totals = edges
    for endpoint in ("source", "target"):
        with_totals = splittable_join(
            with_totals,
            edges.groupBy(endpoint).agg(F.sum("weight").alias(f"{endpoint}_total")),
            [endpoint],
        )
    source_share, target_share = (
        damping * F.col("weight") / F.col(f"{endpoint}_total")
        for endpoint in ("source", "target")
    )
    # A site's trust is divided among its subdomains, so they must not each inherit its full exposure.
    exposure = F.when(F.col("weight") >= _LINK_WEIGHT, source_share).otherwise(
        F.least(source_share, target_share)
    )
    forward = with_totals.select("source", "target", source_share).toDF(
        "host", "receiver", "trust_share"
    )
    backward = with_totals.select("target", "source", target_share, exposure)
    backward = backward.toDF("host", "receiver", "distrust_share", "exposure_share")
    return forward.unionByName(backward, allowMissingColumns=True).fillna(0.0)
