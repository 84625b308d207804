"""Temperature-based source mixing, using only built-in DataFrame functions.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural distribution and 0
weights all sources equally. Bisection finds the exponent that reaches a target entropy, subject to a limit on
epochs per source. Each source then fills its share of the token budget epoch by epoch. Every epoch reads the
source's document blocks in a new permutation, and the last epoch is truncated at the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loomhouse.llm.frames import (
    CompressedScratch,
    select_documents,
    long_id,
    text_variant,
)
from loomhouse.operators.joins import null_safe_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixPolicy:
    """Source mixing settings.

    `target_entropy` is in bits. If unset, `flattening` interpolates the target between the natural entropy (0)
    and that of uniform weights (1). No source is read more than `max_epochs` times, even if that misses the
    target. `budget_tokens` is the total size of the mix and defaults to the corpus token count.
    """

    flattening: float = 0.75
    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_documents: int = 64
    seed: int = 0


def build_mix_schedule(
    docs: DataFrame, policy: MixPolicy = MixPolicy(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per occurrence of a document (`doc_id`, `text`, `source`) in the mix.

    Each row has the document's `n_tokens`, the zero-based `epoch`, the `token_offset` within its source's
    stream, the source's `weight` and `budget`, and the `exponent`. Sorting by `position`, which ranges from
    0 to 1, interleaves the sources by weight. Each budget is met to within half a document.

    `tokens` is the document's token count, by default its word count plus an end token; null or values below 1
    count as 1. A null source is treated as a separate source. Rows are deduplicated on id, text and source;
    `variant` distinguishes different texts with the same id. Other columns are ignored, and empty input
    produces an empty result.
    """
    scratch = CompressedScratch(docs.sparkSession)
    token_count = (
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")) + 1 if tokens is None else tokens
    )
    doc_sizes = docs.select(
        long_id(),
        text_variant(),
        "source",
        F.greatest(token_count.cast("bigint"), F.lit(1)).alias("size"),
    )
    unique_docs = scratch.table(
        doc_sizes.groupBy("doc_id", "variant", "source").agg(
            F.max("size").alias("n_tokens")
        )
    )
    source_stats = scratch.table(
        unique_docs.groupBy("source").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("docs")
        )
    )

    # Equal-sized sources have equal weights, so collect only a size histogram: under sqrt(2n) rows for n tokens.
    size_stats = (
        source_stats.groupBy("supply").agg(F.count("*"), F.max("docs")).collect()
    )
    size_counts = {size: count for size, count, _ in size_stats}
    num_blocks = math.ceil(
        max((num_docs for *_, num_docs in size_stats), default=1)
        / policy.block_documents
    )
    exponent = compute_entropy(size_counts, policy)
    weight = F.pow("supply", exponent) / _normaliser(size_counts, exponent)
    budgets = source_stats.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * _get_token_budget(size_counts, policy)).cast(
                "bigint"
            ),
        }
    )

    doc_hash = F.xxhash64(F.lit(policy.seed), "doc_id", "variant")
    unique_docs = unique_docs.withColumn("block", F.pmod(doc_hash, F.lit(num_blocks)))
    doc_epochs = null_safe_join(
        unique_docs,
        _schedule_blocks(unique_docs, budgets, num_blocks, policy.seed),
        ["source", "block"],
        "inner",
    )
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64(doc_hash, "epoch"), "doc_id", "variant"
    )
    schedule = doc_epochs.withColumn(
        "token_offset",
        F.col("block_offset") + _exclusive_running_sum("n_tokens", block_window),
    )
    midpoint = F.col("token_offset") + F.col("n_tokens") / 2
    return schedule.where(midpoint < F.col("budget")).select(
        *("doc_id", "variant", "source", "n_tokens", "epoch", "block", "token_offset"),
        (midpoint / F.col("budget")).alias("position"),
        *("weight", "budget", F.lit(exponent).alias("exponent")),
    )


def mix_documents(
    docs: DataFrame, policy: MixPolicy = MixPolicy(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of `docs`, with all columns, once per occurrence in `build_mix_schedule`."""
    return select_documents(
        docs, build_mix_schedule(docs, policy, tokens), also_by=["source"]
    )


def compute_entropy(size_counts: Mapping[int, int], policy: MixPolicy) -> float:
    """Return the largest exponent that reaches the target entropy, increased as needed to respect `max_epochs`.

    `size_counts` maps a token count to the number of sources of that size.
    """
    budget = _get_token_budget(size_counts, policy)
    if size_counts and budget > policy.max_epochs * _normaliser(size_counts, 1):
        raise ValueError(
            f"{budget} tokens are more than {policy.max_epochs} epochs of the whole corpus"
        )
    if len(size_counts) < 2:
        return 1.0
    natural_entropy = entropy(size_counts, 1)
    uniform_entropy = entropy(size_counts, 0)
    min_size = min(size_counts)
    target = (
        natural_entropy + policy.flattening * (uniform_entropy - natural_entropy)
        if policy.target_entropy is None
        else policy.target_entropy
    )

    def meets_constraints(exponent: float) -> bool:
        epochs = (
            budget * min_size ** (exponent - 1) / _normaliser(size_counts, exponent)
        )
        return entropy(size_counts, exponent) <= target and epochs <= policy.max_epochs

    return _bisect_threshold(meets_constraints)


def entropy(size_counts: Mapping[int, int], exponent: float) -> float:
    """Return the entropy of the source weights in bits. It decreases as the exponent increases."""
    total = _normaliser(size_counts, exponent)
    weights = ((size**exponent / total, count) for size, count in size_counts.items())
    return -math.fsum(count * weight * math.log2(weight) for weight, count in weights)


def _normaliser(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _get_token_budget(size_counts: Mapping[int, int], policy: MixPolicy) -> float:
    return (
        _normaliser(size_counts, 1)
        if policy.budget_tokens is None
        else policy.budget_tokens
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _schedule_blocks(
    docs: DataFrame, budgets: DataFrame, num_blocks: int, seed: int
) -> DataFrame:
    """Return each (block, epoch) that starts within its source's budget, with its `block_offset` in tokens.

    The running sum over a source's blocks is computed in two levels, within and across hash buckets (the
    `shelf` column), so no window partition holds more than about sqrt(`num_blocks`) rows.
    """
    block_sizes = docs.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = F.sequence(F.lit(0), F.floor(F.col("budget") / F.col("supply")))
    block_epochs = (
        null_safe_join(block_sizes, budgets, ["source"], "inner")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("shelf", F.pmod("draw", F.lit(math.isqrt(num_blocks))))
    )
    bucket_key = ["source", "epoch", "shelf"]
    epoch_window = Window.partitionBy("source", "epoch").orderBy("shelf")
    bucket_offsets = (
        block_epochs.groupBy(*bucket_key)
        .agg(F.sum("block_tokens").alias("shelf_tokens"))
        .select(
            *bucket_key,
            _exclusive_running_sum("shelf_tokens", epoch_window).alias("shelf_offset"),
        )
    )
    offset_in_bucket = _exclusive_running_sum(
        "block_tokens", Window.partitionBy(*bucket_key).orderBy("draw", "block")
    )
    offset = F.col("epoch") * F.col("supply") + F.col("shelf_offset") + offset_in_bucket
    return (
        null_safe_join(block_epochs, bucket_offsets, bucket_key, "inner")
        .select(
            "source", "block", "epoch", "weight", "budget", offset.alias("block_offset")
        )
        .where(F.col("block_offset") < F.col("budget"))
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
