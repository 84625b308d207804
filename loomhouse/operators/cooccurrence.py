"""Exact top-N item co-occurrence, ranked by the number of shared users.

A self-join on user is quadratic for heavy users, who may be linked to nearly every item. These users are
excluded from the join and assigned one bit each in a per-item bitmask, so the heavy users two items share are
the set bits their masks have in common. Masks are searched by descending bit count without materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.frames import replicate_rows
from loomhouse.operators.joins import splittable_join, tiled_join
from loomhouse.operators.winners import top_n_per_key
from loomhouse.storage.scratch import materialize

HEAVY_USER_MIN_ITEMS = 500
# Usable bits in a bigint. Additional heavy users go through a tiled join: slower, but still exact and balanced.
MASK_BITS = 63
# Approximate limits on the candidate items and query masks per search task.
TILE_ITEMS, TILE_MASKS = 1_000_000, 50_000


def find_top_cooccurring_items(
    interactions: DataFrame,
    count: int,
    min_shared: int,
    wide_from: int = HEAVY_USER_MIN_ITEMS,
) -> DataFrame:
    """Find each item's top `count` partners sharing at least `min_shared` users, given (`item`, `user_id`) rows.

    Returns `item`, `partner`, `shared` and `place`; ties go to the lower partner id. All ids must be integers.
    """
    interactions = materialize(interactions.distinct())
    heavy_user_counts = (
        interactions.groupBy("user_id").count().where(F.col("count") >= wide_from)
    )
    heavy_user_ids = [
        row.user_id
        for row in heavy_user_counts.orderBy(F.desc("count"), "user_id").take(
            MASK_BITS + 1
        )
    ]

    masked_users = F.lit(heavy_user_ids[:MASK_BITS]).cast("array<bigint>")
    interactions = interactions.withColumn(
        "bit", (F.array_position(masked_users, F.col("user_id")) - 1).cast("int")
    )
    is_masked = F.col("bit") >= 0
    masks = (
        interactions.where(is_masked)
        .groupBy("item")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )

    tile_rows = wide_from if len(heavy_user_ids) > MASK_BITS else None
    pairs = _count_pairs_with_light_users(
        interactions.where(~is_masked), masks, min_shared, tile_rows
    )
    if len(heavy_user_ids) >= min_shared:
        pairs = pairs.unionByName(
            _top_partners_from_heavy_users(masks, count, min_shared)
        )
        pairs = pairs.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
    return top_n_per_key(pairs, ["item"], [F.desc("shared"), "partner"], count)


def _common_bits() -> Column:
    return F.col("mask").bitwiseAND(F.col("partner_mask"))


def _count_pairs_with_light_users(
    interactions: DataFrame, masks: DataFrame, min_shared: int, tile_rows: int | None
) -> DataFrame:
    """Count all shared users for each item pair that shares at least one user outside the bitmask."""
    left = (
        splittable_join(interactions, masks, ["item"], "left")
        .select("user_id", "item", "mask")
        .fillna(0, "mask")
    )
    right = left.toDF("user_id", "partner", "partner_mask")
    pairs = (
        tiled_join(left, right, "user_id", "item", tile_rows)
        if tile_rows
        else left.join(right, "user_id")
    )
    reversed_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    return (
        pairs.where(F.col("item") < F.col("partner"))
        .groupBy("item", "partner")
        .agg((F.count("*") + F.max(F.bit_count(_common_bits()))).alias("shared"))
        .where(F.col("shared") >= min_shared)
        .select(F.inline(F.array(F.struct("item", "partner"), reversed_pair)), "shared")
    )


def _top_partners_from_heavy_users(
    masks: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return each item's top partners, counting only the users in the bitmask.

    Other users can only increase counts, so any top partner missing from this list shares such a user and is
    found by the self-join. Items with the same mask have the same list, so it is computed once per mask, with
    one extra entry because it may include the item itself.
    """
    masks = materialize(masks.where(F.bit_count("mask") >= min_shared))
    num_items = masks.count()
    num_groups = num_items // TILE_MASKS + 1
    num_shards = num_items // TILE_ITEMS + 1
    queries = (
        masks.select("mask")
        .distinct()
        .withColumn("group", F.pmod(F.xxhash64("mask"), num_groups))
    )
    candidates = top_n_per_key(masks, ["mask"], ["item"], count + 1).withColumn(
        "shard", F.pmod(F.xxhash64("item"), num_shards)
    )
    queries = replicate_rows(queries, "shard", num_shards).groupBy("group", "shard")
    candidates = replicate_rows(candidates, "group", num_groups).groupBy(
        "group", "shard"
    )
    search_udf = make_mask_search_udf(count + 1, min_shared)
    matches = queries.cogroup(candidates).applyInPandas(
        search_udf, "mask bigint, partner bigint, shared bigint"
    )
    top_matches = top_n_per_key(
        matches, ["mask"], [F.desc("shared"), "partner"], count + 1
    )
    item_partners = splittable_join(masks, top_matches, ["mask"])
    return item_partners.where(F.col("item") != F.col("partner")).select(
        "item", "partner", "shared"
    )


def make_mask_search_udf(
    count: int, min_shared: int
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a pandas function that finds the top `count` candidate items for each query `mask`.

    Candidates are scanned by descending bit count. A query is pruned once no remaining candidate can enter its
    top results. The function is nested so that it is pickled by value and executors do not need this package.
    """
    candidate_batch_size, query_batch_size = 128, 8192

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        # Encode the shared bit count and the tie-breaker (lower item id) in one score; higher is better.
        candidates = candidates.sort_values("item", ascending=False)
        items = candidates["item"].to_numpy()
        candidate_masks = candidates["mask"].to_numpy()
        query_masks = queries["mask"].to_numpy()
        scale = np.int64(len(items) + 1)
        scan_order = np.argsort(
            -(np.bitwise_count(candidate_masks) * scale + np.arange(len(items)))
        )
        max_remaining_tiebreak = np.maximum.accumulate(scan_order[::-1])[::-1]
        top_scores = np.full((len(query_masks), count), max(min_shared, 1) * scale - 1)
        for active_idx in np.array_split(
            np.arange(len(query_masks)), len(query_masks) // query_batch_size + 1
        ):
            for start in range(0, len(items), candidate_batch_size):
                max_shared_bits = np.minimum(
                    np.bitwise_count(query_masks[active_idx]),
                    np.bitwise_count(candidate_masks[scan_order[start]]),
                )
                active_idx = active_idx[
                    max_shared_bits * scale + max_remaining_tiebreak[start]
                    > top_scores[active_idx].min(axis=1)
                ]
                if not len(active_idx):
                    break
                candidate_idx = scan_order[start : start + candidate_batch_size]
                scores = (
                    np.bitwise_count(
                        query_masks[active_idx, None] & candidate_masks[candidate_idx]
                    )
                    * scale
                    + candidate_idx
                )
                top_scores[active_idx] = np.partition(
                    np.hstack([top_scores[active_idx], scores]), -count
                )[:, -count:]
        query_idx, score_idx = np.nonzero(top_scores >= max(min_shared, 1) * scale)
        shared, partner_idx = np.divmod(top_scores[query_idx, score_idx], scale)
        return pd.DataFrame(
            {
                "mask": query_masks[query_idx],
                "partner": items[partner_idx],
                "shared": shared,
            }
        )

    return search
