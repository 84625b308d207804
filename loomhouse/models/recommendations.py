"""Personalised craftsman recommendations.

A customer's next purchase is modelled as a draw from their purchase history, smoothed with a prior based on
recent popularity. Older purchases and craftsmen with declining sales are down-weighted. Craftsmen a customer
has never bought from rank by popularity alone, so the exact top N does not require scoring all pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.orders import created_on
from loomhouse.operators.frames import observe_metrics
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.winners import top_n_per_key
from loomhouse.storage.scratch import materialize

PREFERENCE_HALF_LIFE_DAYS = 365
TREND_HALF_LIFE_DAYS = 60
# Weight of the popularity prior, as an equivalent number of the customer's own undecayed purchases.
POPULARITY_PRIOR_WEIGHT = 20
# Weight of a purchase before decay. Integer weights make sums independent of row order.
_WEIGHT_SCALE = 1_000_000
# `cost` is the negated score, so an ascending sort puts the highest score first and breaks ties by smallest id.
_CANDIDATES_TYPE = "array<struct<cost:double,craftsman_id:bigint>>"


def recommend_craftsmen(facts: DataFrame, cutoff: date, top_n: int) -> DataFrame:
    """Return the `top_n` craftsmen, with `place` and `score`, for each customer who ordered before `cutoff`."""
    purchases, observation = observe_metrics(
        facts.where(created_on() < cutoff)
        .groupBy("customer_id", "craftsman_id")
        .agg(
            _time_decayed_purchases(cutoff, PREFERENCE_HALF_LIFE_DAYS).alias("taste"),
            _time_decayed_purchases(cutoff, TREND_HALF_LIFE_DAYS).alias("trend"),
        ),
        taste=F.sum("taste"),
        trend=F.sum("trend"),
    )
    purchases = materialize(purchases)
    shares = {
        name: F.sum(name) / (total or 1) for name, total in observation.get.items()
    }
    craftsmen = purchases.groupBy("craftsman_id").agg(
        (shares["trend"] * POPULARITY_PRIOR_WEIGHT).alias("crowd_score"),
        F.least(shares["trend"] / shares["taste"], F.lit(1)).alias("activity"),
    )
    most_popular = craftsmen.orderBy(F.desc("crowd_score"), "craftsman_id").take(top_n)
    fallback = F.array(
        [
            F.struct(F.lit(-row.crowd_score), F.lit(row.craftsman_id))
            for row in most_popular
        ]
    )

    score = F.col("taste") / _WEIGHT_SCALE * F.col("activity") + F.col("crowd_score")
    scored = splittable_join(purchases, craftsmen, ["craftsman_id"]).withColumn(
        "cost", -score
    )
    return _select_top_candidates(scored, fallback.cast(_CANDIDATES_TYPE), top_n)


def _time_decayed_purchases(cutoff: date, half_life_days: int) -> Column:
    half_lives = F.datediff(F.lit(cutoff), created_on()) / half_life_days
    return F.sum(F.floor(F.pow(0.5, half_lives) * _WEIGHT_SCALE) + 1)


def _select_top_candidates(
    scored: DataFrame, fallback: Column, top_n: int
) -> DataFrame:
    """Select each customer's `top_n` candidates from their scored craftsmen and the popularity fallback."""
    new_candidates = F.filter(
        fallback,
        lambda entry: ~F.array_contains("own.craftsman_id", entry["craftsman_id"]),
    )
    top_candidates = F.slice(F.sort_array(F.concat("own", new_candidates)), 1, top_n)
    return (
        top_n_per_key(scored, ["customer_id"], ["cost", "craftsman_id"], top_n)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("cost", "craftsman_id")).alias("own"))
        .select("customer_id", F.posexplode(top_candidates).alias("index", "entry"))
        .select(
            "customer_id",
            F.col("index") + 1,
            "entry.craftsman_id",
            F.negative("entry.cost"),
        )
        .toDF("customer_id", "place", "craftsman_id", "score")
    )
