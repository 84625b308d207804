"""Exact customer rankings, computed without an unpartitioned window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.columns import all_not_null
from loomhouse.functions.orders import created_on, is_done
from loomhouse.operators.joins import with_group_aggregates
from loomhouse.operators.numbering import with_global_row_numbers
from loomhouse.operators.winners import top_n_per_key
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

# Cumulative cutoff for each tier, as the top percentage of customers with positive spend.
TIERS = {"gold": 5, "silver": 25, "bronze": 100}
SCORE_LEVELS = 5


def assign_loyalty_tiers(star: StarSchema, as_of: date) -> DataFrame:
    """Assign each customer a tier by spend on completed orders created in the twelve months before `as_of`.

    Ties share a rank and therefore a tier. Customers with no spend get a null rank and the tier 'none'.
    """
    spend = (
        star.purchases()
        .where(
            is_done()
            & (created_on() >= F.add_months(F.lit(as_of), -12))
            & (created_on() < as_of)
        )
        .groupBy("customer_id")
        .agg(
            money.amount_or_zero(F.sum("product_price")).alias("spend"),
            F.count("*").alias("count_order"),
        )
    )
    spend, _ = with_global_row_numbers(
        star.of_known_customers(spend), "position", [F.desc("spend"), "customer_id"]
    )
    has_spent = F.col("spend") > 0
    spender_count = spend.where(has_spent).count()
    rank_aggregation = {"spend_rank": F.min(F.when(has_spent, F.col("position")))}
    ranked = with_group_aggregates(spend, ["spend"], "position", rank_aggregation)

    zero_based_rank = F.col("spend_rank") - 1
    tier_cases = (
        F.when(zero_based_rank * 100 < spender_count * percent, tier)
        for tier, percent in TIERS.items()
    )
    return star.customers.join(ranked, "customer_id", "left").select(
        "customer_id",
        money.amount_or_zero("spend").alias("spend"),
        F.zeroifnull("count_order").alias("count_order"),
        "spend_rank",
        F.coalesce(*tier_cases, F.lit("none")).alias("tier"),
    )


def compute_rfm_metrics(star: StarSchema, as_of: date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM), up to and including `as_of`."""
    return star.of_known_customers(
        star.purchases()
        .where(created_on() <= as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(created_on())).alias("recency_days"),
            F.count("*").alias("frequency"),
            money.amount_or_zero(F.sum("product_price")).alias("monetary"),
        )
    )


def compute_rfm_scores(star: StarSchema, as_of: date) -> DataFrame:
    """Score each RFM metric by quintile, from 1 (worst) to 5 (best).

    A customer outranks at least k others if and only if their value exceeds the k-th lowest. Four exact
    thresholds per metric therefore determine all scores, which avoids joining ranks back to the customers.
    """
    rfm = materialize(compute_rfm_metrics(star, as_of))
    metrics = {
        "r_score": F.negative("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = rfm.select(
        "customer_id",
        F.posexplode(F.array(*metrics.values())).alias("measure", "value"),
    )
    ordered, row_count = with_global_row_numbers(
        unpivoted, "position", ["measure", "value", "customer_id"]
    )

    customer_count = row_count // len(metrics)
    quintile_ranks = [
        (level * customer_count + SCORE_LEVELS - 1) // SCORE_LEVELS
        for level in range(1, SCORE_LEVELS)
    ]
    cutoffs = {
        score: [index * customer_count + rank for rank in quintile_ranks]
        for index, score in enumerate(metrics)
    }
    is_cutoff = F.col("position").isin(
        [position for positions in cutoffs.values() for position in positions]
    )
    thresholds = dict(ordered.where(is_cutoff).select("position", "value").collect())
    scores = {
        score: 1
        + sum(
            (metric > thresholds.get(position)).cast("int")
            for position in cutoffs[score]
        )
        for score, metric in metrics.items()
    }
    return rfm.withColumns(scores)


def get_top_spenders(star: StarSchema, top_n: int) -> DataFrame:
    """Return the `top_n` customers by spend for each month and category."""
    group_columns = ["report_period", "product_type"]
    spend = (
        star.purchases()
        .where(all_not_null(["order_created_date", "product_type", "product_price"]))
        .groupBy(*group_columns, "customer_id")
        .agg(
            money.total("product_price").alias("customer_money"),
            F.count("*").alias("count_order"),
        )
        .join(star.customers, "customer_id")
    )
    return top_n_per_key(
        spend, group_columns, [F.desc("customer_money"), "customer_id"], top_n
    ).select(
        *group_columns,
        "place",
        "customer_id",
        "customer_name",
        "customer_money",
        "count_order",
    )
