"""Predict an order's completion time in days at the time it is placed.

Effects are multiplicative: a craftsman scales completion time by the same factor in every category. Log days
are therefore modelled as a global mean plus category and craftsman effects, each shrunk towards zero when
there are few orders. The model is stored as two DataFrames, so it scales to any number of craftsmen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.orders import created_on, days_to_complete, is_done
from loomhouse.functions.text import normalize_text
from loomhouse.operators.frames import observe_metrics
from loomhouse.operators.joins import splittable_join
from loomhouse.sources.star import with_products
from loomhouse.storage.scratch import materialize

# Shrinkage strength: each effect is estimated as if it had this many extra orders with zero residual.
PRIOR_ORDERS = 2
# Fixed-point scale for logarithms. Summing integers makes the result independent of row order.
_RESOLUTION = 10_000


def predict_completion_days(
    facts: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_days` for orders created on or after `cutoff`, training on those completed before it.

    Includes `actual_days` for comparison where an order has since been completed.
    """
    products = products.withColumn(
        "category", F.coalesce(normalize_text("product_type"), F.lit(""))
    )
    orders = with_products(facts, products).withColumn(
        "actual_days", F.when(is_done() & (days_to_complete() >= 0), days_to_complete())
    )
    group_stats, observation = observe_metrics(
        orders.where(
            F.isnotnull("actual_days") & (F.col("order_completion_date") < cutoff)
        )
        .groupBy("category", "craftsman_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.floor(F.log1p("actual_days") * _RESOLUTION)).alias("log_days"),
        ),
        level=F.floor(F.sum("log_days") / F.sum("orders")),
    )
    group_stats = materialize(group_stats)

    scoring_data, log_prediction = orders.where(created_on() >= cutoff), F.lit(
        observation.get["level"] or 0
    )
    for factor in ("category", "craftsman_id"):
        effects = _estimate_factor_effects(group_stats, factor, log_prediction)
        group_stats, scoring_data = (
            splittable_join(df, effects, [factor], "left")
            for df in (group_stats, scoring_data)
        )
        log_prediction += F.zeroifnull(f"{factor}_effect")
    predicted_days = F.greatest(F.expm1(log_prediction / _RESOLUTION), F.lit(0))
    return scoring_data.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _estimate_factor_effects(
    group_stats: DataFrame, factor: str, log_prediction: Column
) -> DataFrame:
    """Return the mean residual from `log_prediction` for each level of `factor`, shrunk towards zero."""
    residual_sum = F.sum(F.col("log_days") - F.col("orders") * log_prediction)
    effect = F.floor(residual_sum / (F.sum("orders") + PRIOR_ORDERS))
    return group_stats.groupBy(factor).agg(effect.alias(f"{factor}_effect"))
