"""Customer churn prediction using logistic regression. Churn means placing no orders within the horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.orders import created_on
from loomhouse.operators.frames import observe_metrics
from loomhouse.storage.scratch import materialize

# Smoothing term added to a customer's active span, so that a single order does not imply a daily order rate.
_PRIOR_SPAN_DAYS = 120
_REG_PARAM = 0.001


def predict_churn(facts: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return `churn_probability` and the actual `churned` label for customers who ordered before `cutoff`.

    The model is trained on features from one horizon earlier, so all training labels are known by the cutoff.
    """
    horizon = timedelta(horizon_days)
    training_cutoff = cutoff - horizon
    customers = (
        facts.where(created_on() < cutoff + horizon)
        .groupBy("customer_id", "order_created_date")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(created_on() < cutoff, F.col("count"))).alias("past_orders"),
            _is_inactive(cutoff, cutoff + horizon).alias("churned"),
            _activity_features(cutoff).alias("habits"),
            F.bool_or(created_on() < training_cutoff).alias("is_example"),
            _is_inactive(training_cutoff, cutoff).alias("churned_earlier"),
            _activity_features(training_cutoff).alias("earlier_habits"),
        )
        .where(F.col("past_orders") > 0)
    )
    is_training = F.col("is_example")
    customers, observation = observe_metrics(
        customers,
        examples=F.count_if(is_training),
        gone=F.count_if(is_training & F.col("churned_earlier")),
    )
    customers = materialize(customers)
    probability = _fit_churn_model(customers.where(is_training), **observation.get)
    return customers.select(
        "customer_id", "past_orders", "churned", probability.alias("churn_probability")
    )


def _is_inactive(start: date, end: date) -> Column:
    return ~F.bool_or((created_on() >= start) & (created_on() < end))


def _activity_features(cutoff: date) -> Column:
    """Aggregate a customer's order dates before `cutoff` into a log-scaled feature array.

    The features are order day count, order rate, recency, and expected order days since the last order.
    """
    past_date = F.when(created_on() < cutoff, created_on())
    order_rate = F.count(past_date) / (
        F.datediff(F.max(past_date), F.min(past_date)) + _PRIOR_SPAN_DAYS
    )
    recency = F.datediff(F.lit(cutoff), F.max(past_date))
    return F.array(
        F.ln(F.count(past_date)),
        F.ln(order_rate),
        F.log1p(recency),
        F.log1p(order_rate * recency),
    )


def _fit_churn_model(rows: DataFrame, examples: int, gone: int) -> Column:
    """Fit the model and return its churn probability as an expression over the `habits` feature column.

    `examples` is the number of training rows and `gone` the number that churned. Falls back to the smoothed
    churn rate unless both classes are present.
    """
    if gone in (0, examples):
        return F.lit((gone + 1) / (examples + 2))
    training_data = rows.select(
        F.col("churned_earlier").cast("double").alias("label"),
        array_to_vector("earlier_habits").alias("features"),
    )
    model = LogisticRegression(regParam=_REG_PARAM).fit(training_data)
    # Round to six decimals so that the scores do not depend on partitioning.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col("habits")[index] * weight for index, weight in enumerate(weights)),
        intercept,
    )
    return 1 / (1 + F.exp(-log_odds))
