"""The report's monthly measures.

Measures are computed from partial aggregates: order counts and sums per customer, month and days to completion.
Partial aggregates are additive across batches, so the batch and streaming reports share one definition. Their
number per customer is bounded by the date range, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.columns import alias_columns
from loomhouse.functions.orders import STATUSES, is_done
from loomhouse.operators.quantiles import Histogram

REPORT_KEY = ("customer_id", "report_period")
MEDIAN_DAYS_TYPE = "decimal(10,1)"

_COUNT_COLUMN_BY_STATUS = {
    status: f"count_order_{status.replace(' ', '_')}" for status in STATUSES
}
STATUS_COUNT_COLUMNS = (*_COUNT_COLUMN_BY_STATUS.values(), "count_order_not_done")
PARTIAL_AGG_KEY = (*REPORT_KEY, "diff_order_date")
PARTIAL_AGG_COUNT_COLUMNS = ("orders", "priced_orders", *STATUS_COUNT_COLUMNS)


def compute_partial_aggregates(orders: DataFrame) -> DataFrame:
    status = F.col("order_status")
    return orders.groupBy(*PARTIAL_AGG_KEY).agg(
        money.total("product_price").alias("money"),
        F.count("*").alias("orders"),
        F.count("product_price").alias("priced_orders"),
        *(
            F.count_if(status == value).alias(name)
            for value, name in _COUNT_COLUMN_BY_STATUS.items()
        ),
        F.count_if(~is_done()).alias("count_order_not_done"),
    )


def merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates from separate batches into one row per key."""
    counts = (F.sum(name).alias(name) for name in PARTIAL_AGG_COUNT_COLUMNS)
    return partial_aggs.groupBy(*PARTIAL_AGG_KEY).agg(
        money.total("money").alias("money"), *counts
    )


def finalize_measures(partial_aggs: DataFrame) -> DataFrame:
    """Roll up to one row per customer and month. Price measures ignore null prices; the median ignores open orders."""
    days_histogram = Histogram("diff_order_date", "orders")
    total_spend = money.total("money")
    # Repartition by customer only, so downstream joins on customer can reuse the partitioning.
    return days_histogram.group(
        partial_aggs.repartition("customer_id"), REPORT_KEY
    ).agg(
        total_spend.alias("customer_money"),
        money.commission(total_spend).alias("platform_money"),
        F.sum("orders").alias("count_order"),
        money.mean_price(total_spend, F.sum("priced_orders")).alias("avg_price_order"),
        days_histogram.median()
        .cast(MEDIAN_DAYS_TYPE)
        .alias("median_time_order_completed"),
        *(F.sum(name).alias(name) for name in STATUS_COUNT_COLUMNS),
    )


def monthly_measures(orders: DataFrame) -> DataFrame:
    """Compute the monthly measures directly from orders. Undated orders are grouped under a null month."""
    return finalize_measures(compute_partial_aggregates(orders))


def compute_monthly_spend(orders: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute spend and order count per customer and month, plus any extra `aggregates`."""
    return orders.groupBy(*REPORT_KEY).agg(
        money.total("product_price").alias("customer_money"),
        F.count("*").alias("count_order"),
        *alias_columns(aggregates),
    )
