"""Price history, category demand and completion times, computed from the fact and product tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.columns import alias_columns, all_not_null
from loomhouse.functions.dates import month_number_to_period
from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.functions.sketches import distinct_sketch
from loomhouse.functions.text import digest
from loomhouse.operators.joins import with_group_aggregates
from loomhouse.operators.numbering import with_global_row_numbers
from loomhouse.operators.quantiles import Histogram
from loomhouse.schemas import PRODUCT
from loomhouse.sources.star import with_products

PERCENTILES = (50, 90, 99)
_CATEGORY_MONTH_KEY = ["month_number", "product_type"]


def build_price_history(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the prices at which each item (product name and description) was ordered, versioned by first order date.

    Versions are derived from global row numbers rather than a window per item, so an item that is
    repriced on every order does not end up in a single skewed task.
    """
    items_df = products_df.where(all_not_null(PRODUCT.key)).withColumn(
        "good", digest(["product_name", "product_description"])
    )
    prices_df = (
        facts_df.where(has_created_date())
        .groupBy("product_id")
        .agg(
            F.min(created_on()).alias("first_day"),
            F.max(created_on()).alias("last_day"),
            F.count("*").alias("orders"),
        )
        .join(items_df, "product_id")
        .groupBy("good", "product_name", "product_price")
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("first_day").alias("first_ordered"),
            F.max("last_day").alias("last_ordered"),
            F.sum("orders").alias("count_order"),
        )
    )
    prices_df, _ = with_global_row_numbers(
        prices_df, "position", ["good", "first_ordered", "product_price"]
    )
    position = F.col("position")
    previous_prices_df = prices_df.select("good", position + 1, "product_price").toDF(
        "good", "position", "previous_price"
    )
    return (
        with_group_aggregates(
            prices_df, ["good"], "position", {"first_position": F.min(position)}
        )
        .join(previous_prices_df, ["good", "position"], "left")
        .select(
            "product_id",
            "product_name",
            "product_price",
            (position - F.col("first_position") + 1).cast("int").alias("version"),
            "first_ordered",
            "last_ordered",
            "count_order",
            (F.col("product_price") - F.col("previous_price")).alias("price_change"),
        )
    )


def estimate_monthly_buyers(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct buyers per product type.

    The trailing estimate merges twelve monthly HLL sketches, so each order is read and shuffled only once.
    """
    trailing_12m_window = (
        Window.partitionBy("product_type").orderBy("month_number").rangeBetween(-11, 0)
    )
    return (
        with_products(facts_df.where(has_created_date()), products_df)
        .groupBy(_CATEGORY_MONTH_KEY)
        .agg(
            F.count("*").alias("count_order"),
            distinct_sketch("customer_id").alias("sketch"),
        )
        .select(
            month_number_to_period("month_number").alias("report_period"),
            "product_type",
            "count_order",
            F.hll_sketch_estimate("sketch").alias("buyers"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_12m_window)
            ).alias("buyers_12m"),
        )
    )


def compute_completion_percentiles(
    facts_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute nearest-rank percentiles of days to completion per product type and month.

    Durations in days have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    completed_df = facts_df.where(
        has_created_date() & F.isnotnull("order_completion_date")
    )
    counts_df = (
        with_products(completed_df, products_df)
        .groupBy(*_CATEGORY_MONTH_KEY, "diff_order_date")
        .count()
    )
    histogram = Histogram("diff_order_date", "count")
    percentiles = {
        f"p{percent}_days": histogram.percentile(percent) for percent in PERCENTILES
    }
    return (
        histogram.group(counts_df, _CATEGORY_MONTH_KEY)
        .agg(F.sum("count").alias("n"), *alias_columns(percentiles))
        .select(
            month_number_to_period("month_number").alias("report_period"),
            "product_type",
            "n",
            *percentiles,
        )
    )
