"""Each customer's favourite (most frequently ordered) category and craftsman."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.orders import has_created_date
from loomhouse.operators.winners import MostFrequent, value_counts
from loomhouse.report.delta import changed_since
from loomhouse.report.measures import REPORT_KEY
from loomhouse.sources.star import StarSchema

_CATEGORY_MODE = MostFrequent("product_type")
_CRAFTSMAN_MODE = MostFrequent("craftsman_id")
_COUNTED_COLUMNS = (_CATEGORY_MODE.column, _CRAFTSMAN_MODE.column)


def compute_favourites(
    orders: DataFrame, key: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Compute the favourite category and craftsman per key, with their order counts and tie flags."""
    return (
        value_counts(orders, key, _COUNTED_COLUMNS)
        .groupBy(*key)
        .agg(
            _CATEGORY_MODE.total().alias("orders"),
            _CATEGORY_MODE.value().alias("top_product_category"),
            _CATEGORY_MODE.count().alias("category_orders"),
            _CATEGORY_MODE.is_tied().alias("category_tied"),
            _CRAFTSMAN_MODE.value().cast("string").alias("top_craftsman"),
            _CRAFTSMAN_MODE.count().alias("craftsman_orders"),
            _CRAFTSMAN_MODE.is_tied().alias("craftsman_tied"),
        )
    )


def compute_lifetime_favourites(star: StarSchema) -> DataFrame:
    return star.computed(star.of_known_customers(compute_favourites(star.purchases())))


def compute_monthly_favourites(star: StarSchema) -> DataFrame:
    """Compute favourites per customer and month. `category_changed` compares with the previous active month."""
    favourites = star.of_known_customers(
        compute_favourites(star.purchases().where(has_created_date()), REPORT_KEY)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("report_period")
    has_previous_month = F.isnotnull(F.lag("report_period").over(customer_window))
    same_category = F.equal_null(
        "top_product_category", F.lag("top_product_category").over(customer_window)
    )
    category_changed = (has_previous_month & ~same_category).alias("category_changed")
    return star.computed(
        favourites.select(
            *REPORT_KEY, "top_product_category", "top_craftsman", category_changed
        )
    )


def find_favourites_drift(star: StarSchema, watermark: date) -> DataFrame:
    """Find customers whose favourites among orders changed since `watermark` differ from their lifetime ones."""
    counts = value_counts(
        star.orders(),
        ["customer_id"],
        _COUNTED_COLUMNS,
        in_delta=F.count_if(changed_since(watermark)),
    )
    delta_category, delta_craftsman = (
        MostFrequent(column, frequency="in_delta") for column in _COUNTED_COLUMNS
    )
    same_category = F.equal_null("delta_category", "history_category")
    same_craftsman = F.equal_null("delta_craftsman", "history_craftsman")
    return star.computed(
        counts.groupBy("customer_id")
        .agg(
            delta_category.total().alias("delta_orders"),
            _CATEGORY_MODE.total().alias("history_orders"),
            delta_category.value().alias("delta_category"),
            _CATEGORY_MODE.value().alias("history_category"),
            delta_craftsman.value().alias("delta_craftsman"),
            _CRAFTSMAN_MODE.value().alias("history_craftsman"),
        )
        .where((F.col("delta_orders") > 0) & ~(same_category & same_craftsman))
    )
