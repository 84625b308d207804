"""Compute each customer's last activity date across all their accounts and all order systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.functions.orders import created_on
from loomhouse.operators.joins import splittable_join
from loomhouse.schemas import CUSTOMER
from loomhouse.sources.extracts import Extract, wide_rows
from loomhouse.sources.star import StarSchema


def get_last_activity(extracts: Sequence[Extract], star: StarSchema) -> DataFrame:
    """Return the `last_active` date for each `customer_id` in the warehouse.

    Accounts and source orders with the same natural key (exact name and email) belong to one customer; an
    account missing either field is evaluated separately. The result is the customer's latest order date,
    regardless of the order's status or whether it has been loaded. Customers with no dated order fall back to
    the latest load date across their accounts.

    Orders are pre-aggregated to one date per account or customer before the shuffle to avoid hot keys.
    """
    last_order_dates = star.facts.groupBy("customer_id").agg(
        F.max(created_on()).alias("ordered")
    )
    accounts = star.customers.join(last_order_dates, "customer_id", "left").select(
        "customer_id",
        *CUSTOMER.key,
        "ordered",
        F.col("load_dttm").cast("date").alias("loaded"),
    )
    source_orders = wide_rows(extracts, [*CUSTOMER.key, "order_created_date"])
    activity_by_key = (
        accounts.unionByName(
            source_orders.withColumn("ordered", created_on()), allowMissingColumns=True
        )
        .groupBy(*CUSTOMER.key)
        .agg(F.coalesce(F.max("ordered"), F.max("loaded")).alias("last_active"))
    )
    has_complete_key = all_not_null(CUSTOMER.key)
    complete_key_df = splittable_join(
        star.customers.where(has_complete_key), activity_by_key, CUSTOMER.key
    )
    null_key_df = accounts.where(~has_complete_key).withColumn(
        "last_active", F.coalesce("ordered", "loaded")
    )
    return complete_key_df.select("customer_id", "last_active").union(
        null_key_df.select("customer_id", "last_active")
    )
