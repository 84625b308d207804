"""Dimension history reconstructed from orders, recovering the attribute values that loads overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.operators.winners import max_row_per_key
from loomhouse.schemas import Dimension


def build_attribute_history(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 history from denormalised orders: one row per natural key and period of unchanged attributes.

    A version is valid from its first order until the next version's first order; the current version is open-ended.
    Same-day orders use the same tie-breaker as a load, so the current version matches what the load stores. Orders
    are deduplicated to one row per key and day before the window functions run.
    """
    daily_key = [*dimension.key, "valid_from"]
    dated_orders = orders.withColumnRenamed("order_created_date", "valid_from").where(
        all_not_null(daily_key)
    )
    attributes = F.struct(*dimension.values)
    window = Window.partitionBy(*dimension.key).orderBy("valid_from")
    return (
        max_row_per_key(dated_orders, daily_key, dimension.values)
        .withColumn(
            "is_change", ~F.equal_null(attributes, F.lag(attributes).over(window))
        )
        .where("is_change")
        .select(
            *dimension.key,
            F.row_number().over(window).alias("version"),
            *dimension.values,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_until"),
        )
    )
