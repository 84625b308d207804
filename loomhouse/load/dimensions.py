"""Upserts for the craftsman, customer and product dimensions. Old values are overwritten (SCD Type 1)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null, has_multiple_values
from loomhouse.load.merge import (
    DEFAULT_POLICY,
    MergeCounts,
    MergePolicy,
    OnDuplicate,
    merge,
)
from loomhouse.operators.winners import max_row_per_key
from loomhouse.schemas import Dimension
from loomhouse.storage.warehouse import Transaction


def get_latest_attributes(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest order's attributes and date per natural key, with `conflicting` set if attributes differ.

    Ties on order date are broken by attribute values. A key containing a null does not identify an entity, so
    each distinct set of attributes with such a key is kept as a separate row.
    """
    null_key_variant = F.when(~all_not_null(dimension.key), F.struct(*dimension.values))
    return max_row_per_key(
        orders.withColumn("_variant", null_key_variant),
        key=[*dimension.key, "_variant"],
        ranked=["order_created_date", *dimension.values],
        conflicting=has_multiple_values(dimension.values),
    ).drop("_variant")


def merge_dimension(
    transaction: Transaction,
    dimension: Dimension,
    orders: DataFrame,
    run_time: datetime,
    policy: MergePolicy = DEFAULT_POLICY,
) -> MergeCounts:
    """Upsert one dimension from denormalised order rows."""
    if policy.on_duplicate is OnDuplicate.LATEST:
        incoming = get_latest_attributes(orders, dimension)
    else:
        distinct_versions = orders.select(*dimension.key, *dimension.values).distinct()
        incoming = distinct_versions.withColumn("conflicting", F.lit(False))
    return merge(
        transaction,
        dimension.table,
        incoming,
        dimension.key,
        dimension.values,
        run_time,
        policy,
    )
