"""Validation of source orders for values that would distort or break the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null, any_of, true_condition_names
from loomhouse.functions.orders import (
    days_to_complete,
    has_created_date,
    is_done,
    status_rank,
)
from loomhouse.functions.text import digest
from loomhouse.operators.frames import union_all
from loomhouse.schemas import CUSTOMER, WIDE_COLUMNS, Table
from loomhouse.sources.extracts import Extract, wide_rows
from loomhouse.storage.warehouse import Warehouse

FAILED_ORDERS = Table(
    "orders_to_review",
    {"source": "string"} | WIDE_COLUMNS | {"failed_rules": "array<string>"},
)


def order_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition on a wide order row."""
    has_completion_date = F.isnotnull("order_completion_date")
    return {
        "unknown_status": status_rank("order_status") == 0,
        "no_created_date": ~has_created_date(),
        "ends_before_start": days_to_complete() < 0,
        "done_without_date": is_done() & ~has_completion_date,
        "date_without_done": has_completion_date
        & (F.isnull("order_status") | ~is_done()),
        "bad_price": F.zeroifnull("product_price") <= 0,
        "no_product_type": F.isnull("product_type"),
        "incomplete_customer": ~all_not_null([*CUSTOMER.key, *CUSTOMER.values]),
    }


def validate_orders(extracts: Sequence[Extract], warehouse: Warehouse) -> DataFrame:
    """Write the distinct invalid rows to `FAILED_ORDERS` and return failure counts per source and rule."""
    rules, orders = order_rules(), wide_rows(extracts)
    invalid = (
        orders.where(any_of(rules.values()))
        .distinct()
        .withColumn("failed_rules", true_condition_names(rules))
    )
    with warehouse.transaction() as transaction:
        transaction.replace(FAILED_ORDERS, invalid)

    # Count distinct digests so that only the invalid rows are shuffled in full.
    checked_count = F.count_distinct(digest(WIDE_COLUMNS)).alias("checked_rows")
    totals = union_all(
        extract.wide_rows().agg(
            F.lit(extract.system.name).alias("source"), checked_count
        )
        for extract in extracts
    ).select("source", F.explode(F.lit(list(rules))).alias("rule"), "checked_rows")
    failure_counts = (
        transaction.read(FAILED_ORDERS)
        .select("source", F.explode("failed_rules").alias("rule"))
        .groupBy("source", "rule")
        .agg(F.count("*").alias("failed_rows"))
    )
    return totals.join(failure_counts, ["source", "rule"], "left").fillna(
        0, "failed_rows"
    )
