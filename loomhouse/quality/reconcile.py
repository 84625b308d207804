"""Reconciliation of source orders against warehouse facts.

The two sides share no ids, only natural keys: six strings, a price and a date. The strings are hashed into one
digest per dimension before any fact is shuffled, so each shuffled fact is about 150 bytes regardless of the
length of its product description.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import money
from loomhouse.functions.columns import alias_columns, all_not_null
from loomhouse.functions.dates import date_to_period
from loomhouse.functions.orders import created_on, status_rank
from loomhouse.functions.text import digest
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.salting import SaltedJoiner
from loomhouse.operators.winners import max_row_per_key
from loomhouse.schemas import DIMENSIONS, FACT_KEY, FACT_VALUES, PRODUCT
from loomhouse.sources.extracts import Extract, wide_rows
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize

_DIGEST_INPUTS = {
    f"{dimension.entity}_digest": [
        column for column in dimension.key if column != "product_price"
    ]
    for dimension in DIMENSIONS
}
_KEY_WITHOUT_PRICE = [*_DIGEST_INPUTS, "order_created_date"]
_JOIN_KEY = [*_KEY_WITHOUT_PRICE, "product_price"]


def reconcile_by_month(extracts: Sequence[Extract], star: StarSchema) -> DataFrame:
    """Return counts and amounts of matched, source-only and warehouse-only orders per creation month."""
    for dimension, dimension_df in star.dimensions.items():
        star = star.with_dimension(
            dimension, dimension_df.where(all_not_null(dimension.key))
        )
    source_keys = _get_source_orders(extracts).select(
        *_JOIN_KEY, F.lit(True).alias("from_source")
    )
    warehouse_keys = _get_stored_orders(star).select(
        *_JOIN_KEY, F.lit(False).alias("from_source")
    )

    in_source = F.col("is_shown")
    in_warehouse = F.col("is_stored")
    price = F.col("product_price")
    sides = {
        "both": in_source & in_warehouse,
        "source_only": ~in_warehouse,
        "warehouse_only": ~in_source,
    }
    order_counts = {f"{side}_orders": F.count_if(cond) for side, cond in sides.items()}
    amounts = {
        f"{side}_money": money.amount_or_zero(F.sum(F.when(cond, price)))
        for side, cond in sides.items()
    }
    return (
        source_keys.unionByName(warehouse_keys)
        .where(all_not_null(_JOIN_KEY))
        .groupBy(_JOIN_KEY)
        .agg(
            F.bool_or("from_source").alias("is_shown"),
            F.bool_or(~F.col("from_source")).alias("is_stored"),
        )
        .groupBy(date_to_period(created_on()).alias("report_period"))
        .agg(*alias_columns(order_counts | amounts))
    )


def find_facts_missing_from_sources(
    extracts: Sequence[Extract], star: StarSchema, start_date: date
) -> DataFrame:
    """Find facts created since `start_date` with no source match. `repriced` flags a match at another price."""
    in_date_range = created_on() >= start_date
    source_keys = materialize(
        _get_source_orders(extracts).where(in_date_range).select(_JOIN_KEY).distinct()
    )
    keys_without_price = (
        source_keys.select(_KEY_WITHOUT_PRICE)
        .distinct()
        .withColumn("is_shown", F.lit(True))
    )
    unmatched_facts = (
        _get_stored_orders(star)
        .where(in_date_range)
        .join(source_keys, _JOIN_KEY, "left_anti")
    )
    return splittable_join(
        unmatched_facts, keys_without_price, _KEY_WITHOUT_PRICE, "left"
    ).select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        "order_created_date",
        "order_status",
        "product_price",
        F.isnotnull("is_shown").alias("repriced"),
    )


def count_status_transitions(
    extracts: Sequence[Extract], star: StarSchema
) -> DataFrame:
    """Count existing facts per status transition in the next load, flagging backward transitions."""
    incoming = max_row_per_key(
        _get_source_orders(extracts), _JOIN_KEY, FACT_VALUES
    ).withColumnsRenamed(
        {"order_completion_date": "new_completion_date", "order_status": "new_status"}
    )
    # Look up warehouse ids for the source orders, so the fact table is shuffled only once and without digests.
    incoming = _with_dimension_ids(
        incoming,
        star,
        sample=_get_source_orders([extract.sample() for extract in extracts]),
    )
    completion_differs = ~F.equal_null("order_completion_date", "new_completion_date")
    return (
        splittable_join(star.facts, incoming, FACT_KEY)
        .groupBy(F.col("order_status").alias("old_status"), "new_status")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(completion_differs).alias("completion_changed"),
        )
        .withColumn(
            "backwards",
            status_rank("new_status").between(1, status_rank("old_status") - 1),
        )
    )


def _get_source_orders(extracts: Sequence[Extract]) -> DataFrame:
    """Return source orders with key digests, dropping rows with a null digest input since nulls must not match."""
    hashed_extracts = []
    for extract in extracts:
        lookups = {
            lookup: _with_digests(lookup_df)
            for lookup, lookup_df in extract.lookups.items()
        }
        hashed_extracts.append(
            replace(extract, orders=_with_digests(extract.orders), lookups=lookups)
        )
    return wide_rows(hashed_extracts, [*_JOIN_KEY, *FACT_VALUES])


def _with_digests(df: DataFrame) -> DataFrame:
    """Add a digest for each dimension whose input columns are in `df`, dropping rows where any input is null."""
    for name, input_columns in _DIGEST_INPUTS.items():
        if set(input_columns) <= set(df.columns):
            # Make the digest non-nullable, otherwise every join on it recomputes it for a null check.
            df = df.where(all_not_null(input_columns)).withColumn(
                name, F.coalesce(digest(input_columns), F.lit(b""))
            )
    return df


def _with_dimension_ids(
    orders: DataFrame, star: StarSchema, sample: DataFrame
) -> DataFrame:
    """Add dimension ids, returning one row per order and combination of matching dimension rows."""
    join_keys = {dimension: [f"{dimension.entity}_digest"] for dimension in DIMENSIONS}
    join_keys[PRODUCT].append("product_price")
    salted_joiner = SaltedJoiner(sample, list(join_keys.values()), "order_created_date")
    for dimension in DIMENSIONS:
        id_lookup = _with_digests(star.dimensions[dimension]).select(
            dimension.id, *join_keys[dimension]
        )
        orders = salted_joiner.join(orders, id_lookup, join_keys[dimension])
    return orders


def _get_stored_orders(star: StarSchema) -> DataFrame:
    for dimension, (name, input_columns) in zip(
        DIMENSIONS, _DIGEST_INPUTS.items(), strict=True
    ):
        star = star.with_attribute(dimension, name, digest(input_columns))
    return star.orders()
