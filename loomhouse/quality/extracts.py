"""Audits of dropped rows, join fan-out and duplicates between the extracts and staging."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import (
    alias_columns,
    all_not_null,
    any_of,
    true_condition_names,
)
from loomhouse.functions.text import digest
from loomhouse.operators.frames import union_all
from loomhouse.operators.joins import splittable_join
from loomhouse.schemas import FACT_VALUES, ORDER_KEY, WIDE_COLUMNS, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.extracts import Extract, Lookup, OrderSystem, wide_rows
from loomhouse.storage.scratch import materialize
from loomhouse.storage.warehouse import Warehouse

_LOOKUP_IDS = ("craftsman_id", "product_id", "customer_id")


def source_presence_flags(extracts: Sequence[Extract]) -> dict[str, Column]:
    """Return aggregate expressions, keyed by source name, that flag whether a group has a row from that source."""
    return {
        extract.system.name: F.bool_or(F.col("source") == extract.system.name)
        for extract in extracts
    }


def audit_row_counts(extracts: Sequence[Extract]) -> DataFrame:
    """Count each source's order rows, orphans, joined rows, distinct rows and rows shared with other sources."""
    source_flags = source_presence_flags(extracts)
    source_names = true_condition_names({name: F.col(name) for name in source_flags})
    distinct_counts = (
        wide_rows(extracts)
        .groupBy(digest(WIDE_COLUMNS).alias("row_digest"))
        .agg(*alias_columns(source_flags))
        .groupBy(*source_flags)
        .count()
        .select(
            "count",
            F.explode(source_names).alias("source"),
            (F.size(source_names) > 1).alias("is_shared"),
        )
        .groupBy("source")
        .agg(
            F.sum("count").alias("distinct_rows"),
            F.sum(F.when(F.col("is_shared"), F.col("count"))).alias("shared_rows"),
        )
    )
    return (
        union_all(map(_count_join_outcomes, extracts))
        .join(distinct_counts, "source", "left")
        .fillna(0)
    )


def orphan_quarantine_table(system: OrderSystem) -> Table:
    """Return the quarantine table for a system's order rows whose listing, craftsman or customer is missing."""
    audit_columns = {"missing": "string", "null_reference": "boolean"}
    return Table(f"{system.name}_orphans", system.orders.types | audit_columns)


def quarantine_orphans(extracts: Sequence[Extract], warehouse: Warehouse) -> DataFrame:
    """Quarantine, per source, the order rows that consolidation drops, and return them as one DataFrame."""
    tables = [
        (extract, orphan_quarantine_table(extract.system))
        for extract in extracts
        if extract.lookups
    ]
    with warehouse.transaction() as transaction:
        writes = (
            partial(transaction.replace, table, _find_orphans(extract))
            for extract, table in tables
        )
        run_concurrently(warehouse.spark, *writes)
    output_columns = ("order_id", "order_created_date", "missing", "null_reference")
    return union_all(
        transaction.read(table).select(
            F.lit(extract.system.name).alias("source"), *output_columns
        )
        for extract, table in tables
    )


def find_lookup_duplicates(extracts: Sequence[Extract]) -> DataFrame:
    """Find duplicate keys in the lookup tables and count the extra rows a plain join on them would produce."""
    return union_all(
        _find_duplicate_keys(extract, lookup)
        for extract in extracts
        for lookup in extract.lookups
    )


def find_key_collisions(extracts: Sequence[Extract]) -> DataFrame:
    """Find distinct source rows that share an order key and so merge into one fact; `kind` is the likely cause."""
    orders = (
        wide_rows(extracts)
        .where(all_not_null(ORDER_KEY))
        .withColumn("key_hash", F.xxhash64(*ORDER_KEY))
    )
    # Shuffle only the key hashes to rule out most rows, then compare the remaining ones by their actual values.
    candidate_hashes = materialize(
        orders.groupBy("key_hash").count().where(F.col("count") > 1).drop("count")
    )
    kind = (
        F.when(F.col("sources") > 1, "cross_source")
        .when(F.col("source_orders") > 1, "repeat_purchase")
        .otherwise("versions")
    )
    return (
        splittable_join(orders, candidate_hashes, ["key_hash"])
        .distinct()
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            sum(
                flag.cast("bigint") for flag in source_presence_flags(extracts).values()
            ).alias("sources"),
            F.count_distinct("source", "order_id").alias("source_orders"),
            F.count_distinct(F.struct(*FACT_VALUES)).alias("states"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("kind", kind)
    )


def _with_match_counts(extract: Extract) -> DataFrame:
    """Return the order rows with each lookup's match count as `<role>_rows`, which is null if nothing matches."""
    orders = extract.orders
    for lookup, lookup_df in extract.lookups.items():
        key_counts = lookup_df.groupBy(*lookup.key).agg(
            F.count("*").alias(f"{lookup.role}_rows")
        )
        orders = extract.hot_ids.join(orders, key_counts, lookup.key, "left")
    return orders


def _count_join_outcomes(extract: Extract) -> DataFrame:
    # Multiplying the match counts gives the join cardinality without producing the joined rows.
    fan_out = math.prod(
        (F.col(f"{lookup.role}_rows") for lookup in extract.lookups), start=F.lit(1)
    )
    return _with_match_counts(extract).agg(
        F.lit(extract.system.name).alias("source"),
        F.count("*").alias("order_rows"),
        F.count_if(F.isnull(fan_out)).alias("orphan_rows"),
        F.sum(fan_out).alias("joined_rows"),
    )


def _find_orphans(extract: Extract) -> DataFrame:
    is_unmatched = {
        lookup.role: F.isnull(f"{lookup.role}_rows") for lookup in extract.lookups
    }
    missing_roles = true_condition_names(is_unmatched)
    foreign_keys = [column for lookup in extract.lookups for column in lookup.key]
    return (
        _with_match_counts(extract)
        .where(any_of(is_unmatched.values()))
        .select(
            *extract.system.orders.columns,
            F.when(F.size(missing_roles) > 1, "both")
            .otherwise(missing_roles[0])
            .alias("missing"),
            (~all_not_null(foreign_keys)).alias("null_reference"),
        )
    )


def _find_duplicate_keys(extract: Extract, lookup: Lookup) -> DataFrame:
    duplicate_keys = (
        extract.lookups[lookup]
        .groupBy(*lookup.key)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(lookup.table.columns)).alias("variants"),
        )
        .where(F.col("copies") > 1)
    )
    order_counts = extract.orders.groupBy(*lookup.key).agg(F.count("*").alias("uses"))
    return duplicate_keys.join(order_counts, list(lookup.key), "left").select(
        F.lit(lookup.table.name).alias("table_name"),
        *(
            name if name in lookup.key else F.lit(None).cast("bigint").alias(name)
            for name in _LOOKUP_IDS
        ),
        "copies",
        "variants",
        F.zeroifnull("uses").alias("order_rows"),
        (F.zeroifnull("uses") * (F.col("copies") - 1)).alias("extra_rows"),
    )
