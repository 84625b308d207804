"""Deduplication of the craftsman, customer and product dimensions by natural key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null, any_of
from loomhouse.operators.frames import union_all
from loomhouse.operators.joins import splittable_join
from loomhouse.schemas import DIMENSIONS, FACT_KEY, FACTS, Dimension, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize
from loomhouse.storage.warehouse import Transaction, Warehouse

SURVIVING_IDS = Table(
    "surviving_ids",
    {"entity": "string", "removed_id": "bigint", "surviving_id": "bigint"},
)


def deduplicate_dimensions(warehouse: Warehouse) -> DataFrame:
    """Keep the smallest id per natural key, remap fact foreign keys to it, and log each removed id.

    Returns the facts with two flags: `repointed` for remapped rows and `surplus` for duplicates of an earlier
    fact. Duplicate facts are retained because they may be genuine repeat purchases. Load timestamps are not
    updated, so rebuild the customer report afterwards.
    """
    with warehouse.transaction() as transaction:
        removed = union_all(
            _find_removed_ids(transaction.read(dim.table), dim) for dim in DIMENSIONS
        )
        transaction.append(SURVIVING_IDS, removed)
        removed = transaction.last_written(SURVIVING_IDS)
        repaired, *_ = run_concurrently(
            warehouse.spark,
            partial(_repoint_facts, transaction, removed),
            *(
                partial(_delete_removed_rows, transaction, dimension, removed)
                for dimension in DIMENSIONS
            ),
        )
    facts = _with_first_id(repaired, FACT_KEY, "order_id")
    is_duplicate = F.coalesce(F.col("order_id") > F.col("first_id"), F.lit(False))
    return facts.withColumn("surplus", is_duplicate).drop("first_id")


def _with_first_id(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Add `first_id`, the smallest id among rows with the same key; null if the key is unique or has a null.

    Only duplicate keys are joined back, which normally keeps the right side of the join small.
    """
    duplicate_keys = (
        df.where(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(F.min(id_column).alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return splittable_join(df, duplicate_keys.drop("copies"), key_columns, "left")


def _find_removed_ids(df: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        _with_first_id(df, dimension.key, dimension.id)
        .where(F.col(dimension.id) > F.col("first_id"))
        .select(F.lit(dimension.entity), dimension.id, "first_id")
        .toDF(*SURVIVING_IDS.columns)
    )


def _get_id_mapping(dimension: Dimension, removed: DataFrame) -> DataFrame:
    id_mapping = removed.where(F.col("entity") == dimension.entity)
    return id_mapping.select("removed_id", "surviving_id").toDF(
        dimension.id, f"new_{dimension.id}"
    )


def _delete_removed_rows(
    transaction: Transaction, dimension: Dimension, removed: DataFrame
) -> None:
    df = transaction.read(dimension.table)
    transaction.replace(
        dimension.table,
        df.join(_get_id_mapping(dimension, removed), dimension.id, "anti"),
    )


def _repoint_facts(transaction: Transaction, removed: DataFrame) -> DataFrame:
    """Rewrite the facts with the surviving dimension ids and return them with a `repointed` flag."""
    star = StarSchema.read(transaction.base)
    facts = star.facts
    for dimension in DIMENSIONS:
        facts = star.hot_ids.join(
            facts, _get_id_mapping(dimension, removed), [dimension.id], "left"
        )
    new_ids = {dim.id: F.coalesce(f"new_{dim.id}", dim.id) for dim in DIMENSIONS}
    is_repointed = any_of(F.isnotnull(f"new_{dim.id}") for dim in DIMENSIONS)
    repaired = materialize(
        facts.withColumns(new_ids).select(
            *FACTS.columns, is_repointed.alias("repointed")
        )
    )
    transaction.replace(FACTS, repaired)
    return repaired
