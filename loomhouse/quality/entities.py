"""Reconciliation of craftsmen, customers and products between the extracts and the warehouse.

All three entity types are unpivoted to a common schema, so each audit needs a single pass over the extracts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import (
    alias_columns,
    all_not_null,
    any_of,
    true_condition_names,
)
from loomhouse.functions.money import PRICE_TYPE
from loomhouse.operators.frames import union_all
from loomhouse.operators.joins import splittable_join, with_group_aggregates
from loomhouse.operators.winners import max_row_per_key
from loomhouse.quality.extracts import source_presence_flags
from loomhouse.schemas import DIMENSIONS, PRODUCT, Dimension
from loomhouse.sources.extracts import Extract, consolidate_extracts, wide_rows
from loomhouse.storage.scratch import materialize

_ENTITY_KEY = ["entity", "key_name", "key_detail", "key_price"]
_VALUE_COLUMNS = ["text_value", "date_value"]
_ENTITY_COLUMNS = ["entity_id", *_ENTITY_KEY, *_VALUE_COLUMNS]


def find_merge_conflicts(
    extracts: Sequence[Extract], dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Find natural keys staged with conflicting values. A strict merge aborts on those already in the warehouse."""
    conflicts = (
        _unpivot_entities(consolidate_extracts(extracts))
        .where(all_not_null(_ENTITY_KEY))
        .groupBy(_ENTITY_KEY)
        .agg(
            F.count_distinct(F.struct(_VALUE_COLUMNS)).alias("variants"),
            F.count("*").alias("staged_rows"),
        )
        .where(F.col("variants") > 1)
    )
    stored_counts = (
        _get_stored_entities(dimensions)
        .groupBy(_ENTITY_KEY)
        .agg(F.count("*").alias("copies"))
    )
    return conflicts.join(stored_counts, _ENTITY_KEY, "left").select(
        F.col("entity").alias("dimension"),
        "key_name",
        "key_detail",
        F.when(_is_product(), F.col("key_price")).alias("key_price"),
        "variants",
        "staged_rows",
        F.zeroifnull("copies").alias("stored_rows"),
        F.isnotnull("copies").alias("aborts_merge"),
    )


def find_pending_changes(
    extracts: Sequence[Extract], dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the old and new values, as strings, of every attribute that the next load would overwrite."""
    incoming = _unpivot_entities(wide_rows(extracts), "order_created_date")
    latest = max_row_per_key(
        incoming, _ENTITY_KEY, ["order_created_date", *_VALUE_COLUMNS]
    )
    latest = latest.withColumnsRenamed(
        {"text_value": "new_text", "date_value": "new_date"}
    )
    text_columns = (
        F.when(_is_product(), "type").otherwise("address"),
        "text_value",
        "new_text",
    )
    date_columns = (
        F.lit("birthday"),
        F.col("date_value").cast("string"),
        F.col("new_date").cast("string"),
    )
    return (
        splittable_join(_get_stored_entities(dimensions), latest, _ENTITY_KEY)
        .select("entity", "entity_id", F.stack(F.lit(2), *text_columns, *date_columns))
        .toDF("dimension", "row_id", "attribute", "old_value", "new_value")
        .where(~F.equal_null("old_value", "new_value"))
    )


def compute_source_overlap(
    extracts: Sequence[Extract], dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count natural keys by the exact set of sources they appear in, and how many exist in the warehouse."""
    source_flags = source_presence_flags(extracts)
    in_source = {name: F.col(name) for name in source_flags}
    return (
        _unpivot_entities(wide_rows(extracts), "source")
        .where(all_not_null(_ENTITY_KEY))
        .unionByName(_get_stored_entities(dimensions), allowMissingColumns=True)
        .groupBy(_ENTITY_KEY)
        .agg(
            *alias_columns(source_flags),
            F.bool_or(F.isnull("source")).alias("is_stored"),
        )
        .where(any_of(in_source.values()))
        .groupBy("entity", *source_flags)
        .agg(
            F.count("*").alias("key_count"),
            F.count_if("is_stored").alias("known_count"),
        )
        .withColumn("sources", F.array_join(true_condition_names(in_source), "+"))
        .select("entity", "sources", "key_count", "known_count")
    )


def build_id_crosswalk(
    extracts: Sequence[Extract], dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Map each source ID to every matching warehouse ID, or to null if there is no match."""
    source_key = ["entity", "source", "source_id"]
    source_entities = materialize(
        _unpivot_entities(wide_rows(extracts), "source")
        .where(F.isnotnull("entity_id"))
        .select("source", F.col("entity_id").alias("source_id"), *_ENTITY_KEY)
        .distinct()
    )
    # Unlike a left join, an inner join can also split partitions skewed by duplicate keys on the warehouse side.
    matches = source_entities.join(_get_stored_entities(dimensions), _ENTITY_KEY)
    id_pairs = materialize(
        matches.select(*source_key, F.col("entity_id").alias("warehouse_id")).distinct()
    )
    matched = with_group_aggregates(
        id_pairs, source_key, "warehouse_id", {"targets": F.count("*")}
    )
    unmatched = (
        source_entities.select(source_key)
        .distinct()
        .join(id_pairs.select(source_key).distinct(), source_key, "anti")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).fillna(0, "targets")


def _is_product() -> Column:
    return F.col("entity") == PRODUCT.entity


def _to_entity_columns(dimension: Dimension) -> list[Column | str]:
    """Map a dimension's columns to the common entity schema.

    Products get a null date. People get a price of 0 rather than null so that their join keys still match.
    """
    if dimension is PRODUCT:
        attributes = [*dimension.key, *dimension.values, F.lit(None).cast("date")]
    else:
        attributes = [*dimension.key, F.lit(0).cast(PRICE_TYPE), *dimension.values]
    return [dimension.id, F.lit(dimension.entity), *attributes]


def _unpivot_entities(orders: DataFrame, *columns: str) -> DataFrame:
    values = (
        value for dimension in DIMENSIONS for value in _to_entity_columns(dimension)
    )
    return orders.select(
        *columns, F.stack(F.lit(len(DIMENSIONS)), *values).alias(*_ENTITY_COLUMNS)
    )


def _get_stored_entities(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    entities = union_all(
        df.select(_to_entity_columns(dim)).toDF(*_ENTITY_COLUMNS)
        for dim, df in dimensions.items()
    )
    return entities.where(all_not_null(_ENTITY_KEY))
