"""Update-or-insert between DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_of, all_not_null, has_multiple_values
from loomhouse.operators.frames import fits_broadcast
from loomhouse.operators.joins import null_safe_join, splittable_join


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    overwrite: Sequence[str],
    if_changed: Sequence[str] = (),
) -> DataFrame:
    """The stored rows after merging `incoming`, each with an `action`: 'updated', 'inserted' or 'kept'.

    Every stored row of an incoming key takes its `overwrite` columns, nulls too; with `if_changed`, only
    if one of those columns differs. Incoming rows of other keys are inserted, so they need all columns of
    `stored`. A key that holds a null matches nothing. A stored key must not come in more than once.

    This takes a left and an anti join. A single full join could neither broadcast a small batch nor have
    a hot key split.
    """
    matched = splittable_join(
        stored, incoming.select(*key, F.struct(*overwrite).alias("_new")), key, "left"
    )
    old_rows = _apply_updates(matched, overwrite, if_changed)
    new_rows = _get_unmatched_rows(incoming, stored, key).select(
        *stored.columns, F.lit("inserted").alias("action")
    )
    return old_rows.unionByName(new_rows)


def upsert_in_order(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    overwrite: Sequence[str],
    if_changed: Sequence[str] = (),
) -> DataFrame:
    """The rows of `upsert` from a single shuffle, each task holding one range of the key.

    This suits a large batch. All rows of a key meet in one task, so no key may be hot. Rows with a null in their
    key are spread by the table's first column.
    """
    is_new = F.col("_is_new")
    lone = F.when(~all_not_null(key), F.col(stored.columns[0]))
    both = stored.withColumn("_is_new", F.lit(False)).unionByName(
        incoming.select(*stored.columns, F.lit(True).alias("_is_new"))
    )
    # The incoming rows of a key come first, so its two ends tell whether both sides have it.
    whole = Window.partitionBy(*key, "_lone").orderBy(is_new.desc())
    whole = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = {
        "_new": F.first(F.when(is_new & all_not_null(key), F.struct(*overwrite))).over(
            whole
        ),
        "_is_unknown": F.last(is_new).over(whole),
    }
    matched = (
        both.withColumn("_lone", lone)
        .repartitionByRange(*key, "_lone")
        .withColumns(ends)
        .where(~is_new | F.col("_is_unknown") | ~all_not_null(key))
        .withColumn("_new", F.when(~is_new, F.col("_new")))
    )
    action = F.when(is_new, "inserted").otherwise(F.col("action")).alias("action")
    return _apply_updates(matched, overwrite, if_changed).select(
        *stored.columns, action
    )


def exclude_matching_keys(
    stored: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    shuffle_by: str | None = None,
) -> DataFrame:
    """The stored rows whose key `other` does not hold. Null equals null."""
    return null_safe_join(stored, other.select(*key), key, "left_anti", shuffle_by)


def effective(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The incoming rows, less those whose `values` every stored row of their key already has."""
    held = _filter_to_incoming_keys(incoming, stored, key).groupBy(*key)
    held = held.agg(
        F.when(~has_multiple_values(values), F.min(F.struct(*values))).alias("_held")
    )
    has_key = all_not_null(key)
    compared = incoming.where(has_key).join(held, list(key), "left")
    differing = compared.where(~F.equal_null("_held", F.struct(*values))).drop("_held")
    return differing.unionByName(incoming.where(~has_key))


def _apply_updates(
    matched: DataFrame, overwrite: Sequence[str], if_changed: Sequence[str]
) -> DataFrame:
    applies = F.isnotnull("_new")
    if if_changed:
        applies &= ~all_of(F.equal_null(name, f"_new.{name}") for name in if_changed)
    changes = {
        name: F.when(applies, F.col(f"_new.{name}")).otherwise(F.col(name))
        for name in overwrite
    }
    return matched.withColumns(
        changes | {"action": F.when(applies, "updated").otherwise("kept")}
    ).drop("_new")


def _get_unmatched_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    # The anti join cannot be split, so neither copies of a stored key nor incoming null keys may enter it.
    has_key = all_not_null(key)
    stored_keys = _filter_to_incoming_keys(incoming, stored.select(*key), key)
    unknown = incoming.where(has_key).join(
        stored_keys.distinct(), list(key), "left_anti"
    )
    return unknown.unionByName(incoming.where(~has_key))


def _filter_to_incoming_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """A small batch picks out its keys during the scan, so that the stored table is never shuffled."""
    keys = incoming.select(*key)
    return stored.join(keys, list(key), "left_semi") if fits_broadcast(keys) else stored
