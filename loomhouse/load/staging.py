"""Materialise the consolidated source rows once so that all downstream steps read the same data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null, true_condition_names
from loomhouse.operators.frames import observe_metrics
from loomhouse.schemas import NATURAL_KEYS, ORDER_KEY, WIDE_COLUMNS, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.extracts import Extract, consolidate_extracts
from loomhouse.storage.scratch import ScratchSpace
from loomhouse.storage.warehouse import Transaction

STAGING = Table("staged_orders", WIDE_COLUMNS)
NULL_KEY_QUARANTINE = Table(
    "null_key_orders", WIDE_COLUMNS | {"null_columns": "string", "effect": "string"}
)


def stage_for_load(
    scratch: ScratchSpace, extracts: Sequence[Extract]
) -> tuple[DataFrame, dict[str, int]]:
    """Stage the rows for one load and return them with `staged` and `lost` (null natural key) counts."""
    null_key_count = F.count_if(~all_not_null(NATURAL_KEYS))
    df, observation = observe_metrics(
        consolidate_extracts(extracts), staged=F.count("*"), lost=null_key_count
    )
    return scratch.table(df), observation.get


def stage_all_rows(transaction: Transaction, extracts: Sequence[Extract]) -> None:
    """Overwrite the staging table so that the rows can be inspected before a load."""
    transaction.replace(STAGING, consolidate_extracts(extracts))


def stage_valid_rows(transaction: Transaction, extracts: Sequence[Extract]) -> None:
    """Overwrite the staging table with rows that have a complete order key, and quarantine the rest."""
    valid_rows, quarantined_rows = split_null_key_rows(consolidate_extracts(extracts))
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(STAGING, valid_rows),
        lambda: transaction.replace(NULL_KEY_QUARANTINE, quarantined_rows),
    )


def split_null_key_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into those with a complete order key and the rest, tagged with `null_columns` and `effect`.

    A row with a null in a natural key fails the dimension lookup and is 'lost'. A row missing only its created
    date never matches an existing fact and is 'reinserted' by every load.
    """
    has_key = all_not_null(ORDER_KEY)
    diagnostic_columns = {
        "null_columns": F.array_join(
            true_condition_names({name: F.isnull(name) for name in ORDER_KEY}), ","
        ),
        "effect": F.when(all_not_null(NATURAL_KEYS), "reinserted").otherwise("lost"),
    }
    return df.where(has_key), df.where(~has_key).withColumns(diagnostic_columns)
