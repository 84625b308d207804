"""Upsert logic shared by all star schema tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_not_null
from loomhouse.functions.dates import timestamp_ntz_literal
from loomhouse.operators.constraints import require_unique
from loomhouse.operators.frames import fits_broadcast, observe_metrics
from loomhouse.operators.joins import splittable_join
from loomhouse.operators.salting import SaltedJoiner, sample_rows
from loomhouse.operators.sizing import small_tasks
from loomhouse.operators.upsert import effective, upsert, upsert_in_order
from loomhouse.schemas import Table
from loomhouse.storage.warehouse import MAX_CHANGE_FRACTION, Transaction

# The probe sample only determines which step compares a row. Every row is still compared, so results are unaffected.
PROBE_ROWS = 20_000


class OnDuplicate(StrEnum):
    """How a merge handles duplicate incoming keys with conflicting values."""

    LATEST = "latest"  # Keep the latest version.
    INSERT_ALL = "insert-all"  # Like SQL MERGE: insert every version of a new key, fail on an existing key.
    ERROR = "error"  # Fail the load and report some of the duplicate keys.


@dataclass(frozen=True)
class MergePolicy:
    """Options controlling how a load handles incoming rows."""

    on_duplicate: OnDuplicate = OnDuplicate.LATEST
    # Preserve the load timestamp of unchanged rows so that a refresh has less to reprocess.
    changed_only: bool = False
    # Quarantine staged rows with a null key column, which would otherwise insert new rows on every load.
    quarantine_null_keys: bool = False
    # Add an `action` column to the written rows: 'inserted', 'updated' or 'kept'.
    store_action: bool = False


DEFAULT_POLICY = MergePolicy()


@dataclass(frozen=True)
class MergeCounts:
    """Merge metrics. `conflicting_keys` counts the keys whose conflicting values were resolved by deduplication."""

    table_name: str
    updated_rows: int
    inserted_rows: int
    rows_after: int
    conflicting_keys: int


def merge(
    transaction: Transaction,
    table: Table,
    incoming: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    run_time: datetime,
    policy: MergePolicy,
    key_follows_layout: bool = False,
) -> MergeCounts:
    """Upsert on `key`, overwriting `values`. Upserted rows are stamped with `run_time`, and inserts get a new id.

    `incoming` must also have a `conflicting` flag. Only affected partitions are rewritten, and tables that define
    `table.key` are amended instead when the batch is small enough. If the table is range-partitioned on the merge
    key, set `key_follows_layout` so that a large batch can be merged and laid out in a single shuffle.
    """
    id_column = table.columns[0]
    incoming, observation = observe_metrics(
        incoming, rows=F.count("*"), conflicting_keys=F.count_if("conflicting")
    )
    incoming = incoming.select(
        *key, *values, timestamp_ntz_literal(run_time).alias("load_dttm")
    )
    incoming = transaction.with_new_ids(incoming, id_column, sequence=id_column)

    keyed_rows = incoming.where(all_not_null(key))
    if policy.on_duplicate is OnDuplicate.ERROR:
        require_unique(keyed_rows, key, f"rows coming into {table.name}")
    elif policy.on_duplicate is OnDuplicate.INSERT_ALL:
        existing_keys = transaction.read(table, near=keyed_rows).select(*key).distinct()
        require_unique(
            splittable_join(keyed_rows, existing_keys, key),
            key,
            f"updates of {table.name}",
        )

    incoming_count = observation.get["rows"]
    if policy.changed_only:
        incoming = _prune_unchanged_rows(
            transaction, table, incoming, incoming_count, key, values
        )
        incoming = transaction.scratch.table(incoming)
        keyed_rows = incoming.where(all_not_null(key))
        incoming_count = incoming.count()

    use_ordered_upsert = False
    if (
        key_follows_layout
        and incoming_count
        and transaction.row_count(table)
        and not fits_broadcast(incoming)
    ):
        sample = sample_rows(transaction.read(table, near=keyed_rows)).where(
            all_not_null(key)
        )
        use_ordered_upsert = not SaltedJoiner(sample, [key], id_column).any_in(key)

    def apply_upsert(existing: DataFrame) -> DataFrame:
        compare_columns = values if policy.changed_only else ()
        upsert_fn = upsert_in_order if use_ordered_upsert else upsert
        return upsert_fn(
            existing.drop("action"),
            incoming,
            key,
            [*values, "load_dttm"],
            compare_columns,
        )

    target = table.with_columns(action="string") if policy.store_action else table
    count_exprs = {
        action: F.count_if(F.col("action") == action)
        for action in ("updated", "inserted")
    }
    if not incoming_count and transaction.has(table):
        write_metrics = dict.fromkeys(count_exprs, 0)
    elif table.key and incoming_count <= MAX_CHANGE_FRACTION * transaction.row_count(
        table
    ):
        changes = apply_upsert(transaction.read(table, near=keyed_rows)).where(
            F.col("action") != "kept"
        )
        write_metrics = transaction.amend(target, changes, **count_exprs)
    else:
        with (
            small_tasks(transaction.read(table), incoming)
            if use_ordered_upsert
            else nullcontext()
        ):
            write_metrics = transaction.rewrite(
                target,
                near=keyed_rows,
                change=apply_upsert,
                arranged=use_ordered_upsert,
                **count_exprs,
            )
    return MergeCounts(
        table_name=table.name,
        updated_rows=write_metrics["updated"],
        inserted_rows=write_metrics["inserted"],
        rows_after=transaction.row_count(table),
        conflicting_keys=observation.get["conflicting_keys"],
    )


def _prune_unchanged_rows(
    transaction: Transaction,
    table: Table,
    incoming: DataFrame,
    count: int,
    key: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Drop unchanged rows that would trigger unnecessary partition rewrites. `count` is the incoming row count.

    A single change forces a partition rewrite, which compares all of its rows anyway. Large batches are therefore
    sampled first, and partitions with a change in the sample skip the up-front comparison and its shuffle.
    """
    keyed_rows = incoming.where(all_not_null(key))
    existing = transaction.read(table, near=keyed_rows)
    if (
        table.key
        or not table.partition_by
        or not count
        or fits_broadcast(incoming.select(*key))
    ):
        return effective(incoming, existing, key, values)
    sample = transaction.scratch.table(
        keyed_rows.sample(min(PROBE_ROWS / count, 1.0), seed=0)
    )
    existing_matches = existing.join(
        F.broadcast(sample.select(*key)), list(key), "left_semi"
    )
    changed_partitions = (
        effective(sample, existing_matches, key, values)
        .selectExpr(table.partition_by)
        .distinct()
    )
    in_changed_partition = F.expr(table.partition_by).isin(
        [partition for (partition,) in changed_partitions.collect()]
    )
    remaining_changes = effective(
        incoming.where(~in_changed_partition),
        existing.where(~in_changed_partition),
        key,
        values,
    )
    return remaining_changes.unionByName(incoming.where(in_changed_partition))
