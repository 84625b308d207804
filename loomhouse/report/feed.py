"""Change feed recording each refresh's changes to the report columns used by the loyalty programme."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.columns import all_of
from loomhouse.operators.frames import conform_to_schema
from loomhouse.operators.joins import IdPrefilter, null_safe_join
from loomhouse.report.measures import REPORT_KEY
from loomhouse.report.tables import CANDIDATES, read_latest_rows
from loomhouse.schemas import CUSTOMER, Table
from loomhouse.storage.warehouse import Snapshot, Transaction

TRACKED_COLUMNS = (
    *CUSTOMER.key,
    *CUSTOMER.values,
    "customer_money",
    "count_order",
    "count_order_done",
)
# `version` is the warehouse version in which the change was committed.
CHANGE_FEED = Table(
    "customer_report_changes",
    {"version": "bigint", "change": "string"}
    | {name: CANDIDATES.types[name] for name in (*REPORT_KEY, *TRACKED_COLUMNS)},
)


def append_to_change_feed(
    transaction: Transaction, candidates: DataFrame, customer_filter: IdPrefilter
) -> DataFrame:
    """Append change records to the feed and return the candidate rows that are new or changed.

    A new month emits an 'inserted' record, and a change in `TRACKED_COLUMNS` emits 'before' and 'after' records,
    for both report and quarantined rows. Comparisons are null-safe. Undated orders have no month and emit nothing.
    """
    existing = read_latest_rows(transaction, customer_filter).select(
        *REPORT_KEY, F.struct("*").alias("old")
    )
    joined = null_safe_join(
        conform_to_schema(candidates, CANDIDATES),
        existing,
        REPORT_KEY,
        "left",
        shuffle_by="customer_id",
    )
    changed = transaction.scratch.table(joined.where(_differs_in(CANDIDATES.columns)))

    change_records = F.when(
        F.isnull("old"), F.array(_build_change_record("inserted"))
    ).otherwise(
        F.array(_build_change_record("before", "old."), _build_change_record("after"))
    )
    tracked_changes = changed.where(
        F.isnotnull("report_period") & _differs_in(TRACKED_COLUMNS)
    )
    version = F.lit(transaction.manifest.version).alias("version")
    transaction.append(
        CHANGE_FEED,
        tracked_changes.select(version, *REPORT_KEY, F.inline(change_records)),
    )
    return changed.drop("old")


def read_changes_after(snapshot: Snapshot, version: int) -> DataFrame:
    """Read the change records committed after the given warehouse version."""
    return snapshot.read(CHANGE_FEED).where(F.col("version") > version)


def _differs_in(columns: Sequence[str]) -> Column:
    return F.isnull("old") | ~all_of(
        F.equal_null(name, f"old.{name}") for name in columns
    )


def _build_change_record(change_type: str, prefix: str = "") -> Column:
    return F.struct(
        F.lit(change_type).alias("change"),
        *(F.col(prefix + name).alias(name) for name in TRACKED_COLUMNS),
    )
