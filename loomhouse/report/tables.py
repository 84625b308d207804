"""The customer report table and its quarantine table, watermark log and customer erasure log."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.money import MONEY_TYPE, PRICE_TYPE
from loomhouse.operators.constraints import (
    VIOLATIONS_TYPE,
    RowConstraints,
    require_unique,
)
from loomhouse.operators.frames import conform_to_schema
from loomhouse.operators.joins import IdPrefilter, null_safe_join
from loomhouse.operators.upsert import exclude_matching_keys
from loomhouse.report.delta import INITIAL_WATERMARK
from loomhouse.report.measures import MEDIAN_DAYS_TYPE, REPORT_KEY, STATUS_COUNT_COLUMNS
from loomhouse.schemas import CUSTOMER_COLUMNS, Table
from loomhouse.session import run_concurrently
from loomhouse.storage.warehouse import Snapshot, Transaction

_REPORT_COLUMNS = {
    **CUSTOMER_COLUMNS,
    "customer_money": "decimal(15,2)",
    "platform_money": "bigint",
    "count_order": "bigint",
    "avg_price_order": "decimal(10,2)",
    "median_time_order_completed": MEDIAN_DAYS_TYPE,
    "top_product_category": "string",
    "top_craftsman": "string",
    **dict.fromkeys(STATUS_COUNT_COLUMNS, "bigint"),
    "report_period": "string",
}
REPORT = Table(
    "customer_report",
    {"id": "bigint"} | _REPORT_COLUMNS,
    sort_by="customer_id",
    key=REPORT_KEY,
    shuffle_by="customer_id",
)
# The median is null until at least one order in the month is completed.
REPORT_CONSTRAINTS = RowConstraints(
    Table(REPORT.name, _REPORT_COLUMNS), nullable=["median_time_order_completed"]
)
# Use wider types to hold values that would overflow the report schema.
CANDIDATES = Table("customer_report_candidates", _REPORT_COLUMNS).with_columns(
    customer_money=MONEY_TYPE, avg_price_order=PRICE_TYPE
)
QUARANTINE = Table(
    "customer_report_quarantine",
    CANDIDATES.types | {"violations": VIOLATIONS_TYPE},
    key=REPORT_KEY,
)
WATERMARK_LOG = Table("customer_report_marks", {"id": "bigint", "load_dttm": "date"})
ERASURE_LOG = Table(
    "erasure_log",
    {
        "customer_id": "bigint",
        "erased_dttm": "timestamp_ntz",
        "months_removed": "bigint",
    },
)


class ReportUpsertCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0
    refused: int = 0


def create_tables(transaction: Transaction) -> None:
    """Drop and recreate the report, quarantine and watermark tables. Previously assigned IDs are not reused."""
    for table in (REPORT, QUARANTINE, WATERMARK_LOG):
        transaction.create(table)


def read_watermark(snapshot: Snapshot) -> date:
    """Return the maximum logged watermark, from which the next refresh detects changes."""
    if snapshot.row_count(WATERMARK_LOG) == 0:
        return INITIAL_WATERMARK
    return snapshot.read(WATERMARK_LOG).agg(F.max("load_dttm")).first()[0]


def log_watermark(transaction: Transaction, watermark: date) -> None:
    entry_id = transaction.last_id(WATERMARK_LOG.name) + 1
    transaction.reserve_ids(WATERMARK_LOG.name, entry_id)
    transaction.log(WATERMARK_LOG, (entry_id, watermark))


def read_latest_rows(snapshot: Snapshot, customer_filter: IdPrefilter) -> DataFrame:
    """Return the latest computed row per customer and month, preferring quarantined rows over report rows."""
    report_df, quarantine_df = (
        conform_to_schema(customer_filter(snapshot.read(table)), CANDIDATES)
        for table in (REPORT, QUARANTINE)
    )
    return exclude_matching_keys(
        report_df, quarantine_df, REPORT_KEY, shuffle_by="customer_id"
    ).unionByName(quarantine_df)


def upsert_report_rows(
    transaction: Transaction, df: DataFrame, customer_filter: IdPrefilter
) -> ReportUpsertCounts:
    """Validate candidate rows against the report constraints and upsert them by customer and month.

    Only the given rows are written, and existing rows keep their IDs. An invalid row leaves the existing version
    unchanged and stays quarantined until a later refresh produces a newer candidate for that month.
    """
    flagged_df = df.select(
        *_REPORT_COLUMNS, REPORT_CONSTRAINTS.are_broken().alias("is_refused")
    )
    # The sequence starts above all existing IDs, so only the new IDs need a uniqueness check.
    candidates_df = transaction.with_new_ids(flagged_df, "id", sequence=REPORT.name)
    report_df, quarantine_df = (
        customer_filter(transaction.read(table)) for table in (REPORT, QUARANTINE)
    )
    (inserted, updated), rejected, _ = run_concurrently(
        transaction.spark,
        lambda: _upsert_valid_rows(transaction, candidates_df, report_df),
        lambda: _update_quarantine(transaction, candidates_df, quarantine_df),
        lambda: require_unique(candidates_df, ["id"], REPORT.name),
    )
    return ReportUpsertCounts(inserted, updated, rejected)


def _upsert_valid_rows(
    transaction: Transaction, candidates_df: DataFrame, report_df: DataFrame
) -> tuple[int, int]:
    existing_ids_df = report_df.select(*REPORT_KEY, F.col("id").alias("old_id"))
    valid_df = candidates_df.where(~F.col("is_refused"))
    valid_df = null_safe_join(
        valid_df, existing_ids_df, REPORT_KEY, "left", shuffle_by="customer_id"
    )
    is_new = F.isnull("old_id")
    upsert_columns = {
        "id": F.coalesce("old_id", "id"),
        "action": F.when(is_new, "inserted").otherwise("updated"),
    }
    metrics = transaction.amend(
        REPORT,
        valid_df.withColumns(upsert_columns),
        new=F.count_if(is_new),
        old=F.count("old_id"),
    )
    return metrics["new"], metrics["old"]


def _update_quarantine(
    transaction: Transaction, candidates_df: DataFrame, quarantine_df: DataFrame
) -> int:
    is_rejected = F.col("is_refused")
    is_quarantined = F.isnotnull("waiting")
    action = (
        F.when(~is_rejected, "removed")
        .when(is_quarantined, "updated")
        .otherwise("inserted")
    )
    quarantine_df = quarantine_df.select(*REPORT_KEY, F.lit(True).alias("waiting"))
    changes_df = (
        null_safe_join(
            candidates_df, quarantine_df, REPORT_KEY, "left", shuffle_by="customer_id"
        )
        .where(is_rejected | is_quarantined)
        .withColumns({"violations": REPORT_CONSTRAINTS.violations(), "action": action})
    )
    return transaction.amend(QUARANTINE, changes_df, refused=F.count_if(is_rejected))[
        "refused"
    ]
