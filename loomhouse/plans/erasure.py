"""PII erasure for long-inactive customers. Their orders are retained for accounting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.dates import timestamp_ntz_literal
from loomhouse.identity.activity import get_last_activity
from loomhouse.operators.frames import union_all
from loomhouse.plans.maintenance import find_unreferenced_folders
from loomhouse.plans.steps import Step, StepListener, log_step
from loomhouse.report.feed import CHANGE_FEED
from loomhouse.report.measures import REPORT_KEY
from loomhouse.report.tables import ERASURE_LOG, QUARANTINE, REPORT
from loomhouse.schemas import CUSTOMER, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.extracts import Extract
from loomhouse.sources.star import StarSchema
from loomhouse.storage.scratch import materialize
from loomhouse.storage.warehouse import Snapshot, Transaction, Warehouse

PII_COLUMNS = (*CUSTOMER.key, *CUSTOMER.values)
# Tables that hold denormalized copies of the PII columns alongside the customer ID.
_DERIVED_TABLES = (REPORT, QUARANTINE, CHANGE_FEED)


@dataclass(frozen=True)
class ErasureResult:
    """Result of an erasure run.

    `customers` is the published dimension plus each customer's `last_active` date, current `erased` flag, and
    `months_removed` from the report and quarantine. `folders_to_remove` were written by earlier runs and may
    contain erased values. Only older versions reference them, and erasure is complete once they are deleted.
    """

    erased_rows: int
    customers: DataFrame
    folders_to_remove: list[str]


def erase_dormant_customers(
    extracts: Sequence[Extract],
    warehouse: Warehouse,
    run_time: datetime,
    idle_months: int = 24,
    *,
    on_step: StepListener = log_step,
) -> ErasureResult:
    """Erase the PII of customers last active more than `idle_months` before the run date.

    Their dimension rows are redacted but keep their IDs, and their rows are deleted from the report, quarantine
    and change feed. These tables are rewritten, since an amendment would only mask the old row, and are published
    atomically with the erasure log. Already erased customers are skipped, so the run is idempotent.

    Earlier versions of those tables are deleted if this `warehouse` instance wrote them, and listed otherwise.
    Adopted external files and the extracts are never modified.
    """
    if idle_months < 1:
        raise ValueError("a dormant buyer has been idle for at least a month")
    cutoff = F.add_months(F.lit(run_time.date()), -idle_months)
    with warehouse.transaction() as transaction:
        activity = materialize(
            get_last_activity(extracts, StarSchema.read(transaction))
        )
        dormant_ids = activity.where(F.col("last_active") < cutoff).select(
            "customer_id"
        )
        ids_to_erase = transaction.scratch.table(
            dormant_ids.join(transaction.read(ERASURE_LOG), "customer_id", "left_anti")
        )
        if erased_rows := ids_to_erase.count():
            _erase_customers(transaction, ids_to_erase, run_time)
        on_step(Step.CUSTOMERS_ERASED, erased_rows)

    pii_tables = [table.name for table in (CUSTOMER.table, *_DERIVED_TABLES)]
    stale_folders = set(
        find_unreferenced_folders(warehouse, keep_versions=1, tables=pii_tables)
    )
    remaining_folders = stale_folders - warehouse.files.remove_own(stale_folders)
    return ErasureResult(
        erased_rows,
        _get_erasure_status(warehouse.snapshot(), activity),
        sorted(remaining_folders),
    )


def _erase_customers(
    transaction: Transaction, ids_to_erase: DataFrame, run_time: datetime
) -> None:
    def purge(table: Table) -> None:
        transaction.replace(
            table,
            transaction.read(table).join(ids_to_erase, "customer_id", "left_anti"),
        )

    customers = _redact_customers(
        transaction.read(CUSTOMER.table), ids_to_erase, run_time
    )
    log_entries = _with_report_month_counts(ids_to_erase, transaction.base).withColumn(
        "erased_dttm", timestamp_ntz_literal(run_time)
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(CUSTOMER.table, customers),
        lambda: transaction.append(ERASURE_LOG, log_entries),
        *(partial(purge, table) for table in _DERIVED_TABLES if transaction.has(table)),
    )


def _redact_customers(
    customers: DataFrame, ids_to_erase: DataFrame, run_time: datetime
) -> DataFrame:
    is_retained = F.isnull("is_due")
    columns = {name: F.when(is_retained, F.col(name)) for name in PII_COLUMNS}
    columns["load_dttm"] = F.when(is_retained, F.col("load_dttm")).otherwise(
        timestamp_ntz_literal(run_time)
    )
    return customers.join(
        ids_to_erase.withColumn("is_due", F.lit(True)), "customer_id", "left"
    ).withColumns(columns)


def _with_report_month_counts(customer_ids: DataFrame, snapshot: Snapshot) -> DataFrame:
    report_keys = union_all(
        snapshot.read(table).select(*REPORT_KEY) for table in (REPORT, QUARANTINE)
    )
    by_customer = customer_ids.join(report_keys, "customer_id", "left").groupBy(
        "customer_id"
    )
    return by_customer.agg(F.count_distinct("report_period").alias("months_removed"))


def _get_erasure_status(snapshot: Snapshot, activity: DataFrame) -> DataFrame:
    customers = snapshot.read(CUSTOMER.table).join(activity, "customer_id")
    return customers.join(snapshot.read(ERASURE_LOG), "customer_id", "left").select(
        *CUSTOMER.table.columns,
        "last_active",
        F.isnotnull("erased_dttm").alias("erased"),
        F.coalesce("months_removed", F.lit(0)).alias("months_removed"),
    )
