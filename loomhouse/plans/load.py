"""The warehouse load, and a backfill that runs it in batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, time
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomhouse.functions.orders import created_on, has_created_date
from loomhouse.load.dimensions import merge_dimension
from loomhouse.load.facts import merge_facts, resolve_keys
from loomhouse.load.merge import DEFAULT_POLICY, MergeCounts, MergePolicy
from loomhouse.load.staging import (
    NULL_KEY_QUARANTINE,
    split_null_key_rows,
    stage_for_load,
)
from loomhouse.plans.steps import Step, StepListener, log_step
from loomhouse.report.tables import read_watermark
from loomhouse.schemas import DIMENSIONS, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.extracts import Extract
from loomhouse.sources.star import read_dimensions
from loomhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = Table(
    "load_log",
    {
        "run_name": "string",
        "batch": "int",
        "load_dttm": "timestamp_ntz",
        "table_name": "string",
        "updated_rows": "bigint",
        "inserted_rows": "bigint",
        "rows_after": "bigint",
        "conflicting_keys": "bigint",
        "lost_rows": "bigint",
    },
)
UNDATED_BATCH = 0


def load_warehouse(
    extracts: Sequence[Extract],
    warehouse: Warehouse,
    run_time: datetime,
    policy: MergePolicy = DEFAULT_POLICY,
    *,
    run_name: str | None = None,
    batch: int = 0,
    on_step: StepListener = log_step,
) -> list[MergeCounts]:
    """Stage the extracts, upsert the three dimensions and then the fact table, and publish atomically.

    Returns the merge counts per table. The load log records them along with the number of staged rows that
    produced no fact. A load is identified by `run_name` (derived from the run time by default) and `batch`.
    Rerunning a published load is a no-op that returns an empty list, so a scheduler can retry without
    duplicating undated orders.
    """
    run_name = run_name or f"load {run_time.isoformat()}"
    if warehouse.snapshot().has_finished(run_name, batch):
        logger.warning(
            "%s, batch %d, is already published and was skipped", run_name, batch
        )
        return []

    with warehouse.transaction() as transaction:
        if run_time <= datetime.combine(
            watermark := read_watermark(transaction), time.min
        ):
            raise ValueError(
                f"no refresh would see rows stamped {run_time}: the report's mark is {watermark}"
            )
        staged, row_counts = stage_for_load(transaction.scratch, extracts)
        if policy.quarantine_null_keys:
            staged, null_key_rows = split_null_key_rows(staged)
            quarantined = transaction.read(NULL_KEY_QUARANTINE).unionByName(
                null_key_rows
            )
            transaction.replace(NULL_KEY_QUARANTINE, quarantined.distinct())
        on_step(Step.STAGED, row_counts)

        merges = (
            partial(merge_dimension, transaction, dim, staged, run_time, policy)
            for dim in DIMENSIONS
        )
        dimension_counts = run_concurrently(warehouse.spark, *merges)
        on_step(Step.DIMENSIONS_MERGED, dimension_counts)

        resolved = resolve_keys(staged, read_dimensions(transaction), all_known=True)
        fact_counts = merge_facts(transaction, resolved, run_time, policy)
        on_step(Step.FACTS_MERGED, fact_counts)

        run_metadata = (run_name, batch, run_time)
        log_entries = [
            (*run_metadata, *astuple(counts), 0) for counts in dimension_counts
        ]
        transaction.log(
            LOAD_LOG,
            *log_entries,
            (*run_metadata, *astuple(fact_counts), row_counts["lost"]),
        )
        transaction.mark_finished(run_name, batch)
    return [*dimension_counts, fact_counts]


def backfill(
    extract: Extract,
    warehouse: Warehouse,
    run_time: datetime,
    policy: MergePolicy = DEFAULT_POLICY,
    *,
    on_step: StepListener = log_step,
) -> None:
    """Load an order system's full history, undated orders first and then one batch per year.

    Each batch is published separately, and a restart resumes from the first unpublished batch.
    """
    run_name = f"backfill {extract.system.name}"
    dates = extract.wide_rows(["order_created_date"])
    years = dates.select(
        F.coalesce(F.year(created_on()), F.lit(UNDATED_BATCH))
    ).distinct()
    for (year,) in sorted(years.collect()):
        batch_extract = extract.where(_batch_predicate(year))
        load_warehouse(
            [batch_extract],
            warehouse,
            run_time,
            policy,
            run_name=run_name,
            batch=year,
            on_step=on_step,
        )


def _batch_predicate(year: int) -> Column:
    if year == UNDATED_BATCH:
        return ~has_created_date()
    # A range predicate is pushed down to the scan, whereas a filter on year() would not be.
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return (created_on() >= year_start) & (created_on() < F.add_months(year_start, 12))
