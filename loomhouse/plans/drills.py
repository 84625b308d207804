"""Recovery tests: fail a run midway, restart it, rerun it, and record the published state after each attempt.

They verify on real tables and real storage that a failed run is invisible to readers and that a restart is safe.
Every attempt starts from the last published manifest, so only persisted state carries over.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions.dates import timestamp_ntz_literal
from loomhouse.operators.frames import union_all
from loomhouse.plans.load import load_warehouse
from loomhouse.plans.refresh import RefreshStatus, refresh_report
from loomhouse.plans.steps import Step, StepListener, log_step
from loomhouse.report.measures import REPORT_KEY
from loomhouse.report.tables import WATERMARK_LOG, QUARANTINE, REPORT
from loomhouse.schemas import STAR_TABLES
from loomhouse.sources.extracts import Extract
from loomhouse.sources.star import StarSchema
from loomhouse.storage.warehouse import Snapshot, Warehouse

ATTEMPT_NUMBERS = (1, 2, 3)


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately. `outcome` holds the metrics of the last completed step."""

    def __init__(self, step: Step, outcome: object) -> None:
        super().__init__(f"stopped after: {step}")
        self.outcome = outcome


def stop_after(last_step: Step) -> StepListener:
    """Return a listener that raises `SimulatedFailure` once `last_step` completes."""

    def listener(step: Step, outcome: object) -> None:
        if step is last_step:
            raise SimulatedFailure(step, outcome)

    return listener


def simulate_load_restart(
    extracts: Sequence[Extract], warehouse: Warehouse, first_run_time: datetime
) -> DataFrame:
    """Run three loads with run times an hour apart, failing the first between the dimension and fact merges.

    Returns, per attempt and table, the published row count and the number of rows with that attempt's timestamp.
    """
    summaries = []
    for attempt in ATTEMPT_NUMBERS:
        run_time = first_run_time + timedelta(hours=attempt - 1)
        listener = stop_after(Step.DIMENSIONS_MERGED) if attempt == 1 else log_step
        with suppress(SimulatedFailure):
            load_warehouse(extracts, warehouse, run_time, on_step=listener)
        summaries.append(
            _summarize_star_snapshot(attempt, run_time, warehouse.snapshot())
        )
    return union_all(summaries)


def simulate_refresh_restart(
    star: StarSchema, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Run three refreshes, failing the first between writing the report and logging its watermark.

    Returns, per attempt, the delta size and the published state of the watermark log and report.
    """
    summaries = []
    for attempt in ATTEMPT_NUMBERS:
        listener = stop_after(Step.REPORT_WRITTEN) if attempt == 1 else log_step
        try:
            status = refresh_report(star, warehouse, run_date, on_step=listener)
        except SimulatedFailure as failure:
            status = failure.outcome
        summaries.append(
            _summarize_report_snapshot(attempt, status, warehouse.snapshot())
        )
    return union_all(summaries)


def _summarize_star_snapshot(
    attempt: int, run_time: datetime, snapshot: Snapshot
) -> DataFrame:
    return union_all(
        snapshot.read(table).agg(
            F.lit(attempt).alias("attempt"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("load_dttm") == timestamp_ntz_literal(run_time)).alias(
                "stamped_rows"
            ),
        )
        for table in STAR_TABLES
    )


def _summarize_report_snapshot(
    attempt: int, status: RefreshStatus, snapshot: Snapshot
) -> DataFrame:
    report_keys = union_all(
        snapshot.read(table).select(*REPORT_KEY) for table in (REPORT, QUARANTINE)
    ).distinct()
    return report_keys.unionByName(
        snapshot.read(WATERMARK_LOG), allowMissingColumns=True
    ).agg(
        F.lit(attempt).alias("attempt"),
        F.lit(status.mark_read).alias("mark_read"),
        F.lit(status.delta_orders).cast("bigint").alias("delta_orders"),
        F.lit(status.delta_customers).cast("bigint").alias("delta_customers"),
        F.count("load_dttm").alias("log_rows"),
        F.max("load_dttm").alias("mark_after"),
        F.count("report_period").alias("months_held"),
    )
