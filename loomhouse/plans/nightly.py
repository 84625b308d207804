"""The scheduled pipeline from source extracts to the customer report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from loomhouse.load.merge import DEFAULT_POLICY, MergePolicy
from loomhouse.plans.load import load_warehouse
from loomhouse.plans.refresh import FavouritesScope, RefreshPolicy, refresh_report
from loomhouse.plans.steps import StepListener, log_step
from loomhouse.report.tables import REPORT, create_tables
from loomhouse.sources.extracts import Extract
from loomhouse.sources.star import StarSchema
from loomhouse.storage.warehouse import Warehouse


def load_and_refresh(
    extracts: Sequence[Extract],
    warehouse: Warehouse,
    run_time: datetime,
    policy: MergePolicy = DEFAULT_POLICY,
    favourites_from: FavouritesScope = FavouritesScope.DELTA,
    *,
    start_feed: bool = False,
    on_step: StepListener = log_step,
) -> None:
    """Create the report tables if missing, load the extracts, and refresh the report from the published snapshot.

    Each of the three stages is published separately. A restart with the same run time resumes from the first
    unpublished stage.
    """
    if not warehouse.snapshot().has(REPORT):
        with warehouse.transaction() as transaction:
            create_tables(transaction)

    load_warehouse(extracts, warehouse, run_time, policy, on_step=on_step)

    snapshot = warehouse.snapshot()
    run_name = f"refresh {run_time.isoformat()}"
    if not snapshot.has_finished(run_name):
        refresh_policy = RefreshPolicy(
            favourites_from,
            mark_follows_facts=policy.changed_only,
            start_feed=start_feed,
        )
        star = StarSchema.read(snapshot)
        refresh_report(
            star,
            warehouse,
            run_time.date(),
            refresh_policy,
            run_name=run_name,
            on_step=on_step,
        )
