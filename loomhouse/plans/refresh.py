"""Incremental refresh of the customer report."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.operators.frames import fits_broadcast, observe_metrics
from loomhouse.operators.joins import IdPrefilter, build_id_prefilter
from loomhouse.operators.sizing import small_tasks
from loomhouse.plans.steps import Step, StepListener, log_step
from loomhouse.report.delta import (
    changed_since,
    delta_orders,
    latest_dimension_load_time,
    latest_load_time,
)
from loomhouse.report.feed import CHANGE_FEED, append_to_change_feed
from loomhouse.report.measures import REPORT_KEY
from loomhouse.report.rows import REPORT_INPUT_COLUMNS, build_report_rows
from loomhouse.report.tables import (
    ERASURE_LOG,
    REPORT,
    ReportUpsertCounts,
    create_tables,
    log_watermark,
    read_watermark,
    upsert_report_rows,
)
from loomhouse.schemas import CUSTOMER, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.star import StarSchema
from loomhouse.storage.warehouse import Snapshot, Transaction, Warehouse

_DELTA_COLUMNS = [*REPORT_INPUT_COLUMNS, "customer_load_dttm"]


class FavouritesScope(StrEnum):
    """Which orders a refresh uses to compute a customer's favourites."""

    DELTA = "delta"  # Changed orders only, so favourites reflect recent activity.
    HISTORY = "history"  # All orders, so an incremental refresh matches a full rebuild.
    MONTH = "month"  # Orders in each report row's month.


@dataclass(frozen=True)
class RefreshPolicy:
    """Options for a report refresh.

    By default the watermark tracks the dimensions' load timestamps, which every full load advances.
    Set `mark_follows_facts` after loads that timestamp only changed rows, or the watermark may stall.
    `start_feed` enables the change feed. Every later refresh then maintains it, so it has no gaps.
    """

    favourites_from: FavouritesScope = FavouritesScope.DELTA
    mark_follows_facts: bool = False
    start_feed: bool = False


DEFAULT_REFRESH_POLICY = RefreshPolicy()


@dataclass(frozen=True)
class RefreshStatus:
    """Watermarks and row counts of a refresh. Also stored as a row in the refresh log."""

    run_date: date
    mark_read: date
    mark_logged: date
    delta_orders: int
    delta_customers: int
    inserted_rows: int
    updated_rows: int
    refused_rows: int


REFRESH_LOG = Table(
    "refresh_log",
    {
        **dict.fromkeys(("run_date", "mark_read", "mark_logged"), "date"),
        **dict.fromkeys(("delta_orders", "delta_customers"), "bigint"),
        **dict.fromkeys(("inserted_rows", "updated_rows", "refused_rows"), "bigint"),
    },
)


def refresh_report(
    star: StarSchema,
    warehouse: Warehouse,
    run_date: date,
    policy: RefreshPolicy = DEFAULT_REFRESH_POLICY,
    *,
    rebuild: bool = False,
    run_name: str | None = None,
    on_step: StepListener = log_step,
) -> RefreshStatus:
    """Update the report in `warehouse` with the orders in `star` that changed since the logged watermark.

    The report, quarantine, change feed and logs are published atomically, so a watermark is never logged for
    unwritten rows. The next watermark is the latest load date in the delta, or `run_date` if the delta is empty.
    `rebuild` starts from empty tables; readers see the old report until the new one is complete, and the
    change feed, if enabled, re-emits every row. Erased customers are excluded.
    """
    spark = warehouse.spark
    with small_tasks(star.facts), warehouse.transaction() as transaction:
        if rebuild or not transaction.has(REPORT):
            create_tables(transaction)
        if policy.start_feed and not transaction.has(CHANGE_FEED):
            transaction.create(CHANGE_FEED)
        star, watermark = _exclude_erased_customers(star, transaction), read_watermark(
            transaction
        )
        load_time = (
            latest_load_time()
            if policy.mark_follows_facts
            else latest_dimension_load_time()
        )
        delta, observation = observe_metrics(
            delta_orders(star, watermark),
            orders=F.count("*"),
            day=F.max(load_time).cast("date"),
        )
        delta = transaction.scratch.table(delta.select(_DELTA_COLUMNS))
        metrics = observation.get

        upsert_counts, customer_count = ReportUpsertCounts(), 0
        if metrics["orders"]:
            affected_ids = delta.select("customer_id").distinct()
            customer_count = affected_ids.count()
            prefilter = build_id_prefilter(affected_ids, customer_count)
            report_rows = _build_refresh_rows(
                star, prefilter, delta, transaction, watermark, policy.favourites_from
            )
            if transaction.has(CHANGE_FEED):
                report_rows = append_to_change_feed(transaction, report_rows, prefilter)
            upsert_counts = upsert_report_rows(transaction, report_rows, prefilter)
        status = RefreshStatus(
            run_date,
            watermark,
            metrics["day"] or run_date,
            metrics["orders"],
            customer_count,
            *upsert_counts,
        )
        on_step(Step.REPORT_WRITTEN, status)

        run_concurrently(
            spark,
            lambda: log_watermark(transaction, status.mark_logged),
            lambda: transaction.log(REFRESH_LOG, astuple(status)),
        )
        if run_name:
            transaction.mark_finished(run_name)
    return status


def _exclude_erased_customers(star: StarSchema, snapshot: Snapshot) -> StarSchema:
    if not snapshot.row_count(ERASURE_LOG):
        return star
    return star.with_dimension(
        CUSTOMER,
        star.customers.join(snapshot.read(ERASURE_LOG), "customer_id", "left_anti"),
    )


def _build_refresh_rows(
    star: StarSchema,
    prefilter: IdPrefilter,
    delta: DataFrame,
    transaction: Transaction,
    watermark: date,
    scope: FavouritesScope,
) -> DataFrame:
    """Build report rows from all orders for customers already in the report, and from the delta for new ones.

    New customers' earlier orders are also needed when favourites do not come from the delta, or when the change
    feed is enabled, because it also tracks customers whose rows are all quarantined.
    """
    to_recompute = delta.select("customer_id", "customer_load_dttm").distinct()
    if scope is FavouritesScope.DELTA and not transaction.has(CHANGE_FEED):
        to_recompute = to_recompute.join(
            prefilter(transaction.read(REPORT)), "customer_id", "left_semi"
        )
    customer_facts = star.hot_ids.join(
        prefilter(star.facts), to_recompute, ["customer_id"]
    )
    history = (
        star.with_facts(customer_facts)
        .purchases()
        .where(~changed_since(watermark))
        .select(*REPORT_INPUT_COLUMNS)
    )
    # Materialize the history: several aggregations read it, and each would otherwise repeat the dimension joins.
    orders = delta.select(*REPORT_INPUT_COLUMNS).unionByName(
        transaction.scratch.table(history)
    )
    return build_report_rows(
        prefilter(star.customers),
        orders,
        favourites_from=delta if scope is FavouritesScope.DELTA else orders,
        favourites_per=(
            REPORT_KEY if scope is FavouritesScope.MONTH else ["customer_id"]
        ),
        hot_ids=None if fits_broadcast(star.facts) else star.hot_ids,
    )
