"""Entry points that run each streaming job over all available input and return its output table.

The input directory is never modified. Tables and checkpoints go to a new warehouse under the scratch root.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.load.queries import RUN_TIME, create_trial_warehouse
from loomhouse.schemas import CUSTOMER, CUSTOMER_COLUMNS
from loomhouse.sources.tables import TableFolder
from loomhouse.storage.warehouse import Warehouse
from loomhouse.streaming import facts, orders


def stream_consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and deduplicate the orders streamed from all four sources."""
    job = orders.staging_job(TableFolder(spark, data_dir))
    return (
        job.catch_up(Warehouse.fresh(spark))
        .read(orders.STREAMED_ORDERS)
        .drop("row_digest")
    )


def stream_order_listing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and listing streams from source 2, regardless of which side arrives first."""
    job = orders.listing_join_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(orders.LISTED_ORDERS)


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the customer dimension from source 1 orders and return each customer with its merge action."""
    source = TableFolder(spark, data_dir)
    warehouse = create_trial_warehouse(source, [CUSTOMER.table])
    is_existing = F.col(CUSTOMER.id) <= warehouse.snapshot().last_id(CUSTOMER.id)
    snapshot = orders.customer_upsert_job(source, clock=lambda: run_time).catch_up(
        warehouse
    )
    streamed_keys = snapshot.read(orders.CUSTOMER_VERSIONS).select(
        *CUSTOMER.key, F.lit(True).alias("came")
    )
    customers = snapshot.read(CUSTOMER.table).join(
        streamed_keys, list(CUSTOMER.key), "left"
    )
    return customers.select(
        *CUSTOMER_COLUMNS,
        F.when(is_existing, F.col(CUSTOMER.id)).alias("old_id"),
        F.when(~is_existing, "inserted")
        .when(F.col("came"), "updated")
        .otherwise("kept")
        .alias("action"),
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most advanced state of each source order, handling duplicate and out-of-order updates."""
    job = orders.order_state_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(orders.ORDER_STATES)


def stream_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report's monthly measures incrementally, recomputing past months for late-arriving orders."""
    job = facts.monthly_measures_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(facts.MONTHLY_MEASURES)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, completed, undated and overdue facts per hourly load window."""
    job = facts.load_monitor_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(facts.HOURLY_LOADS)


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track demand per category over a seven-day window that slides daily, to support timely promotions."""
    job = facts.category_demand_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(facts.CATEGORY_DEMAND)


def stream_spend_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each customer's lifetime spend reaches a milestone, correcting dates for late-arriving orders."""
    job = facts.milestones_job(TableFolder(spark, data_dir))
    return job.catch_up(Warehouse.fresh(spark)).read(facts.MILESTONES)
