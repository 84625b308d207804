"""Queries that run a pipeline end to end on a folder of tables and return its published results.

The input folder is never modified. Each run writes to a new warehouse under the cluster's shared folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions.money import MONEY_TYPE
from loomhouse.load.merge import MergePolicy, OnDuplicate
from loomhouse.load.queries import RUN_TIME, create_trial_warehouse
from loomhouse.operators.frames import union_all
from loomhouse.plans.drills import simulate_load_restart, simulate_refresh_restart
from loomhouse.plans.load import LOAD_LOG, backfill, load_warehouse
from loomhouse.plans.nightly import load_and_refresh
from loomhouse.plans.refresh import refresh_report
from loomhouse.report.queries import RUN_DATE
from loomhouse.report.tables import QUARANTINE, REPORT
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, ORDER_STATE_COLUMNS, PRODUCT
from loomhouse.sources.extracts import ACQUIRED_SITE, read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder
from loomhouse.storage.warehouse import Snapshot, Warehouse


def warehouse_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the regular load and return all facts. `old_order_id` is null for newly inserted rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_trial_warehouse(folder)
    initial_snapshot = warehouse.snapshot()
    load_warehouse(read_extracts(folder), warehouse, run_time)
    return _join_facts_to_dimensions(warehouse).select(
        "order_id",
        id_if_existing(initial_snapshot, "order_id").alias("old_order_id"),
        "product_id",
        "craftsman_id",
        "customer_id",
        "craftsman_email",
        "customer_email",
        "product_name",
        "product_price",
        *ORDER_STATE_COLUMNS,
        "load_dttm",
    )


def warehouse_load_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a load that timestamps only changed rows and return its log of changes, conflicts and dropped rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_trial_warehouse(folder)
    load_warehouse(
        read_extracts(folder), warehouse, run_time, MergePolicy(changed_only=True)
    )
    return warehouse.read(LOAD_LOG).drop("run_name", "batch", "load_dttm")


def warehouse_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load an empty warehouse, keeping every version of a person, product or order, and return the facts."""
    warehouse = Warehouse.fresh(spark)
    extracts = read_extracts(TableFolder(spark, data_dir))
    load_warehouse(extracts, warehouse, run_time, MergePolicy(OnDuplicate.INSERT_ALL))
    return _join_facts_to_dimensions(warehouse).select(
        "order_id",
        "craftsman_email",
        "craftsman_address",
        "customer_email",
        "customer_address",
        "product_name",
        "product_type",
        "product_price",
        *ORDER_STATE_COLUMNS,
        "load_dttm",
    )


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fail a load midway, restart it, rerun it, and return the published row counts after each attempt."""
    folder = TableFolder(spark, data_dir)
    return simulate_load_restart(
        read_extracts(folder), create_trial_warehouse(folder), run_time
    )


def acquired_site_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the acquired site's history in yearly batches and return the merge counts per year and table."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_trial_warehouse(folder)
    (extract,) = read_extracts(folder, [ACQUIRED_SITE])
    backfill(extract, warehouse, run_time)
    return warehouse.read(LOAD_LOG).select(
        F.col("batch").alias("batch_year"),
        "table_name",
        "updated_rows",
        "inserted_rows",
        "rows_after",
    )


def report_first_build(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Create the customer report and its log, populate the report from all orders, and return it."""
    warehouse = Warehouse.fresh(spark)
    refresh_report(StarSchema.open(spark, data_dir), warehouse, run_date, rebuild=True)
    return warehouse.read(REPORT)


def report_increment_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fail a refresh before it logs its watermark, restart it, rerun it, and return the published state each time."""
    return simulate_refresh_restart(
        StarSchema.open(spark, data_dir), Warehouse.fresh(spark), run_date
    )


def sources_to_report_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all sources, build the report, and return every customer-month row, including quarantined ones."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_trial_warehouse(folder)
    initial_snapshot = warehouse.snapshot()
    load_and_refresh(read_extracts(folder), warehouse, run_time)
    columns = [
        id_if_existing(initial_snapshot, "customer_id").alias("old_customer_id"),
        "customer_name",
        "customer_email",
        "report_period",
        F.col("customer_money").cast(MONEY_TYPE),
        "platform_money",
        "count_order",
        "count_order_done",
    ]
    final_snapshot = warehouse.snapshot()
    report_rows = union_all(
        final_snapshot.read(table).select(columns) for table in (REPORT, QUARANTINE)
    )
    return report_rows.where(F.isnotnull("report_period"))


def id_if_existing(snapshot: Snapshot, id_column: str) -> Column:
    """Return the ID, or null if it was assigned after the snapshot."""
    return F.when(F.col(id_column) <= snapshot.last_id(id_column), F.col(id_column))


def _join_facts_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Left join all published facts to their dimensions."""
    # Each join's string columns go through all later shuffles. Products add the least data, and craftsmen
    # are often broadcast.
    facts = StarSchema.read(warehouse.snapshot()).joined_to(
        PRODUCT, CUSTOMER, CRAFTSMAN, how="left"
    )
    return facts.withColumnRenamed("fact_load_dttm", "load_dttm")
