"""Entry points that run individual load steps against a folder of tables.

The input folder is read-only. Each step writes to a new warehouse under the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.load.adoption import adopt_star
from loomhouse.load.dimensions import merge_dimension
from loomhouse.load.facts import FACT_STAGING, merge_facts, resolve_keys
from loomhouse.load.history import build_attribute_history
from loomhouse.load.merge import MergePolicy
from loomhouse.load.repair import deduplicate_dimensions
from loomhouse.load.staging import (
    NULL_KEY_QUARANTINE,
    STAGING,
    stage_all_rows,
    stage_valid_rows,
)
from loomhouse.operators.sizing import small_tasks
from loomhouse.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    FACT_KEY,
    FACTS,
    PRODUCT,
    STAR_TABLES,
    Dimension,
    Table,
)
from loomhouse.sources.digests import ColumnHasher
from loomhouse.sources.extracts import (
    SOURCE_TABLES,
    consolidate_extracts,
    read_extracts,
    wide_rows,
)
from loomhouse.sources.star import read_dimensions
from loomhouse.sources.tables import TableFolder
from loomhouse.storage.warehouse import Warehouse

RUN_TIME = datetime(2025, 1, 1, 2)


def create_trial_warehouse(
    folder: TableFolder, tables: Sequence[Table] = STAR_TABLES
) -> Warehouse:
    """Create a warehouse initialised from the folder's star schema tables."""
    warehouse = Warehouse.fresh(folder.spark)
    adopt_star(warehouse, folder, tables)
    return warehouse


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the four order systems into one deduplicated, 19-column staging table."""
    warehouse = Warehouse.fresh(spark)
    with warehouse.transaction() as transaction:
        stage_all_rows(transaction, read_extracts(TableFolder(spark, data_dir)))
    return warehouse.read(STAGING)


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders with null keys, which a load would drop or reinsert on every run."""
    warehouse = Warehouse.fresh(spark)
    with warehouse.transaction() as transaction:
        stage_valid_rows(transaction, read_extracts(TableFolder(spark, data_dir)))
    return warehouse.read(NULL_KEY_QUARANTINE).select(
        "order_id", "order_created_date", "product_price", "null_columns", "effect"
    )


def merge_craftsman(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert craftsmen from all sources, overwriting address and birthday."""
    return _run_dimension_merge(TableFolder(spark, data_dir), CRAFTSMAN, run_time)


def merge_customer(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert customers from all sources, overwriting address and birthday."""
    return _run_dimension_merge(TableFolder(spark, data_dir), CUSTOMER, run_time)


def merge_product(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert products from all sources, overwriting the type. A price change creates a new product row."""
    return _run_dimension_merge(TableFolder(spark, data_dir), PRODUCT, run_time)


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders with surrogate keys looked up from the existing dimensions."""
    warehouse = Warehouse.fresh(spark)
    folder = TableFolder(spark, data_dir)
    with warehouse.transaction() as transaction, small_tasks(
        *map(folder.read, SOURCE_TABLES)
    ):
        transaction.replace(FACT_STAGING, _resolve_staged_facts(folder))
    return warehouse.read(FACT_STAGING)


def merge_fact_order(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert order facts using the existing dimensions, setting the load timestamp on every incoming row."""
    return _run_fact_merge(TableFolder(spark, data_dir), run_time, changed_only=False)


def merge_fact_changed_only(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert order facts using the existing dimensions, timestamping only new or changed rows."""
    return _run_fact_merge(TableFolder(spark, data_dir), run_time, changed_only=True)


def dimension_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimensions and flag facts that were remapped or are now duplicates."""
    facts = deduplicate_dimensions(create_trial_warehouse(TableFolder(spark, data_dir)))
    return facts.select("order_id", *FACT_KEY, "repointed", "surplus")


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address and birthday history. A load keeps only the latest values."""
    return build_attribute_history(
        wide_rows(read_extracts(TableFolder(spark, data_dir))), CUSTOMER
    )


def _resolve_staged_facts(folder: TableFolder) -> DataFrame:
    hasher = ColumnHasher()
    extracts = [extract.shortened(hasher) for extract in read_extracts(folder)]
    hot_key_sample = wide_rows([extract.sample() for extract in extracts])
    return resolve_keys(
        consolidate_extracts(extracts),
        read_dimensions(folder),
        hot_key_sample,
        digests=hasher,
    )


def _run_dimension_merge(
    folder: TableFolder, dimension: Dimension, run_time: datetime
) -> DataFrame:
    warehouse = create_trial_warehouse(folder, [dimension.table])
    with warehouse.transaction() as transaction:
        # Duplicates don't affect which row is selected per key. Skipping deduplication allows column pruning.
        orders = wide_rows(read_extracts(folder))
        merge_dimension(
            transaction, dimension, orders, run_time, MergePolicy(store_action=True)
        )
    merged = _with_actions(warehouse, dimension.table)
    return merged.select(
        *dimension.table.columns,
        _null_if_inserted(dimension.id).alias("old_id"),
        "action",
    )


def _run_fact_merge(
    folder: TableFolder, run_time: datetime, changed_only: bool
) -> DataFrame:
    policy = MergePolicy(changed_only=changed_only, store_action=True)
    warehouse = create_trial_warehouse(folder, [FACTS])
    with warehouse.transaction() as transaction, small_tasks(
        *map(folder.read, SOURCE_TABLES)
    ):
        merge_facts(transaction, _resolve_staged_facts(folder), run_time, policy)
    merged = _with_actions(warehouse, FACTS)
    return merged.select(
        "order_id",
        _null_if_inserted("order_id").alias("old_order_id"),
        *merged.columns[1:],
    )


def _with_actions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table with its merge `action`, defaulting to 'kept' for rows the merge did not write."""
    return warehouse.read(table.with_columns(action="string")).fillna("kept", "action")


def _null_if_inserted(column: str) -> Column:
    return F.when(F.col("action") != "inserted", F.col(column))
