"""Data quality audits over a folder of tables. Quarantined rows go to a new warehouse in shared cluster storage.

Audits that compare extracts with the warehouse read it from `warehouse_dir`, which defaults to `data_dir`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loomhouse.operators.frames import union_all
from loomhouse.quality import (
    entities,
    extracts,
    integrity,
    profile,
    reconcile,
    validation,
)
from loomhouse.schemas import DIMENSIONS, FACTS
from loomhouse.sources.extracts import ORDER_SYSTEMS, SOURCE_TABLES, read_extracts
from loomhouse.sources.star import StarSchema, read_dimensions
from loomhouse.sources.tables import TableFolder, open_tables
from loomhouse.storage.warehouse import Warehouse

EXTRACTS_START_DATE = date(2024, 7, 1)
_SYSTEMS_WITH_LOOKUPS = [system for system in ORDER_SYSTEMS if system.lookups]


def source_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's order rows that are dropped or fanned out by joins, duplicated, or in another source."""
    return extracts.audit_row_counts(read_extracts(TableFolder(spark, data_dir)))


def source_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders that consolidation drops because their listing, craftsman or customer is missing."""
    source_extracts = read_extracts(TableFolder(spark, data_dir), _SYSTEMS_WITH_LOOKUPS)
    return extracts.quarantine_orphans(source_extracts, Warehouse.fresh(spark))


def source_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each source's lookup tables and count the extra order rows they cause."""
    return extracts.find_lookup_duplicates(
        read_extracts(TableFolder(spark, data_dir), _SYSTEMS_WITH_LOOKUPS)
    )


def source_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source and rule, the orders whose values would distort or break the report."""
    return validation.validate_orders(
        read_extracts(TableFolder(spark, data_dir)), Warehouse.fresh(spark)
    )


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that collide on the fact merge key: cross-listings, repeat purchases and versions."""
    return extracts.find_key_collisions(read_extracts(TableFolder(spark, data_dir)))


def merge_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find incoming dimension keys with conflicting values and flag those that would abort a strict merge."""
    dimensions = read_dimensions(open_tables(spark, warehouse_dir or data_dir))
    return entities.find_merge_conflicts(
        read_extracts(TableFolder(spark, data_dir)), dimensions
    )


def dimension_change_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the old and new value of every dimension attribute that the next load would overwrite."""
    dimensions = read_dimensions(open_tables(spark, warehouse_dir or data_dir))
    return entities.find_pending_changes(
        read_extracts(TableFolder(spark, data_dir)), dimensions
    )


def source_overlap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the customers, craftsmen and products shared between sources, and those already in the warehouse."""
    dimensions = read_dimensions(open_tables(spark, warehouse_dir or data_dir))
    return entities.compute_source_overlap(
        read_extracts(TableFolder(spark, data_dir)), dimensions
    )


def source_id_crosswalk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each source's own craftsman, customer and product ids, which a load discards, to warehouse ids."""
    dimensions = read_dimensions(open_tables(spark, warehouse_dir or data_dir))
    return entities.build_id_crosswalk(
        read_extracts(TableFolder(spark, data_dir)), dimensions
    )


def source_warehouse_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly counts and amounts of matched, source-only and warehouse-only orders."""
    star = StarSchema.open(spark, warehouse_dir or data_dir)
    return reconcile.reconcile_by_month(
        read_extracts(TableFolder(spark, data_dir)), star
    )


def vanished_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = EXTRACTS_START_DATE,
) -> DataFrame:
    """Find warehouse facts that should still be in the sources but are missing. Loads never delete them."""
    star = StarSchema.open(spark, warehouse_dir or data_dir)
    return reconcile.find_facts_missing_from_sources(
        read_extracts(TableFolder(spark, data_dir)), star, since
    )


def order_status_transitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the status transitions the next load would apply to existing orders, including backward ones."""
    star = StarSchema.open(spark, warehouse_dir or data_dir)
    return reconcile.count_status_transitions(
        read_extracts(TableFolder(spark, data_dir)), star
    )


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken foreign keys, null or duplicate keys and unreferenced dimension rows in the star schema."""
    return integrity.check_star_integrity(StarSchema.open(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the source tables: nulls, blanks, max length and approximate distinct count."""
    folder = TableFolder(spark, data_dir)
    return union_all(
        profile.profile_columns(table, folder.read(table)) for table in SOURCE_TABLES
    )


def approx_dominant_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: customers, craftsmen and products that account for a large share of all facts."""
    facts = open_tables(spark, data_dir).read(FACTS)
    return profile.find_heavy_hitters(
        facts, [dimension.id for dimension in DIMENSIONS], min_share
    )
