"""Warehouse bootstrapping from externally loaded star schema tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from loomhouse.schemas import STAR_TABLES, Table
from loomhouse.session import run_concurrently
from loomhouse.sources.tables import TableFolder, TableSource
from loomhouse.storage.warehouse import Transaction, Warehouse

_ID_COLUMNS = [table.columns[0] for table in STAR_TABLES]


def adopt_star(
    warehouse: Warehouse, origin: TableSource, tables: Sequence[Table] = STAR_TABLES
) -> None:
    """Import existing tables into the warehouse. Parquet files are linked in place; other sources are copied.

    New surrogate keys start above the highest existing id, including orphaned ids that appear only in facts.
    Reusing one of those would attribute old orders to a new person.
    """
    with warehouse.transaction() as transaction:
        if existing_tables := [
            table.name for table in tables if transaction.has(table)
        ]:
            raise ValueError(
                f"{warehouse.root} already holds {', '.join(existing_tables)}"
            )
        tasks = (partial(_adopt_table, transaction, origin, table) for table in tables)
        for max_ids in run_concurrently(warehouse.spark, *tasks):
            for column, max_id in max_ids.items():
                transaction.reserve_ids(column, max_id)


def _adopt_table(
    transaction: Transaction, origin: TableSource, table: Table
) -> dict[str, int]:
    max_id_exprs = {
        column: F.max(column) for column in _ID_COLUMNS if column in table.types
    }
    if isinstance(origin, TableFolder) and origin.file_format == "parquet":
        metrics = transaction.link(table, origin.path(table), **max_id_exprs)
    else:
        metrics = transaction.replace(table, origin.read(table), **max_id_exprs)
    return {column: metrics[column] or 0 for column in max_id_exprs}
