"""Test dormant customer detection and PII erasure."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loomhouse.cli import main
from loomhouse.load.adoption import adopt_star
from loomhouse.plans.erasure import PII_COLUMNS, erase_dormant_customers
from loomhouse.plans.refresh import RefreshPolicy, refresh_report
from loomhouse.report.feed import CHANGE_FEED
from loomhouse.report.tables import ERASURE_LOG, QUARANTINE, REPORT
from loomhouse.schemas import CRAFTSMAN, CUSTOMER, FACTS, PRODUCT, S1_WIDE, S2_ORDERS
from loomhouse.sources.extracts import read_extracts
from loomhouse.sources.star import StarSchema
from loomhouse.sources.tables import TableFolder
from tests.rows import (
    LOAD_TIME,
    craftsman,
    customer,
    make_fact,
    product,
    make_wide_order,
)
from tests.support import to_multiset, write_tables

RUN_TIME = datetime(2025, 1, 1, 2)
LONG_AGO = date(2022, 12, 31)
CUTOFF = date(2023, 1, 1)
TABLES = {
    CRAFTSMAN.table: [craftsman(1)],
    PRODUCT.table: [product(1)],
    CUSTOMER.table: [
        customer(1),
        customer(2),
        customer(2, customer_id=3),
        customer(4),
        customer(5, customer_name=None),
        customer(6, customer_name=None, customer_email="customer5@example.test"),
        customer(7, load_dttm=datetime(2022, 6, 1)),
        customer(8),
    ],
    FACTS: [
        make_fact(1, order_created_date=LONG_AGO),
        make_fact(2, order_created_date=date(2022, 3, 1)),
        make_fact(3, order_created_date=date(2022, 4, 1), product_id=99),
        make_fact(4, order_created_date=None),
        make_fact(5, customer_id=2, order_created_date=LONG_AGO),
        make_fact(6, customer_id=3, order_created_date=CUTOFF, product_id=99),
        make_fact(7, customer_id=4, order_created_date=LONG_AGO),
        make_fact(8, customer_id=5, order_created_date=LONG_AGO),
        make_fact(9, customer_id=6, order_created_date=CUTOFF),
    ],
    S1_WIDE: [make_wide_order(1, buyer=4, order_created_date=CUTOFF)],
    S2_ORDERS: [make_wide_order(2, buyer=1)],
}
ERASED_ADDRESSES = {f"{customer_id} Loom Lane" for customer_id in (1, 5, 7)}


@pytest.fixture
def folder(spark, tmp_path, warehouse) -> TableFolder:
    tables = TableFolder(spark, write_tables(tmp_path / "in", TABLES))
    adopt_star(warehouse, tables)
    refresh_report(
        StarSchema.read(warehouse.snapshot()),
        warehouse,
        RUN_TIME.date(),
        RefreshPolicy(start_feed=True),
    )
    return tables


def find_folders_with_erased_addresses(root: Path) -> set[str]:
    tables = {
        file: pq.read_table(file).to_pydict()
        for file in root.rglob("*.parquet")
        if file.is_file()
    }
    matching_files = (
        file
        for file, columns in tables.items()
        if ERASED_ADDRESSES & set(columns.get("customer_address", ()))
    )
    return {f"file:{file.parent}" for file in matching_files}


def get_reported_customer_ids(warehouse) -> list[set[int]]:
    return [
        {row.customer_id for row in warehouse.read(table).collect()}
        for table in (REPORT, QUARANTINE, CHANGE_FEED)
    ]


def test_erases_dormant_customer_pii_and_preserves_orders(folder, warehouse, tmp_path):
    erasure = erase_dormant_customers(read_extracts(folder), warehouse, RUN_TIME)

    assert sorted(
        to_multiset(
            erasure.customers.select(
                "customer_id", "last_active", "erased", "months_removed"
            )
        )
    ) == [
        (1, LONG_AGO, True, 2),
        (2, CUTOFF, False, 0),
        (3, CUTOFF, False, 0),
        (4, CUTOFF, False, 0),
        (5, LONG_AGO, True, 1),
        (6, CUTOFF, False, 0),
        (7, date(2022, 6, 1), True, 0),
        (8, LOAD_TIME.date(), False, 0),
    ]
    erased_df = erasure.customers.where("erased").select(*PII_COLUMNS, "load_dttm")
    assert to_multiset(erased_df) == {(None, None, None, None, RUN_TIME): 3}
    assert get_reported_customer_ids(warehouse) == [{2, 4}, {6}, {2, 4, 6}]
    assert to_multiset(warehouse.read(FACTS)) == to_multiset(folder.read(FACTS))
    assert erasure.folders_to_remove == []
    input_dirs = {
        f"file:{tmp_path}/in/{table.name}.parquet"
        for table in (CUSTOMER.table, S2_ORDERS)
    }
    assert find_folders_with_erased_addresses(tmp_path) == input_dirs


def test_erasure_is_idempotent_and_survives_report_rebuild(folder, warehouse):
    erase_dormant_customers(read_extracts(folder), warehouse, RUN_TIME)
    assert (
        erase_dormant_customers(
            read_extracts(folder), warehouse, RUN_TIME.replace(hour=9)
        ).erased_rows
        == 0
    )
    assert to_multiset(warehouse.read(ERASURE_LOG)) == {
        (1, RUN_TIME, 2): 1,
        (5, RUN_TIME, 1): 1,
        (7, RUN_TIME, 0): 1,
    }

    refresh_report(
        StarSchema.read(warehouse.snapshot()), warehouse, RUN_TIME.date(), rebuild=True
    )
    assert get_reported_customer_ids(warehouse) == [{2, 4}, {6}, {2, 4, 6}]


def test_interrupted_erasure_does_not_publish_or_delete(folder, warehouse):
    def interrupt(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        erase_dormant_customers(
            read_extracts(folder), warehouse, RUN_TIME, on_step=interrupt
        )
    assert get_reported_customer_ids(warehouse) == [
        {1, 2, 4},
        {1, 5, 6},
        {1, 2, 4, 5, 6},
    ]
    assert to_multiset(warehouse.read(CUSTOMER.table)) == to_multiset(
        folder.read(CUSTOMER.table)
    )
    assert warehouse.read(ERASURE_LOG).isEmpty()


def test_folders_from_previous_runs_are_listed_but_not_deleted(
    folder, warehouse, tmp_path, capsys
):
    main(
        f"erase --warehouse {warehouse.root} --sources {tmp_path}/in --run-time {RUN_TIME.isoformat()}".split()
    )

    result = json.loads(capsys.readouterr().out)
    assert (result["erased_rows"], len(result["folders_to_remove"])) == (3, 3)
    assert set(result["folders_to_remove"]) == find_folders_with_erased_addresses(
        tmp_path / "warehouse"
    )
